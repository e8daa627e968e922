"""Encoding by distinct words against the tokenizer library, and back."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import word_table
from ledgerlens.llm.queries import encode_and_decode

SCHEMA = "doc_id long, text string, ids string, block string"
TEXTS = [
    None, "", " ", "  two  spaces ", "a \n b", "tab\t x", "it's  we'll 'S", "naïve 数据 🙂🙂", "no\xa0break 　 wide  ",
    "<|endoftext|>", "x  <|endoftext|>  y", "12345 6.7e8", "\r\n \r\n", "word " * 5000, "z" * 3000, "a" + " " * 50 + "b",
    "!\x1c! \x1f\x1d a", "\x85 \x0b\x0c x", "end \n", "a" + "\n" * 1_000_000 + "b",
]


def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(file())


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def check(spark, texts, library, **options):
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA)
    rows = word_table.decode(word_table.encode(docs, file(), and_decode=True, **options), file()).collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(len(texts))]
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert ids_of(r) == library.encode(text, add_special_tokens=False).ids
        assert r["text"] == r["decoded"] == text


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    check(spark, [*TEXTS, *TEXTS[3:6]], library)


def test_random_mixtures_of_white_space_and_signs(spark, library):
    dice = random.Random(5)
    signs = [*" \n\t\r\x0b\x85\xa0 　\x1c\x1d\x1e\x1f​᠎﻿", "  ", "a", "é", "'s", "7", "!", "数", "<|endoftext|>"]
    check(spark, ["".join(dice.choices(signs, k=dice.randint(1, 30))) for _ in range(3000)], library)


def test_small_blocks_give_the_same_ids(spark, library):
    check(spark, [f"word {k % 7} again {k % 3}" for k in range(300)], library, block_characters=10)


def test_every_document_of_the_table(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    rows = {r["doc_id"]: r for r in encode_and_decode(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) sha", "text").collect()
    assert len(rows) == len(docs)
    for d in docs:
        assert rows[d["doc_id"]]["decoded_sha256"] == d["sha"]
        assert rows[d["doc_id"]]["n_tokens"] == len(library.encode(d["text"] or "", add_special_tokens=False).ids)


def test_no_documents_null_ids_and_other_vocabularies(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert word_table.encode(none, file()).collect() == []
    rows = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert word_table.decode(rows, file()).first()["text"] is None
    with pytest.raises(ValueError, match="byte-level"):
        word_table.encode(none, file().replace("byte_bpe_50k", "word_bpe_49k"))
