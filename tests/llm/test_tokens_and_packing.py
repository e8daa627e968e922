"""Token counts and packed sequences against the tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack, packing_patterns
from ledgerlens.llm.tokens import count_tokens, token_pieces

SCHEMA = "doc_id long, text string, length string, offset string"
TEXTS = [
    None, "", " ", "  two  spaces ", "a \n b", "tab\t x", "it's  we'll 'S", "naïve 数据 🙂🙂", "no break   wide",
    "<|endoftext|>", "x <|endoftext|> y", "12345 6.7e8", "\r\n \r\n", "word " * 5000, "z" * 3000, "a" + " " * 50 + "b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "", "") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA)


def file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(text):
    return Tokenizer.from_file(file()).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs):
    got = {tuple(r) for r in count_tokens(docs, file()).collect()}
    ids = [ids_of(t) for t in TEXTS]
    assert got == {(k, len((t or "").encode()), len(i), len(i) > 512) for k, (t, i) in enumerate(zip(TEXTS, ids, strict=True))}


def test_counts_by_a_sentencepiece_model(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, file("piece_bpe_32k.model")).collect()}
    assert got == {k: len(model.encode(t or "")) for k, t in enumerate(TEXTS)}


def test_pieces_hold_every_id_once_side_by_side(docs):
    once = docs.dropDuplicates(["doc_id"])
    rows = pack(token_pieces(once, file(), 256, 1), 256, ("doc_id", "start")).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(TEXTS):
        assert [i for _, ids in sorted(parts[k]) for i in ids] == [*ids_of(text), 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_checksums_are_of_the_ids(docs):
    row = token_pieces(docs.where("doc_id = 3"), file(), 2048, 1).select("ids", F.crc32("ids").alias("c")).first()
    assert row["c"] == zlib.crc32(np.array([*ids_of(TEXTS[3]), 1], "<u4").tobytes())


def test_patterns_use_up_the_histogram():
    histogram = {1: 500, 3: 70, 60: 41, 99: 7, 100: 5}
    used = defaultdict(int)
    for count, lengths in packing_patterns(histogram, 100):
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += count
    assert used == histogram


@pytest.mark.parametrize("space", [" ", "\n", "\t"])
def test_a_million_white_space_characters(spark, space):
    text = "a" + space * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = ids_of(text)
    assert count_tokens(docs, file()).first()["n_tokens"] == len(ids)
    pieces = token_pieces(docs, file(), 1 << 21, 1).collect()
    assert [i for p in pieces for i in np.frombuffer(p["ids"], "<u4").tolist()] == [*ids, 1]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, file()).collect() == []
    assert pack(token_pieces(none, file(), 64, 1), 64, ("doc_id", "start")).collect() == []
