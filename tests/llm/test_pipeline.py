"""The whole corpus pipeline over the smallest test tables."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import queries


def test_other_texts_under_the_id_of_a_near_duplicate_stay(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [
        (3, text), (5, text + " end"), (5, "a text of its own"), (5, "a text of its own"),
        (7, "one two three four five"), (7, "One two three four five"), (None, text),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 4
    assert {(3, text), (5, "a text of its own"), (None, text)} < set(kept)
    assert [k for k, _ in kept].count(7) == 1


def test_columns_named_like_scores_are_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    clashing = docs.selectExpr("*", "'mine' toxic", "doc_id p_toxic", "text p_low_quality", "source doc", "lang size", "lang taken")
    kept = corpus_pipeline.drop_toxic(spark, clashing, f"{data_dir}/sf0.001")
    assert kept.dtypes == clashing.dtypes
    rows = kept.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r["toxic"] == "mine" and r["p_toxic"] == r["doc_id"] and r["p_low_quality"] == r["text"] for r in rows)


def test_no_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.collect() == [], name


def test_packed_sequences_hold_the_token_ids(spark):
    texts = {1: "some words", 2: "word " * 5000, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokenizer, parts = Tokenizer.from_file(queries.tokenizer_file()), defaultdict(list)
    for r in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: (r["doc_id"], r["start"])):
        parts[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert parts == {k: [*tokenizer.encode(t or "").ids, queries.END_OF_TEXT] for k, t in texts.items()}


def test_stages_keep_columns_and_fill_sequences(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert os.environ["TOKENIZER_DIR"]
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    placed = corpus_pipeline.run(spark, folder).collect()
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {r["doc_id"] for r in placed} <= known
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    # Little room is left over: a sequence more than the tokens fill, or a tenth of them.
    tokens = sum(r["length"] for r in placed)
    assert 2048 * (len(sequences) - 1) <= 1.1 * tokens
