"""Ready-to-run jobs over a folder of tables, each returning one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    graph_search,
    html_text,
    metric_tree,
    mixing,
    near_duplicates,
    packing,
    tokens,
    toxicity,
    url_rules,
    word_table,
)
from ledgerlens.workspace import checkpointed

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 1
SEQUENCE_TOKENS = 2048

# Weight of a source at the start and at the end of training; the averages are 3, 1 and 2.
CURRICULUM = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))

URL_RULES = (
    url_rules.Rule("net/", "block"),
    url_rules.Rule("example.net/en/", "allow"),
    url_rules.Rule("example.com/de/", "block"),
    url_rules.Rule("org/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the training mix takes of every document and where in training it comes,
    sorted by that position."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    # Texts are measured where they are read and not shuffled.
    plan = mixing.plan_mix(documents, CURRICULUM, keep=["doc_id"])
    return (
        plan.select("doc.doc_id", "size", "source_size", "target", "taken", "positions")
        .withColumn("position", F.get("positions", F.lit(0)))
        .repartitionByRange(F.col("position").asc_nulls_last(), "doc_id")
        .sortWithinPartitions(F.col("position").asc_nulls_last(), "doc_id")
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    # Written once: sorting pieces by length reads them twice.
    return _placed(checkpointed(_pieces(_table(spark, folder, "documents")).drop("ids")))


def packed(documents: DataFrame) -> DataFrame:
    """``documents`` cut into pieces of up to 2048 token ids, each with its ids, their checksum
    and its place in a sequence."""
    pieces = checkpointed(_pieces(documents).withColumn("_piece", F.monotonically_increasing_id()))
    # Places follow from lengths and keys, so the ids move only once, to join them.
    return _placed(pieces.drop("ids")).join(pieces.select("_piece", "ids").toDF("_piece", "ids"), "_piece").drop("_piece")


def _pieces(documents: DataFrame) -> DataFrame:
    pieces = tokens.token_pieces(documents, tokenizer_file(), SEQUENCE_TOKENS, END_OF_TEXT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _placed(pieces: DataFrame) -> DataFrame:
    return packing.pack(pieces, SEQUENCE_TOKENS, ("doc_id", "start", "ids_crc32"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the URL rule that decides on it."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES).drop("url")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document's text."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file())


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return word_table.encode(_table(spark, folder, "documents"), tokenizer_file(), and_decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return graph_search.nearest_by_graph(_table(spark, folder, "embeddings"), every=20, top=20)


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth embedding, exactly."""
    return metric_tree.largest_products(_table(spark, folder, "embeddings"), every=50, top=5)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def judge_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probabilities of being of low quality and toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return with_toxicity(documents, _table(spark, folder, "labels")).drop("text")


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with p_low_quality, p_toxic and toxic (more likely than not)."""
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train(documents, labels, ("low_quality", "toxic"))
    return toxicity.with_probabilities(documents, chain).withColumn("toxic", F.col("p_toxic") > 0.5)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = html_text.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
