"""From raw documents to packed training sequences: clean, deduplicate, mix, pack.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes every
stage's result and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, near_duplicates, queries
from ledgerlens.workspace import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier trained on the folder's labels doesn't find toxic. A null
    text counts as empty; repeated rows are judged alike; no documents give none."""
    # Other columns may be named like the scores.
    names = [c if c in ("doc_id", "text") else f"_{k}" for k, c in enumerate(docs.columns)]
    judged = queries.with_toxicity(docs.toDF(*names), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where(~F.col("toxic")).select(*names).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Rows that
    repeat a document are dropped too; rows without an id stay, and so do other texts under the
    id of a dropped one."""
    later = near_duplicates.later_near_duplicates(docs).toDF("doc_id", "_text")
    kept = docs.withColumn("_text", F.xxhash64("text")).join(later, ["doc_id", "_text"], "left_anti")
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, as often as the mix takes them. A null text has no words
    and isn't taken; a null source is a source of its own; no documents give none."""
    return mixing.in_training_order(mixing.plan_mix(docs, queries.CURRICULUM))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of the mixed documents and where in the training sequences
    they lie. A null text is an end token alone; no documents give no pieces."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
