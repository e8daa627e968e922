"""Where jobs write: a fresh folder under the cluster's shared checkpoint directory.

The location comes from the session (``spark.checkpoint.dir``). Only a local session
without one gets a temporary folder, so tests and single-machine runs work; on a cluster
the setting is required, because executors must all see the written tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job; runs never share or overwrite each other's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Adaptive execution plans a query stage by stage, so before it runs the plan reports no
# output partitioning, and a checkpoint taken under it forgets how its rows are spread.
ADAPTIVE = "spark.sql.adaptive.enabled"


def checkpointed(df: DataFrame, keep_partitioning: bool = True) -> DataFrame:
    """``df`` written once to the checkpoint folder (lineage cut), so several readers share
    one computation and a lost executor does not recompute it.

    To keep the partitioning, the written stage is planned without adaptive execution: the
    checkpoint then records how its last shuffle spread the rows (``documents`` hashes by
    doc_id) and later aggregations by that key run without another exchange. Stages whose
    joins may be skewed should give that up for adaptive execution, which splits large
    partitions. The setting is restored before the call returns."""
    spark = df.sparkSession
    checkpoint_root(spark)
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    previous = spark.conf.get(ADAPTIVE, "true")
    spark.conf.set(ADAPTIVE, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(ADAPTIVE, previous)


def written_once(df: DataFrame) -> DataFrame:
    """``checkpointed`` for rows whose partitioning nobody builds on."""
    return checkpointed(df, keep_partitioning=False)
