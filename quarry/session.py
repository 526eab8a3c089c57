"""Session helpers: checkpoint folder, per-run work folders and lineage cuts.

Iterative jobs (graph traversals, level-wise mining, BFR rounds) cut their
lineage with reliable checkpoints written to the folder named by
``spark.checkpoint.dir``. On a cluster that must be a shared folder
(HDFS, S3, ...). Where it is unset, checkpoints go to a folder under the
session's warehouse, which executors share as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder; work folders go beside it.
        return os.path.dirname(current.rstrip("/")) if _is_generated(current) else current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set(_CONF_KEY, configured)
    sc.setCheckpointDir(configured)
    return configured


def _is_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir(d) stores d/<uuid>.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the short-lineage copy.

    Used once per iteration in loops so plans stay small and a lost executor
    recomputes from the last checkpoint, not from the first scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
