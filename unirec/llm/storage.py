"""Intermediate tables in the folder that all executors and Spark's driver share.

A table that several later steps read is written once as Parquet. That cuts the lineage, survives lost
executors, keeps scans columnar and gives the planner true sizes, so it broadcasts a table only when the
written files are below its own limit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, else the context's checkpoint folder, else a folder in the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new name in the shared folder and read it back."""
    path = f"{shared_folder(df.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 16 << 20) -> Iterator[None]:
    """Bound the Arrow batches sent to Python by size while tables with long rows are written."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most_bytes))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
