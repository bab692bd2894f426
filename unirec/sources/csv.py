"""Headed CSV extracts, read with every column as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirec.sources.extracts import SOURCES

# Columns of the extracts that are not text.
TYPES = {"cid": "bigint", "rating": "double", "rating_count": "double", "latitude": "double", "longitude": "double",
         "extracted_at": "timestamp"}

# Field texts that mean "no value" in the CSV extracts, besides an empty field.
DEFAULT_NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN")


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_markers: Sequence[str] = DEFAULT_NULL_MARKERS,
) -> DataFrame:
    """Read a headed CSV as strings and select ``columns`` by name.

    Extra or reordered columns are fine; a missing column or file fails the read. Blank
    fields and the listed markers become NULL. Numbers are not inferred, so tax ids and
    postal codes keep their leading zeros. Quoted fields may hold line breaks, so one task reads a file: large
    extracts should come as several files.
    """
    df = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    markers = list(null_markers)
    return df.select(
        *[F.when(~F.trim(F.col(c)).isin(markers), F.col(c)).alias(c) for c in columns]
    )


def read_csv_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The extract ``<table>.csv`` (a file or a folder of files) with no text changed and the source's types.

    An empty field is NULL and a quoted empty one is ''. A number or time that can't be read fails the load.
    """
    spec = next(s for s in SOURCES.values() if s.table == table)
    # What stands for an empty field must differ from '', or Spark takes both for NULL.
    rows = spark.read.csv(
        f"{source_dir.rstrip('/')}/{table}.csv", header=True, escape='"', emptyValue="", nullValue="\0", multiLine=True
    )
    return rows.select(*(F.col(c).cast(TYPES[c]) if c in TYPES else F.col(c) for c in spec.columns))
