"""Stream sources, state folders and running a stream until it has caught up."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirec.sources.extracts import SourceSpec, extract_path
from unirec.sources.snapshot_log import read_if_present
from unirec.sources.warehouse import Warehouse


def stream_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """The folder holding one streaming job's checkpoint and tables, beside the warehouse.

    The library version is part of the path, so state written by another version is never resumed.
    """
    from unirec import __version__

    return f"{Warehouse.for_sources(spark, source_dir).root}/_streams/v{__version__}/{name}"


def extract_stream(
    spark: SparkSession, folder: str, spec: SourceSpec, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, recursive: bool = False,
) -> DataFrame:
    """The extract of ``spec`` in ``folder`` as a stream, oldest file first.

    The extract is one file or a folder of part files. With ``file_glob`` the stream instead takes all files of
    ``folder`` that fit it; ``recursive`` also looks in sub-folders, for deliveries in folders of their own. The
    schema is taken from the extract as stored, so the stream never infers types.
    """
    opts = {"recursiveFileLookup": str(recursive).lower()}
    if file_glob:
        opts["pathGlobFilter"] = file_glob
    else:
        # As a pattern the path may name a file; a plain path of a stream must be a folder.
        folder = re.sub("(.)$", r"[\1]", extract_path(folder, spec.table))
    schema = spark.read.options(**opts).parquet(folder).select(*spec.columns).schema
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*spec.columns)


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process everything available now in micro-batches, then stop; progress is checkpointed."""
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def write_partial(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's partial result to ``folder/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_partials(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    found = read_if_present(spark, folder, schema)
    return spark.createDataFrame([], schema) if found is None else found


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))
