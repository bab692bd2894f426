"""Layer tables stored as Parquet, published atomically through a commit log.

Every write goes to a fresh version folder ``<root>/<layer>/<name>/v=<version>`` and only
then appends one row to the commit log ``<root>/_commits``. Readers resolve the latest
committed version, so a job that dies mid-write leaves an unreferenced folder and the
previous table stays visible: no half-written table is ever read. Nothing is deleted;
superseded versions remain for audit and rollback until an operator removes them.

The root is a shared, cluster-visible folder (HDFS, object store, NFS): the session setting
``unirec.warehouse.dir`` if present, else a folder under ``spark.checkpoint.dir``, else under
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "layer string, name string, version string, run_id string, path string, committed_at timestamp"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def warehouse_root(spark: SparkSession) -> str:
    conf = spark.conf
    explicit = conf.get("unirec.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/unirec-warehouse"
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/unirec"


def dataset_namespace(source_dir: str) -> str:
    """A stable folder name for the tables built from one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"ds-{digest}"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(spark, f"{warehouse_root(spark)}/{dataset_namespace(source_dir)}")

    # -- commit log -------------------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/{COMMITS}", COMMIT_SCHEMA)

    def committed(self, layer: str, name: str, run_id: str | None = None) -> dict | None:
        """The latest commit of a table (optionally within one run), or None."""
        log = self._commits()
        if log is None:
            return None
        cond = (F.col("layer") == layer) & (F.col("name") == name)
        if run_id is not None:
            cond = cond & (F.col("run_id") == run_id)
        rows = log.where(cond).orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def history(self, layer: str, name: str) -> list[dict]:
        """All commits of a table, oldest first."""
        log = self._commits()
        rows = [] if log is None else log.where((F.col("layer") == layer) & (F.col("name") == name)).collect()
        return sorted((r.asDict() for r in rows), key=lambda r: (r["committed_at"], r["version"]))

    def written_by(self, run_id: str) -> DataFrame:
        """(layer, name) of the tables that a run has published."""
        log = self._commits()
        log = self.spark.createDataFrame([], COMMIT_SCHEMA) if log is None else log
        return log.where(F.col("run_id") == run_id).select("layer", "name")

    def stage(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> tuple[DataFrame, tuple]:
        """Write ``df`` as a new version of ``layer/name``; readers see it once the returned entry is committed."""
        version = new_run_id()
        path = f"{self.root}/{layer}/{name}/v={version}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")  # hashed keys take half the space of snappy
        return self.spark.read.parquet(path), (layer, name, version, run_id or version, path)

    def commit(self, entries: list[tuple]) -> None:
        """Publish staged tables together: their entries go to one file of the log."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        log = self.spark.createDataFrame([(*entry, now) for entry in entries], COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def write(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``layer/name``, commit it and return it read back."""
        written, entry = self.stage(df, layer, name, run_id)
        self.commit([entry])
        return written

    def read(self, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        c = self.committed(layer, name, run_id)
        if c is None:
            raise LookupError(f"table {layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(c["path"])

    def exists(self, layer: str, name: str, run_id: str | None = None) -> bool:
        return self.committed(layer, name, run_id) is not None

    # -- views ------------------------------------------------------------------------
    @staticmethod
    def view_name(layer: str, name: str) -> str:
        return f"{layer}_{name}"

    def publish_view(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Expose a lazy projection as a session view ``<layer>_<name>`` without storing it."""
        df.createOrReplaceTempView(self.view_name(layer, name))
        return self.spark.table(self.view_name(layer, name))
