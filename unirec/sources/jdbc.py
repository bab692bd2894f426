"""Publishing a table to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Replace ``table`` in full with the rows of ``df`` and return what the database holds.

    The write uses overwrite mode (never append). Spark's JDBC writer commits each partition
    in its own transaction, so a failure part-way raises and fails the job rather than
    reporting success; the read-back row count is checked against the written count, and a
    mismatch fails the job too. ``num_partitions`` bounds concurrent connections.
    """
    props = dict(properties or {})
    out = df if num_partitions is None else df.repartition(num_partitions)
    written = out.count()
    out.write.mode("overwrite").jdbc(url, table, properties=props)
    back = df.sparkSession.read.jdbc(url, table, properties=props)
    got = back.count()
    if got != written:
        raise RuntimeError(f"JDBC table {table} holds {got} rows after writing {written}")
    return back.select(*df.columns)
