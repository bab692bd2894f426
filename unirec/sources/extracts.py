"""The three business sources and how their extracts are read.

Extracts arrive as Parquet (a file or a folder of files) named after the source table.
Every read selects columns by name so Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SourceSpec:
    """One source: its origin tag, extract table, natural key and columns in order."""

    origin: str
    table: str
    key: str
    columns: tuple[str, ...]


# Origin tags published in the company tables ('google' = map listings, 'ifood' =
# delivery-app stores, 'rfb' = federal tax register), and each extract's columns.
PLACES = SourceSpec(
    origin="google",
    table="place_listings",
    key="cid",
    columns=(
        "cid", "name", "place_type", "street_name", "street_number", "district", "city",
        "state", "zipcode", "phone", "rating", "rating_count", "is_operational",
        "latitude", "longitude", "extracted_at",
    ),
)
DELIVERY = SourceSpec(
    origin="ifood",
    table="delivery_stores",
    key="slug",
    columns=(
        "slug", "name", "category", "cnpj", "street_name", "street_number", "complement",
        "district", "city", "state", "zipcode", "phone", "latitude", "longitude",
        "extracted_at",
    ),
)
REGISTRY = SourceSpec(
    origin="rfb",
    table="tax_registry",
    key="cnpj",
    columns=(
        "cnpj", "razao_social", "nome_fantasia", "logradouro", "numero", "complemento",
        "bairro", "municipio", "uf", "cep", "cnae_principal", "descricao_cnae",
        "situacao_cadastral", "data_abertura", "extracted_at",
    ),
)
ACTIVITY_CODES_TABLE = "activity_codes"

SOURCES: dict[str, SourceSpec] = {s.origin: s for s in (PLACES, DELIVERY, REGISTRY)}


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All rows of one extract table, its columns in the documented order when known."""
    df = spark.read.parquet(extract_path(source_dir, table))
    spec = next((s for s in SOURCES.values() if s.table == table), None)
    return df.select(*spec.columns) if spec else df


def read_activity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(extract_path(source_dir, ACTIVITY_CODES_TABLE)).select(
        "cnae_code", "description", "section"
    )


def read_extract_in_arrival_order(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The extract with its arrival position: ``arrival_file`` and ``arrival_row``.

    Arrival order is file order. Parquet's hidden ``_metadata.row_index`` gives each row's
    position inside its file, independently of how Spark splits the file into tasks.
    """
    df = spark.read.parquet(extract_path(source_dir, table))
    spec = next((s for s in SOURCES.values() if s.table == table), None)
    cols = list(spec.columns) if spec else list(df.columns)
    return df.select(
        *cols,
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def ingest_raw_sources(
    spark: SparkSession, source_dir: str, warehouse, run_id: str | None = None, read=read_extract
) -> DataFrame:
    """Copy every extract unchanged into its own raw table and report rows written.

    Each source loads independently into ``raw/<table>``, replacing the previous raw table
    (a new committed version). A missing extract fails the job with an error naming it.
    ``read`` takes (spark, source_dir, table); the default reads Parquet. The count comes from an ``observe`` metric of the write itself, so the data is read once.
    """
    from pyspark.sql import Observation

    out = []
    for spec in SOURCES.values():
        try:
            df = read(spark, source_dir, spec.table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"source extract '{spec.table}' is missing in {source_dir}") from error
        obs = Observation(f"raw_{spec.table}")
        warehouse.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), "raw", spec.table, run_id=run_id)
        out.append((spec.origin, int(obs.get["rows"])))
    return spark.createDataFrame(out, "source string, rows bigint")
