"""Reading extracts and storing layer tables."""

from unirec.sources.extracts import (
    SOURCES,
    SourceSpec,
    ingest_raw_sources,
    read_extract,
    read_extract_in_arrival_order,
)
from unirec.sources.warehouse import Warehouse, warehouse_root

__all__ = [
    "SOURCES",
    "SourceSpec",
    "Warehouse",
    "ingest_raw_sources",
    "read_extract",
    "read_extract_in_arrival_order",
    "warehouse_root",
]
