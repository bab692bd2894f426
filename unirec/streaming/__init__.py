"""Structured Streaming jobs over extracts that arrive as files.

Each job reads the source folder as a file stream and processes micro-batches with
``foreachBatch``. Every batch's effect is idempotent: snapshots are upserts (latest extract per
key wins) and per-batch partial results are written to a folder named after the batch id, so
a batch replayed after a failure overwrites its own output. With the stream's checkpoint this
gives exactly-once results, and the final tables do not depend on batch boundaries.
"""

from unirec.streaming.jobs import (
    daily_extract_volume,
    stream_dedup_listings,
    stream_delivery_snapshot,
    stream_registry_status,
    stream_store_registry_matches,
)

__all__ = [
    "daily_extract_volume",
    "stream_dedup_listings",
    "stream_delivery_snapshot",
    "stream_registry_status",
    "stream_store_registry_matches",
]
