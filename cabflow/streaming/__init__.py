"""Structured Streaming jobs over monthly files arriving in a landing folder."""

from cabflow.streaming.ingest import (
    hourly_zone_counts,
    ingest_landed_files,
    landed_file_stream,
    read_hourly_zone_counts,
    read_validated,
    snapshot_hourly_zone_counts,
    validate_stream,
)

__all__ = [
    "hourly_zone_counts",
    "ingest_landed_files",
    "landed_file_stream",
    "read_hourly_zone_counts",
    "read_validated",
    "snapshot_hourly_zone_counts",
    "validate_stream",
]
