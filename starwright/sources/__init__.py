"""Raw source tables, staging table layouts and their validation rules."""

from starwright.sources.raw import SOURCE_SCHEMAS, SOURCE_TABLES, read_source, read_sources, snapshot_at
from starwright.sources.rules import STAGING, StagingTable

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "STAGING",
    "StagingTable",
    "read_source",
    "read_sources",
    "snapshot_at",
]
