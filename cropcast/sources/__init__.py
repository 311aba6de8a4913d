"""Readers for the raw feeds and writers for published outputs."""

from cropcast.sources.tables import (
    CENTROIDS_SCHEMA,
    MARKET_SCHEMA,
    RELEASES_SCHEMA,
    TEMPLATE_SCHEMA,
    TRADER_SCHEMA,
    Tables,
    read_table,
)
from cropcast.sources.storage import shared_dir
from cropcast.sources.sinks import write_submission_csv

__all__ = [
    "CENTROIDS_SCHEMA",
    "MARKET_SCHEMA",
    "RELEASES_SCHEMA",
    "TEMPLATE_SCHEMA",
    "TRADER_SCHEMA",
    "Tables",
    "read_table",
    "shared_dir",
    "write_submission_csv",
]
