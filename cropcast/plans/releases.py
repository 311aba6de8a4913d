"""Upserting weekly releases into the target history table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import releases as rel
from cropcast.sources.bucketed import read_buckets, update_buckets
from cropcast.sources.storage import shared_dir
from cropcast.sources.tables import Tables
from cropcast.sources.tablestore import replace_table


def history_path(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return shared_dir(spark, "release_history", tag)


def upsert_releases(releases: DataFrame, path: str) -> DataFrame:
    """Merge conformed releases into the history at ``path``; later publications win.

    Rejected rows (unreadable week or no county) are written next to the
    history for inspection. The history lies in buckets of counties, and only
    those with a new or corrected price are rewritten. Applying the same
    releases twice writes nothing the second time, and a publication for a held
    week replaces only that week's row.
    """
    conformed = rel.conform_releases(releases)
    rejected = conformed.where(F.col("reject_reason").isNotNull())
    if not rejected.isEmpty():
        replace_table(rejected, f"{path.rstrip('/')}_rejected")
    return update_buckets(rel.accepted(conformed), path, rel.HISTORY_SCHEMA, "county", rel.latest_per_week)


def release_history(spark: SparkSession, path: str) -> DataFrame:
    """The target history at ``path``; empty before the first release."""
    return read_buckets(spark, path.rstrip("/"), rel.HISTORY_SCHEMA)


def append_weekly_release(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Target history after upserting every weekly release row."""
    t = Tables(spark, data_dir)
    return upsert_releases(t.releases, path or history_path(spark, data_dir))
