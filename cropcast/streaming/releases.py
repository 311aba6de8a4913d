"""Weekly releases applied as they are published.

Each micro-batch of release rows is conformed and merged into the target
history table, a row replacing the held one only when it is published
later; replaying a batch after a failure merges the same rows again and
changes nothing. The refresh variant rebuilds and republishes the
submission whenever a batch changed the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import releases as rel
from cropcast.plans.releases import release_history, upsert_releases
from cropcast.plans.submission import published_submission, run_submission
from cropcast.sources.tables import RELEASES_SCHEMA, Tables
from cropcast.sources.tablestore import read_table_version, replace_table, table_exists
from cropcast.streaming.common import read_arrivals, run_to_end


def start_release_upsert(spark: SparkSession, source_dir: str, history: str, out_dir: str,
                         after_batch=None, available_now: bool = True, files_per_batch: int | None = None):
    """Merge arriving releases into ``history``; ``after_batch`` is called with the history after each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        after = upsert_releases(batch, history)
        if after_batch is not None:
            after_batch(after)

    writer = (
        read_arrivals(spark, source_dir, RELEASES_SCHEMA, files_per_batch)
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_release_upsert(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Apply every arrived release file; return the target history."""
    history = f"{out_dir}/history"
    run_to_end(start_release_upsert(spark, source_dir, history, out_dir))
    return release_history(spark, history)


def refresh_submission(tables: Tables, history: DataFrame, out_dir: str) -> None:
    """Publish the submission for ``history`` under ``out_dir`` unless the last one published was made from it.

    What was published is noted last. After a stop in between, the next call
    publishes again.
    """
    spark, noted = tables.spark, f"{out_dir}/published_history"
    rows, digest = history.agg(
        F.count("*"), F.sum(F.xxhash64(*rel.HISTORY_COLUMNS).cast("decimal(38,0)")).cast("string")
    ).first()
    state = f"{rows}:{digest}"
    if table_exists(spark, noted) and read_table_version(spark, noted).first()["state"] == state:
        return
    run_submission(tables, out_dir, rel.as_target_observations(history))
    replace_table(spark.createDataFrame([(state,)], "state string"), noted)


def run_refresh_forecast(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str) -> DataFrame:
    """Republish the submission after every release batch that changes history.

    Feeds and template come from ``data_dir``. Returns the submission last
    published under ``out_dir/publish``; without any release, that of the
    feeds alone.
    """
    history, publish_dir, tables = f"{out_dir}/history", f"{out_dir}/publish", Tables(spark, data_dir)

    def refresh(after: DataFrame) -> None:
        refresh_submission(tables, after, publish_dir)

    run_to_end(start_release_upsert(spark, source_dir, history, out_dir, after_batch=refresh))
    refresh(release_history(spark, history))
    return published_submission(spark, publish_dir)
