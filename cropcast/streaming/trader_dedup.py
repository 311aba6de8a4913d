"""Typed trader transactions from a stream, one row per txn_id whatever the delay.

``dropDuplicates`` on txn_id without a watermark remembers every id seen, in
the query's checkpointed state, so a transaction re-sent months later or
after a restart never yields a second row. For very large id counts the
RocksDB state store provider keeps that state off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.plans.ingest import TRADER_COLUMNS, typed_trader
from cropcast.sources.tables import TRADER_SCHEMA
from cropcast.streaming.common import read_arrivals, run_to_end, write_batch


def _sink(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("reject_reason").isNull()).select(*TRADER_COLUMNS), f"{out_dir}/typed", batch_id)
            write_batch(batch.where(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return handle


def start_trader_dedup(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True, files_per_batch: int | None = None):
    rows = typed_trader(read_arrivals(spark, source_dir, TRADER_SCHEMA, files_per_batch)).dropDuplicates(["txn_id"])
    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_sink(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_trader_dedup(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Process every arrived file; return the typed target table."""
    run_to_end(start_trader_dedup(spark, source_dir, out_dir))
    return spark.read.parquet(f"{out_dir}/typed").select(*TRADER_COLUMNS)
