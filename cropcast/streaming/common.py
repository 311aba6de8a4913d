"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir``, oldest first, all new ones at once unless limited."""
    arrivals = spark.readStream.schema(schema)
    return (arrivals.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else arrivals).parquet(source_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
