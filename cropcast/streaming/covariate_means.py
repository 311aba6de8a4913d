"""Weekly covariate means maintained while market rows arrive, late rows included.

The streaming aggregate keeps a running sum and count per (county, week)
with no watermark, so a row that lands months after its week still updates
it; the state is bounded by the number of county-weeks. Update mode emits
only the weeks a batch touched, for those who follow the changes. The current
means are read from the state itself, so their cost doesn't grow with the
number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import feeds
from cropcast.sources.tables import MARKET_SCHEMA
from cropcast.sources.storage import path_exists
from cropcast.streaming.common import read_arrivals, run_to_end, write_batch

KEYS = ["county_norm", "week_start"]


def weekly_means_stream(market_stream: DataFrame, template: DataFrame) -> DataFrame:
    obs = feeds.typed_observations(feeds.commodity_filter(market_stream))
    obs = feeds.only_counties(obs, feeds.target_counties(template))
    return obs.groupBy(*KEYS).agg(F.avg("price").alias("kamis_price"))


def start_weekly_covariate_means(
    spark: SparkSession, source_dir: str, template: DataFrame, out_dir: str, available_now: bool = True, files_per_batch: int | None = None
):
    means = weekly_means_stream(read_arrivals(spark, source_dir, MARKET_SCHEMA, files_per_batch), template)
    writer = (
        means.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(lambda df, bid: write_batch(df, f"{out_dir}/changes", bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The mean of each county-week after the last complete batch, from the stream's state; none before the first."""
    checkpoint = f"{out_dir}/_checkpoint"
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], "county_norm string, week_start date, kamis_price double")
    total = F.col("value")
    mean = F.when(total["count"] > 0, total["sum"] / total["count"])
    return spark.read.format("statestore").load(checkpoint).select("key.*", mean.alias("kamis_price"))


def run_weekly_covariate_means(spark: SparkSession, source_dir: str, template: DataFrame, out_dir: str) -> DataFrame:
    """Process every arrived file; return the current mean of each county-week."""
    run_to_end(start_weekly_covariate_means(spark, source_dir, template, out_dir))
    return current_means(spark, out_dir)
