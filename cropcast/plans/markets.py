"""Where prices stand: repaired feeds, price watch, market index, best places to sell, leading counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.functions.text import week_start
from cropcast.operators import feeds, geo, leading, market_index, price_watch, repair
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables


def repair_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row of both feeds with the price per kg that its text means, and what was repaired."""
    t = Tables(spark, data_dir)
    return repair.repaired_market(t.market).unionByName(repair.repaired_trader(t.trader))


def seasonal_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's weekly price of each commodity against the same season of earlier years."""
    rows = repair.repaired_market(Tables(spark, data_dir).market).where("price is not null")
    series = ["county", "commodity_classification"]
    weekly = rows.groupBy(*series, week_start("obs_date").alias("week_start")).agg(F.avg("price").alias("price"))
    return price_watch.seasonal_deviation(weekly, series)


def market_mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly white-maize price index per county, unmoved by which markets reported."""
    rows = feeds.commodity_filter(repair.repaired_market(Tables(spark, data_dir).market)).where("price > 0")
    return market_index.market_index(rows.select("county", "source_id", week_start("obs_date").alias("week_start"), "price"))


def best_selling_county(spark: SparkSession, data_dir: str, reach_km: float = 150.0, cost: float = 0.01) -> DataFrame:
    """Per county and week, where within ``reach_km`` white maize sells best at ``cost`` per kg and km, and what that gains."""
    t = Tables(spark, data_dir)
    weekly = repair.weekly_repaired(repair.repaired_market(t.market), "price").where("price is not null")
    weekly = weekly.withColumnRenamed(feeds.KEY, "county")
    return price_watch.best_sales(weekly, geo.pairs_within(t.centroids, reach_km), cost)


def leading_market_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target county the three counties whose market prices best anticipate its trader price."""
    t = Tables(spark, data_dir)
    target = feeds.weekly_target_price(t.trader, t.template).withColumnRenamed("agri_price", "price")
    source = feeds.white_maize_weekly(t.market).withColumnRenamed("kamis_price", "price")
    return leading.leading_series(snapshot(target), snapshot(source))
