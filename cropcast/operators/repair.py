"""Prices as they were meant: numbers read from loosely written texts, bag prices turned into prices per kg.

A county's usual price is the median of everything read for it. It comes from
counts of equal price texts, each read once, so a county with a third of all rows
costs no more than its distinct texts; the rows themselves are never sorted or
gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.text import is_plain_number, leading_day, parse_day, read_price, strip_space, week_start
from cropcast.operators.feeds import KEY, WEEK, commodity_filter, only_counties
from cropcast.sources.storage import small_side

BAG_KG = 90
#: So many times the usual price make a bag price.
BAG_RATIO = 20


def _usable(feed: DataFrame, name: str, source_id: str) -> DataFrame:
    """Rows with a county and a valid date, both of which are checked once only."""
    usable = feed.where((strip_space("county") != "") & parse_day("obs_date").isNotNull())
    return usable.select(
        F.lit(name).alias("feed"),
        F.col(source_id).alias("source_id"),
        strip_space("county").alias("county"),
        "commodity_classification",
        leading_day("obs_date").alias("obs_date"),
        F.col("wholesale").alias("price_text"),
    )


def county_medians(rows: DataFrame) -> DataFrame:
    """The exact ``median`` of all numbers that a county's price texts hold; the mean of the middle two for even counts."""
    texts = rows.groupBy("county", "price_text").agg(F.count(F.lit(1)).alias("_n"))
    read = texts.select("county", read_price("price_text").alias("number"), "_n")
    # texts without a number count 0; a filter would move below the first grouping and read the text of every row
    counts = read.groupBy("county", "number").agg(F.sum(F.when(F.col("number").isNull(), 0).otherwise(F.col("_n"))).alias("_n"))
    group = Window.partitionBy("county")
    upto = counts.withColumn("_upto", F.sum("_n").over(group.orderBy("number"))).withColumn("_all", F.sum("_n").over(group))
    low = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("number")))
    high = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col("number")))
    return upto.groupBy("county").agg((low / 2 + high / 2).alias("median"))


def _repaired(rows: DataFrame) -> DataFrame:
    usual = small_side(county_medians(rows))
    rows = rows.withColumn("number", read_price("price_text"))
    number, text = F.col("number"), F.col("price_text")
    bag = F.coalesce((F.col("median") > 0) & (number >= BAG_RATIO * F.col("median")), F.lit(False))
    repair: Column = F.when(bag, "bag").when(is_plain_number(text), "none").otherwise("text")
    return rows.join(usual, "county", "left").select(
        "feed",
        "source_id",
        "county",
        "commodity_classification",
        "obs_date",
        "price_text",
        F.when(bag, number / BAG_KG).otherwise(number).alias("price"),
        F.when(number.isNotNull(), repair).alias("repair"),
    )


def repaired_market(market: DataFrame) -> DataFrame:
    """Every usable market row with its repaired ``price`` and what was done to it (``repair``).

    ``repair`` is 'bag' for a bag price, 'text' for a number that only a lenient
    reading finds, else 'none'; both columns are null when the text holds no
    number. Repeated rows all stay and all count for the median.
    """
    return _repaired(_usable(market, "market_prices", "market_id"))


def repaired_trader(trader: DataFrame) -> DataFrame:
    """As ``repaired_market`` for transactions, of which re-sent copies count once."""
    return _repaired(_usable(trader, "trader_prices", "txn_id").dropDuplicates(["source_id"]))


def weekly_repaired(rows: DataFrame, value_name: str, counties: DataFrame | None = None) -> DataFrame:
    """Mean repaired white-maize price per county and Monday week; a week without a readable price is null."""
    maize = commodity_filter(rows).select(F.col("county").alias(KEY), week_start("obs_date").alias(WEEK), "price")
    kept = maize if counties is None else only_counties(maize, counties)
    return kept.groupBy(KEY, WEEK).agg(F.avg("price").alias(value_name))
