"""Cleaning raw feeds and averaging them per key and week.

The raw feeds are the largest inputs, so everything here is written to keep
the heavy work map-side: filters reach the Parquet scan, text is typed with
built-in expressions, and weekly means are partial aggregates (sum and count
per partition) before the only shuffle, which carries one row per
(key, week, partition) rather than one per observation. A county that holds a
large share of all rows therefore costs no more than its share of map tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import (
    county_of_id,
    normalize_key,
    parse_day,
    parse_price,
    week_start,
)

WHITE_MAIZE = "White_Maize"
KEY = "county_norm"
WEEK = "week_start"


def target_counties(template: DataFrame) -> DataFrame:
    """Distinct county texts before '_Week_' in the template ids (``county_norm``)."""
    return (
        template.select(county_of_id("id").alias(KEY))
        .where(F.col(KEY).isNotNull())
        .distinct()
    )


def commodity_filter(df: DataFrame, pattern: str = WHITE_MAIZE) -> DataFrame:
    """Rows whose commodity contains ``pattern`` (case-sensitive; null never does).

    A literal ``contains`` is pushed into the Parquet scan as StringContains.
    """
    return df.where(F.col("commodity_classification").contains(pattern))


def typed_observations(
    df: DataFrame, price_col: str = "wholesale", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Key, day, Monday and price of each feed row with a usable key and date.

    Rows with a null or blank county or an invalid date are dropped; a junk
    price becomes null and the row still counts.
    """
    typed = df.select(
        *keep,
        normalize_key("county").alias(KEY),
        parse_day("obs_date").alias("obs_day"),
        parse_price(price_col).alias("price"),
    ).where(F.col(KEY).isNotNull() & F.col("obs_day").isNotNull())
    return typed.withColumn(WEEK, week_start("obs_day"))


def only_counties(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Semi join on ``county_norm``.

    The county list is a small dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(counties, KEY, "left_semi")


def weekly_mean(obs: DataFrame, value_name: str) -> DataFrame:
    """Mean of non-null prices per (county_norm, week_start); all-null weeks stay null."""
    return obs.groupBy(KEY, WEEK).agg(F.avg("price").alias(value_name))


def by_raw_texts(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate by the raw county and date texts first, then type those texts.

    A feed repeats the same county and date texts on many rows, so trimming
    the county and validating the date once per distinct pair, after the
    partial aggregate has collapsed the rows, does that work on a small
    fraction of the input and in parallel reducers rather than in the scan.
    Rows whose county or date is unusable drop out after typing.
    """
    g = df.groupBy("county", "obs_date", *keys).agg(*aggs)
    typed = g.select(
        normalize_key("county").alias(KEY),
        parse_day("obs_date").alias("obs_day"),
        *keys,
        *[c for c in g.columns if c not in ("county", "obs_date", *keys)],
    ).where(F.col(KEY).isNotNull() & F.col("obs_day").isNotNull())
    return typed.withColumn(WEEK, week_start("obs_day"))


def white_maize_weekly_sums(market: DataFrame, counties: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sum and count of white-maize prices per county and week (``_sum``, ``_n``), and per column ``by`` if given.

    Sums and counts add up across batches of rows, which makes this the
    state an incremental refresh keeps.
    """
    price = parse_price("wholesale")
    pairs = by_raw_texts(
        commodity_filter(market), list(by), [F.sum(price).alias("_sum"), F.count(price).alias("_n")]
    )
    if counties is not None:
        pairs = only_counties(pairs, counties)
    return pairs.groupBy(*by, KEY, WEEK).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))


def mean_of_sums(sums: DataFrame, value_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Weekly means from (county_norm, week_start, _sum, _n); null where no price counted."""
    return sums.select(
        *by, KEY, WEEK, F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias(value_name)
    )


def white_maize_weekly(market: DataFrame, counties: DataFrame | None = None) -> DataFrame:
    """Mean white-maize market price per county and Monday week (``kamis_price``).

    Repeated rows count each time, as the market feed has no row id. Price
    sums and counts are pre-aggregated per raw (county, date) text pair and
    combined per normalized county and week; ``counties`` optionally limits
    the counties kept.
    """
    return mean_of_sums(white_maize_weekly_sums(market, counties), "kamis_price")


def weekly_covariate_price(market: DataFrame, template: DataFrame) -> DataFrame:
    """White-maize market prices in the target counties, averaged per Monday week."""
    return white_maize_weekly(market, target_counties(template))


def deduplicated_transactions(trader: DataFrame, counties: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """One observation per txn_id of white-maize trader rows in the given counties.

    Re-sent transactions repeat their row exactly, so grouping by
    (county, week, txn_id) collapses them; the partial aggregate drops most
    copies before the shuffle, and hashing on txn_id spreads a busy county
    over all reducers. ``more`` holds further aggregates over the copies, of
    which the feed may have a column ``known``.
    """
    known = [c for c in ("known",) if c in trader.columns]
    obs = typed_observations(commodity_filter(trader), keep=("txn_id", *known))
    obs = only_counties(obs, counties)
    return obs.groupBy(KEY, WEEK, "txn_id").agg(F.max("price").alias("price"), *more)


def weekly_target_price(
    trader: DataFrame, template: DataFrame, extra: DataFrame | None = None
) -> DataFrame:
    """White-maize trader prices in the target counties, one vote per transaction.

    ``extra`` optionally adds observations ``(county_norm, week_start, price)``
    to the weekly groups, such as conformed weekly releases; each extra row is
    one more value in its week's mean, and a null price still creates the week.
    """
    counties = target_counties(template)
    obs = deduplicated_transactions(trader, counties).select(KEY, WEEK, "price")
    if extra is not None:
        obs = obs.unionByName(only_counties(extra.select(KEY, WEEK, "price"), counties))
    return weekly_mean(obs, "agri_price")


def weekly_price_all_series(market: DataFrame) -> DataFrame:
    """Weekly count, mean, min and max price for every county and commodity.

    A null commodity is its own series. This is the weekly mean at full
    width: no commodity or county filter; counts, sums and extremes are
    pre-aggregated per raw text triple and then combined per week.
    """
    price = parse_price("wholesale")
    pairs = by_raw_texts(
        market,
        ["commodity_classification"],
        [
            F.count(F.lit(1)).alias("_rows"),
            F.count(price).alias("_n"),
            F.sum(price).alias("_sum"),
            F.min(price).alias("_min"),
            F.max(price).alias("_max"),
        ],
    )
    g = pairs.groupBy(KEY, "commodity_classification", WEEK).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_n").alias("n_prices"),
        F.sum("_sum").alias("_sum"),
        F.min("_min").alias("min_price"),
        F.max("_max").alias("max_price"),
    )
    return g.select(
        KEY,
        "commodity_classification",
        WEEK,
        "n_rows",
        "n_prices",
        F.when(F.col("n_prices") > 0, F.col("_sum") / F.col("n_prices")).alias("mean_price"),
        "min_price",
        "max_price",
    )


def white_maize_rows(market: DataFrame) -> DataFrame:
    """Raw market rows whose commodity contains 'White_Maize', columns unchanged."""
    return commodity_filter(market)


def stacked_weekly_series(covariate: DataFrame, target: DataFrame) -> DataFrame:
    """Both weekly series in one long table labelled 'covariate' and 'target'."""
    cov = covariate.select(
        F.lit("covariate").alias("dataset"), KEY, WEEK, F.col("kamis_price").alias("price")
    )
    tgt = target.select(
        F.lit("target").alias("dataset"), KEY, WEEK, F.col("agri_price").alias("price")
    )
    return cov.unionByName(tgt)
