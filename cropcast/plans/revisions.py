"""How forecasts moved from week to week as data arrived.

Each past state of the weekly refresh is rebuilt from sums. Weekly price sums
are kept by the refresh at which their rows were first known, so the state at
any refresh is the sum over the earlier ones, and each feed is read once for
all of them. Panels, fits and forecasts of all refreshes then run side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.operators import features as feat
from cropcast.operators import feeds, forecast, model, panel
from cropcast.operators import releases as rel
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables

KEY = "county_norm"
WEEK = "week_start"
VINTAGE = "vintage"


def refresh_days(releases: DataFrame) -> list[dt.date]:
    """The Mondays (00:00 UTC) that follow a week in which a release was published: at most one a week."""
    days = F.floor(F.unix_seconds("published_at") / 86400)
    # day 4 of the epoch was a Monday
    monday = (days - F.pmod(days - 4, F.lit(7)) + 7).cast("int")
    rows = releases.select(F.date_add(F.lit(dt.date(1970, 1, 1)), monday).alias(VINTAGE)).where(f"{VINTAGE} is not null").distinct().collect()
    return sorted(row[VINTAGE] for row in rows)


def first_known(time: str, vintages: Sequence[dt.date]) -> Column:
    """The first of the ascending ``vintages`` whose day starts after ``time``; null if none does."""
    found = F.lit(None).cast("date")
    for day in reversed(vintages):
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        found = F.when(F.col(time) < F.lit(start), F.lit(day)).otherwise(found)
    return found


def at_each_vintage(rows: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Each row once for every vintage from its ``known`` on, as column ``vintage``."""
    days = F.array(*[F.lit(day) for day in vintages]) if vintages else F.array().cast("array<date>")
    return rows.withColumn(VINTAGE, F.explode(F.filter(days, lambda day: day >= F.col("known")))).drop("known")


def covariate_by_vintage(market: DataFrame, counties: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Weekly covariate means as they stood at each vintage."""
    known = market.withColumn("known", first_known("loaded_at", vintages)).where("known is not null")
    sums = at_each_vintage(feeds.white_maize_weekly_sums(known, counties, by=["known"]), vintages)
    state = sums.groupBy(VINTAGE, KEY, WEEK).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return feeds.mean_of_sums(state, "kamis_price", by=[VINTAGE])


def target_by_vintage(trader: DataFrame, releases: DataFrame, counties: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Weekly target means as they stood at each vintage, with the releases published until then."""
    known = trader.withColumn("known", first_known("loaded_at", vintages)).where("known is not null")
    txns = feeds.deduplicated_transactions(known, counties, [F.min("known").alias("known")])
    traded = at_each_vintage(txns.groupBy("known", KEY, WEEK).agg(F.sum("price").alias("_sum"), F.count("price").alias("_n")), vintages)
    published = rel.accepted(rel.conform_releases(releases)).withColumn("known", first_known("published_at", vintages))
    latest = at_each_vintage(published, vintages).groupBy(VINTAGE, F.col("county").alias(KEY), WEEK).agg(
        F.max_by(F.struct("price"), "published_at").alias("_last")
    )
    price = F.col("_last.price")
    released = feeds.only_counties(latest, counties).select(VINTAGE, KEY, WEEK, price.alias("_sum"), price.isNotNull().cast("long").alias("_n"))
    state = traded.unionByName(released).groupBy(VINTAGE, KEY, WEEK).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return feeds.mean_of_sums(state, "agri_price", by=[VINTAGE])


def forecast_revisions(
    spark: SparkSession, data_dir: str, targets: tuple[dt.date, ...] = forecast.TARGET_WEEKS
) -> DataFrame:
    """The forecast of each target week at every weekly refresh, beside the one before it.

    There is a refresh on each Monday that follows a release. It knows the feed
    rows loaded and the releases published before that day, and makes panel,
    fit and forecast anew from them. A refresh without training rows, and a
    target week that the panel has reached, have no forecast.
    """
    t = Tables(spark, data_dir)
    vintages, by = refresh_days(t.releases), [VINTAGE]
    counties = snapshot(feeds.target_counties(t.template))
    cov = snapshot(covariate_by_vintage(t.market, counties, vintages))
    tgt = snapshot(target_by_vintage(t.trader, t.releases, counties, vintages))
    each = at_each_vintage(counties.withColumn("known", F.lit(min(vintages, default=None)).cast("date")), vintages)
    p = snapshot(panel.price_panel(cov, tgt, each, by=by))
    rows = snapshot(feat.training_rows(feat.covariate_lags(p, by=by), by=by))
    paths = forecast.forecasts_by_group(p, model.fit_price_models(rows, by), max(targets)).where(F.col(WEEK).isin(*targets))
    before = F.lag("agr_pred").over(Window.partitionBy("county", WEEK).orderBy(VINTAGE))
    return paths.select(VINTAGE, "county", WEEK, "agr_pred", before.alias("previous_pred"))
