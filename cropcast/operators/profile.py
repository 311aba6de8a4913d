"""Coverage, overlap and agreement of the two weekly feeds, and raw-text profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import (
    forecast_id,
    iso_week,
    normalize_key,
    parse_day,
    parse_price,
    week_start,
)
from cropcast.operators.timeseries import KEY, WEEK, mondays

DATASETS = ("covariate", "target")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def coverage(covariate: DataFrame, target: DataFrame) -> DataFrame:
    """First and last week and distinct week count per county and dataset."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col(KEY).alias("county")).agg(
            F.min(WEEK).alias("min_date"),
            F.max(WEEK).alias("max_date"),
            F.count_distinct(WEEK).alias("weeks"),
            F.lit(name).alias("dataset"),
        )

    return one(covariate, DATASETS[0]).unionByName(one(target, DATASETS[1]))


def coverage_pivot(cov: DataFrame) -> DataFrame:
    """County x dataset table of week counts as doubles, 0.0 where absent."""
    wide = cov.groupBy("county").pivot("dataset", list(DATASETS)).agg(F.avg("weeks"))
    return wide.select(
        "county",
        F.coalesce(F.col(DATASETS[0]), F.lit(0.0)).alias("covariate_weeks"),
        F.coalesce(F.col(DATASETS[1]), F.lit(0.0)).alias("target_weeks"),
    )


def overlap(covariate: DataFrame, target: DataFrame) -> DataFrame:
    """County-weeks present in both weekly feeds, with the target-minus-covariate spread."""
    j = target.select(KEY, WEEK, "agri_price").join(
        covariate.select(KEY, WEEK, "kamis_price"), [KEY, WEEK], "inner"
    )
    diff = F.col("agri_price") - F.col("kamis_price")
    return j.select(KEY, WEEK, "agri_price", "kamis_price", diff.alias("diff"), F.abs(diff).alias("abs_diff"))


def agreement(ov: DataFrame) -> DataFrame:
    """Per county: overlap rows, Pearson correlation, mean bias and mean absolute difference.

    The correlation is null with two rows or fewer, with any null price, or
    when either series is constant (a zero deviation), instead of raising.
    Statistics are rounded half-to-even to three decimals.
    """
    g = ov.groupBy(F.col(KEY).alias("county")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("diff").alias("_complete"),
        F.covar_samp("agri_price", "kamis_price").alias("_cov"),
        F.stddev_samp("agri_price").alias("_sa"),
        F.stddev_samp("kamis_price").alias("_sk"),
        F.avg(F.abs("agri_price")).alias("_ma"),
        F.avg(F.abs("kamis_price")).alias("_mk"),
        F.avg("diff").alias("_bias"),
        F.avg("abs_diff").alias("_mae"),
    )
    # means of a constant price differ in their last bits, so a deviation that small is none
    varies = (F.col("_sa") > 1e-9 * F.col("_ma")) & (F.col("_sk") > 1e-9 * F.col("_mk"))
    ok = (F.col("n") > 2) & (F.col("_complete") == F.col("n")) & varies
    corr = F.when(ok, F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sk")))
    return g.select(
        "county",
        "n",
        F.bround(corr, 3).alias("corr"),
        F.bround("_bias", 3).alias("mean_bias"),
        F.bround("_mae", 3).alias("mae"),
    )


def distinct_counties(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct normalized county keys per named feed."""
    parts = [
        df.select(F.lit(name).alias("feed"), normalize_key("county").alias(KEY))
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(KEY).isNotNull()).distinct()


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and emptiness of each table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            (F.col("n_rows") == 0).alias("is_empty"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def week_bounds(covariate: DataFrame, target: DataFrame) -> DataFrame:
    """One row of first/last weeks of each feed and the span covering both."""
    c = covariate.agg(F.min(WEEK).alias("cov_first"), F.max(WEEK).alias("cov_last"))
    t = target.agg(F.min(WEEK).alias("tgt_first"), F.max(WEEK).alias("tgt_last"))
    both = c.select(
        "cov_first",
        "cov_last",
        t.select("tgt_first").scalar().alias("tgt_first"),
        t.select("tgt_last").scalar().alias("tgt_last"),
    )
    return both.select(
        "*",
        F.least("cov_first", "tgt_first").alias("span_first"),
        F.greatest("cov_last", "tgt_last").alias("span_last"),
    )


def target_row_counts(market: DataFrame, trader: DataFrame, counties: DataFrame) -> DataFrame:
    """Raw market rows, trader rows and distinct transactions per target county."""
    m = (
        market.select(normalize_key("county").alias(KEY))
        .join(counties, KEY, "left_semi")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("market_rows"))
    )
    t = (
        trader.select("txn_id", normalize_key("county").alias(KEY))
        .join(counties, KEY, "left_semi")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("trader_rows"), F.count_distinct("txn_id").alias("trader_txns"))
    )
    out = counties.join(m, KEY, "left").join(t, KEY, "left")
    return out.select(
        F.col(KEY).alias("county"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("market_rows", "trader_rows", "trader_txns")],
    )


def late_arrivals(feeds: dict[str, DataFrame], grace_days: int = 13) -> DataFrame:
    """Per feed, county and week: rows landing after the week closed plus a week.

    A row is late when the UTC date of ``loaded_at`` is after
    ``week_start + grace_days``; only weeks with a late row are reported.
    Rows are first counted per raw (county, date) text and landing day, so
    keys and dates are typed once per distinct combination.
    """
    from cropcast.operators.feeds import by_raw_texts

    rows = None
    for name, df in feeds.items():
        landed = df.withColumn("_landed", utc_date("loaded_at"))
        part = by_raw_texts(landed, ["_landed"], [F.count(F.lit(1)).alias("_rows")]).withColumn(
            "feed", F.lit(name)
        )
        rows = part if rows is None else rows.unionByName(part)
    late = F.col("_landed") > F.date_add(F.col(WEEK), grace_days)
    g = rows.groupBy("feed", KEY, WEEK).agg(
        F.coalesce(F.sum(F.when(late, F.col("_rows"))), F.lit(0)).cast("long").alias("late_rows"),
        F.sum("_rows").cast("long").alias("total_rows"),
        F.max(F.datediff(F.col("_landed"), F.col("obs_day"))).cast("int").alias("max_delay_days"),
    )
    return g.where(F.col("late_rows") > 0)


def county_texts(feeds: list[DataFrame]) -> DataFrame:
    """Each distinct raw county text with its normalized key and whether it changed."""
    texts = None
    for df in feeds:
        part = df.select(F.col("county").alias("raw_county"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("raw_county").isNotNull()).distinct()
    norm = normalize_key("raw_county")
    return texts.select(
        "raw_county", norm.alias(KEY), (~norm.eqNullSafe(F.col("raw_county"))).alias("changed")
    )


def date_texts(feeds: list[DataFrame]) -> DataFrame:
    """Each distinct observation-date text parsed to day, Monday, ISO week and month."""
    texts = None
    for df in feeds:
        part = df.select("obs_date")
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("obs_date").isNotNull()).distinct()
    day = parse_day("obs_date")
    monday = week_start(day)
    return texts.select(
        "obs_date",
        day.isNotNull().alias("valid"),
        day.alias("obs_day"),
        monday.alias(WEEK),
        iso_week(monday).alias("week_of_year"),
        F.month(monday).alias("month"),
    )


def price_text_values(frames: list[DataFrame]) -> DataFrame:
    """Each distinct non-null text of the given one-column frames and its value."""
    texts = None
    for df in frames:
        part = df.toDF("price_text")
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", parse_price("price_text").alias("value"))


def single_series(covariate: DataFrame, target: DataFrame, county: str | None = None) -> DataFrame:
    """Both weekly series of one county side by side (full outer on week).

    Without an explicit county, the one with the most covariate weeks is
    chosen (ties to the smaller name) by a scalar subquery.
    """
    if county is None:
        chosen = (
            covariate.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(KEY).asc())
            .limit(1)
            .select(KEY)
            .scalar()
        )
    else:
        chosen = F.lit(county)
    c = covariate.where(F.col(KEY) == chosen).select(WEEK, "kamis_price")
    t = target.where(F.col(KEY) == chosen).select(WEEK, "agri_price")
    j = c.join(t, WEEK, "full")
    return j.select(chosen.alias(KEY), WEEK, "kamis_price", "agri_price")


def id_calendar(
    counties: DataFrame,
    template: DataFrame,
    first: dt.date = dt.date(2025, 11, 24),
    last: dt.date = dt.date(2026, 1, 5),
) -> DataFrame:
    """Submission id of every county and forecast Monday, flagged when the template holds it."""
    cal = counties.select(
        F.col(KEY).alias("county"), F.explode(mondays(F.lit(first), F.lit(last))).alias(WEEK)
    ).withColumn("id", forecast_id("county", WEEK))
    held = template.select("id", F.lit(True).alias("_held")).distinct()
    return cal.join(held, "id", "left").select(
        "county", WEEK, "id", F.coalesce("_held", F.lit(False)).alias("in_template")
    )
