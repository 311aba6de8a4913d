"""Weekly grids, gap filling and smoothing over keyed series.

Every window here is partitioned by the series key and ordered by week, so
a partition holds one series of at most a few hundred weekly rows no matter
how large the raw feeds grow; the work scales with the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "county_norm"
WEEK = "week_start"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys: str | Sequence[str] = KEY, order: str = WEEK) -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy(order)


def mondays(lo: Column, hi: Column) -> Column:
    """Every Monday from ``lo`` to ``hi`` inclusive; empty when either is null or lo > hi."""
    return F.when(
        lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))


def global_week_grid(weekly: DataFrame, keys: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """Every Monday of ``weekly``'s overall range for every row of ``keys``.

    The two bounds are one scalar subquery, evaluated once and inlined as
    literals, so the grid is a per-key explode with no join at all. With ``by``,
    each of its groups has a range of its own.
    """
    if by:
        bounds = weekly.groupBy(*by).agg(F.min(WEEK).alias("_lo"), F.max(WEEK).alias("_hi"))
        return keys.join(bounds, list(by)).select(*by, key, F.explode(mondays(F.col("_lo"), F.col("_hi"))).alias(WEEK))
    lo = weekly.select(F.min(WEEK)).scalar()
    hi = weekly.select(F.max(WEEK)).scalar()
    # Each bound is referenced once so Spark merges them into one subquery;
    # with no weeks both are null and the sequence is null, giving no rows.
    return keys.select(key, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias(WEEK))


def key_week_grid(weekly: DataFrame, keys: str | Sequence[str] = KEY) -> DataFrame:
    """Every Monday from each key's own first to last week; keys absent get none."""
    ks = _keys(keys)
    bounds = weekly.groupBy(*ks).agg(F.min(WEEK).alias("_lo"), F.max(WEEK).alias("_hi"))
    return bounds.select(*ks, F.explode(mondays(F.col("_lo"), F.col("_hi"))).alias(WEEK))


def densify(grid: DataFrame, weekly: DataFrame, value: str, keys=KEY) -> DataFrame:
    """Left-join observed weekly values onto the grid; ``observed`` marks matched rows."""
    ks = _keys(keys)
    obs = weekly.select(*ks, WEEK, value, F.lit(True).alias("observed"))
    return grid.join(obs, [*ks, WEEK], "left").select(
        *ks, WEEK, value, F.coalesce("observed", F.lit(False)).alias("observed")
    )


def forward_fill(value: str, keys=KEY, order: str = WEEK) -> Column:
    """Latest non-null value at or before the row in the same series."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(w)


def first_value(value: str, keys=KEY, order: str = WEEK) -> Column:
    """First non-null value of the whole series (one pass per partition)."""
    w = series_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.first(value, ignorenulls=True).over(w)


def fill_gaps(value: str, keys=KEY, order: str = WEEK) -> Column:
    """Carry forward without limit, then fill the leading gap from the first value.

    After a forward fill only leading nulls remain, so a back fill reduces to
    the series' first non-null value; this avoids a quadratic
    current-row-to-end frame.
    """
    return F.coalesce(forward_fill(value, keys, order), first_value(value, keys, order))


def centred_mean(value: str, keys=KEY, order: str = WEEK) -> Column:
    """Mean of non-null values of the previous, current and next row."""
    return F.avg(value).over(series_window(keys, order).rowsBetween(-1, 1))


def trailing_mean(value: str, keys=KEY, order: str = WEEK, width: int = 3) -> Column:
    """Mean of non-null values of the current and ``width - 1`` previous rows."""
    return F.avg(value).over(series_window(keys, order).rowsBetween(-(width - 1), 0))


def fill_series_gaps(dense: DataFrame, value: str = "kamis_price") -> DataFrame:
    """Add ``ffill_price`` and ``filled_price`` to a dense series."""
    return dense.select(
        KEY,
        WEEK,
        value,
        forward_fill(value).alias("ffill_price"),
        fill_gaps(value).alias("filled_price"),
    )


def smooth_series(filled: DataFrame, centred: bool, value: str = "filled_price") -> DataFrame:
    """Three-week centred or trailing mean of a filled series."""
    smooth = centred_mean(value) if centred else trailing_mean(value)
    return filled.select(KEY, WEEK, value, smooth.alias("smooth"))


def dense_weekly_all_series(all_series: DataFrame) -> DataFrame:
    """Gap-free weekly price per (county, commodity), carried forward between observations.

    Each series spans its first to last week with a non-null mean; a null
    commodity is a series of its own. Every observation is repeated up to the
    week before the next one, so the weekly means are read once and joined with nothing.
    """
    keys = [KEY, "commodity_classification"]
    until = F.date_sub(F.lead(WEEK).over(series_window(keys)), 7)
    observed = all_series.where(F.col("mean_price").isNotNull()).select(
        *keys, F.col(WEEK).alias("_seen"), F.col("mean_price").alias("price"), F.coalesce(until, WEEK).alias("_until")
    )
    return observed.select(
        *keys, F.explode(mondays(F.col("_seen"), F.col("_until"))).alias(WEEK), "price", "_seen"
    ).select(*keys, WEEK, "price", (F.col(WEEK) == F.col("_seen")).alias("observed"))


def longest_gap(weekly: DataFrame, counties: DataFrame, value: str = "kamis_price") -> DataFrame:
    """Missing weeks inside each county's observed range and the longest run of them.

    Uses gaps between consecutive observed weeks (a lag over the observed
    rows only), so no grid is materialised: a gap of ``d`` days between
    observations hides ``d/7 - 1`` missing Mondays.
    """
    obs = weekly.where(F.col(value).isNotNull()).select(KEY, WEEK)
    w = series_window()
    gaps = obs.select(
        KEY,
        WEEK,
        (F.datediff(F.col(WEEK), F.lag(WEEK).over(w)) / 7 - 1).cast("long").alias("_gap"),
    )
    per = gaps.groupBy(KEY).agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_gap"), F.lit(0)).alias("missing_weeks"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"),
    )
    out = counties.join(per, KEY, "left")
    return out.select(
        F.col(KEY).alias("county"),
        "first_week",
        "last_week",
        F.coalesce(F.col("_n") + F.col("missing_weeks"), F.lit(0)).cast("long").alias("span_weeks"),
        F.coalesce("missing_weeks", F.lit(0)).cast("long").alias("missing_weeks"),
        F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap"),
    )
