"""Which series run ahead of others: correlations of prices with earlier prices elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series of each side that meet in one task.
BLOCK = 256
#: Values this close to each other, relative to their size, are constant.
CONSTANT = 1e-9
_FOUND = "county_norm string, source_county string, lag_weeks int, n long, corr double"


def _week(column: str) -> F.Column:
    return (F.datediff(column, F.lit("1970-01-05").cast("date")) / 7).cast("int")


def _varies(values: np.ndarray) -> np.ndarray:
    low, high = np.fmin.reduce(values, axis=0), np.fmax.reduce(values, axis=0)
    return high - low > CONSTANT * np.maximum(np.abs(low), np.abs(high))


def _correlations(prices: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and correlation of ``prices`` with each column of ``earlier``; NaN where they don't count."""
    known = ~np.isnan(earlier)
    n = known.sum(axis=0)
    mine = np.where(known, prices[:, None], np.nan)
    counts = (n > 2) & (2 * n >= len(prices))
    counts[counts] &= _varies(mine[:, counts]) & _varies(earlier[:, counts])
    out = np.full(len(n), np.nan)
    if counts.any():
        x, y = mine[:, counts], earlier[:, counts]
        x, y = x - np.nanmean(x, axis=0), y - np.nanmean(y, axis=0)
        x, y = x / np.nanmax(np.abs(x), axis=0), y / np.nanmax(np.abs(y), axis=0)
        out[counts] = np.nansum(x * y, axis=0) / np.sqrt(np.nansum(x * x, axis=0) * np.nansum(y * y, axis=0))
    return n, out


def leading_series(target: DataFrame, source: DataFrame, lags: int = 4, top: int = 3) -> DataFrame:
    """For each target the ``top`` sources whose earlier prices follow its own most closely.

    Both tables have ``county_norm``, ``week_start`` and ``price``, one row per
    county and week; null prices are left out and nothing is filled. A source
    may run 0 to ``lags`` weeks ahead and keeps its best lag, the smaller one of
    equals. A pair needs more than two common weeks, at least half of the
    target's weeks, and prices that vary. Correlations equal to twelve digits
    are ties, which go to the smaller name.

    Targets are compared with all sources in blocks of both, and a task
    returns no more than ``top`` sources of each of its targets.
    """

    def series(df: DataFrame, side: str) -> DataFrame:
        known = df.where("price is not null").select(F.col("county_norm").alias("county"), _week("week_start").alias("week"), "price")
        return known.groupBy("county").agg(F.sort_array(F.collect_list(F.struct("week", "price"))).alias("points")).select(
            "county", F.col("points.week").alias("weeks"), F.col("points.price").alias("prices"), F.hash("county").alias(f"{side}_hash")
        )

    def best(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_best(mine, others), columns=["county_norm", "source_county", "lag_weeks", "n", "corr"])

    def _best(mine: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        if mine.empty or others.empty:
            return
        others = others.sort_values("county")  # code-point order
        names = others["county"].to_numpy()
        first, last = min(w[0] for w in others["weeks"]), max(w[-1] for w in others["weeks"])
        # lines without prices at both ends stand for all weeks outside
        table = np.full((last - first + 3, len(others)), np.nan)
        for k, (weeks, prices) in enumerate(zip(others["weeks"], others["prices"])):
            table[np.asarray(weeks) - first + 1, k] = prices
        for county, weeks, prices in zip(mine["county"], mine["weeks"], mine["prices"]):
            rows = [np.clip(np.asarray(weeks) - lag - first + 1, 0, len(table) - 1) for lag in range(lags + 1)]
            found = [_correlations(np.asarray(prices), table[row]) for row in rows]
            n, corr = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            rounded = np.where(np.isnan(corr), -np.inf, np.round(corr, 12))
            lag = rounded.argmax(axis=0)
            at = np.arange(len(names))
            for k in np.argsort(-rounded[lag, at], kind="stable")[:top]:
                if not np.isnan(corr[lag[k], k]):
                    yield county, names[k], int(lag[k]), int(n[lag[k], k]), float(corr[lag[k], k])

    targets, sources = series(target, "t"), series(source, "s")
    blocks = [max(1, -(-df.count() // BLOCK)) for df in (targets, sources)]
    targets = targets.withColumn("t", F.pmod("t_hash", F.lit(blocks[0]))).withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))))
    sources = sources.withColumn("s", F.pmod("s_hash", F.lit(blocks[1]))).withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))))
    met = targets.groupBy("t", "s").cogroup(sources.groupBy("t", "s")).applyInPandas(best, _FOUND)
    rank = F.row_number().over(Window.partitionBy("county_norm").orderBy(F.round("corr", 12).desc(), "source_county"))
    return met.withColumn("rank", rank).where(F.col("rank") <= top).select("county_norm", "rank", "source_county", "lag_weeks", "n", "corr")
