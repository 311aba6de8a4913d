"""A weekly price index per county that doesn't move because other markets reported.

The logarithm of each price is explained by a level of its market and a level of
its week, fitted by least squares. The markets' levels follow from the weeks'
levels, so a county comes down to one square matrix over its weeks. That matrix
is a sum over markets: a county with very many markets is summed in parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.sources.storage import snapshot

#: Prices per market and week that one task takes of a county.
PART = 500_000


def _equations(cells: pd.DataFrame, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix over ``weeks`` and its right side, the markets' levels eliminated."""
    matrix, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for _, own in cells.groupby("source_id"):
        at, logs = np.searchsorted(weeks, own["week"].to_numpy()), own["log_price"].to_numpy()
        matrix[np.ix_(at, at)] -= 1 / len(at)
        matrix[at, at] += 1
        right[at] += logs - logs.mean()
    return matrix, right


def _indices(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The index of each week, 100 for the first; NaN for weeks that no markets link to it."""
    linked, newest = np.zeros(len(right), bool), np.arange(len(right)) == 0
    while newest.any():
        linked |= newest
        newest = (matrix[newest] < 0).any(axis=0) & ~linked
    levels = np.full(len(right), np.nan)
    levels[0] = 0.0
    rest = np.flatnonzero(linked)[1:]
    if len(rest):
        levels[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], right[rest])
    return 100 * np.exp(levels)


def _index_of(cells: pd.DataFrame) -> pd.DataFrame:
    weeks = np.unique(cells["week"])
    return pd.DataFrame({"county": cells["county"].iloc[0], "week": weeks, "price_index": _indices(*_equations(cells, weeks))})


def _part_sums(cells: pd.DataFrame) -> pd.DataFrame:
    weeks = np.unique(cells["week"])
    matrix, right = _equations(cells, weeks)
    return pd.DataFrame({"county": cells["county"].iloc[0], "week": weeks, "weeks": [weeks] * len(weeks), "row": list(matrix), "right": right})


def _index_of_sums(sums: pd.DataFrame) -> pd.DataFrame:
    weeks = np.unique(sums["week"])
    matrix, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for week, others, row, value in zip(sums["week"], sums["weeks"], sums["row"], sums["right"]):
        at = np.searchsorted(weeks, week)
        matrix[at, np.searchsorted(weeks, others)] += row
        right[at] += value
    return pd.DataFrame({"county": sums["county"].iloc[0], "week": weeks, "price_index": _indices(matrix, right)})


def market_index(prices: DataFrame, part: int = PART) -> DataFrame:
    """``county``, ``week_start``, ``n_markets`` and ``price_index`` from rows of ``county``, ``source_id``, ``week_start`` and ``price``.

    Prices must be above 0 and are averaged per market and week first. The
    county's first week has 100. A week has a null index if no chain of markets
    links it to the first one. At most about ``part`` averages meet in one task.
    """
    # kept, as four steps read the averages and would each read all prices again
    cells = snapshot(prices.groupBy("county", "source_id", "week_start").agg(F.log(F.avg("price")).alias("log_price")))
    cells = cells.withColumn("week", F.datediff("week_start", F.lit("1970-01-05").cast("date")))
    sizes = cells.groupBy("county").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    dealt = cells.join(sizes, "county").select(
        "county", "source_id", "week", "log_price", "parts", F.expr("pmod(hash(source_id), parts)").alias("in_part")
    )
    found = "county string, week int, price_index double"
    small = dealt.where("parts = 1").groupBy("county").applyInPandas(_index_of, found)
    sums = dealt.where("parts > 1").groupBy("county", "in_part").applyInPandas(
        _part_sums, "county string, week int, weeks array<int>, row array<double>, right double"
    )
    large = sums.groupBy("county").applyInPandas(_index_of_sums, found)
    indices = small.unionByName(large).withColumn("week_start", F.date_add(F.lit("1970-01-05").cast("date"), F.col("week")))
    markets = cells.groupBy("county", "week_start").agg(F.count(F.lit(1)).alias("n_markets"))
    return markets.join(indices, ["county", "week_start"]).select(
        "county", "week_start", "n_markets", F.nanvl("price_index", F.lit(None).cast("double")).alias("price_index")
    )
