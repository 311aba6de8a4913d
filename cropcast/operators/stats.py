"""Exact medians by counting, without gathering a column into one task or the driver.

A quantile sketch first brackets the middle of each column. A counting pass
then deals the values to bins - below the bracket, equal slices of it, above -
and keeps of each bin only its count and its smallest and largest value. The
bin that holds a middle rank becomes the next range, until a range is a single
value. So a range always shrinks, however many values are equal, and all
columns and groups share each pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024
_STATE = "column string, rank long, skip long, low double, high double, least double, most double"


def medians_by(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 10000) -> dict[tuple, dict[str, float | None]]:
    """Medians of the non-null values of ``columns`` for each group of ``by`` (mean of the two middle values for even counts).

    A row for each group and column reaches the driver, so ``by`` should name a
    few groups with non-null keys. A column without values has a null median.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(*by, F.explode(pairs).alias("_pair")).select(*by, "_pair.*")
    keys = [*by, "column"]
    around = [0.5 - 1 / accuracy, 0.5 + 1 / accuracy]
    bounds = values.groupBy(*keys).agg(
        F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.percentile_approx("value", around, accuracy).alias("middle"),
    ).collect()
    found: dict[tuple, dict[str, list[float]]] = {}
    pending = []
    for row in bounds:
        group = tuple(row[c] for c in by)
        found.setdefault(group, {})[row["column"]] = []
        for rank in {(row["n"] - 1) // 2, row["n"] // 2} if row["n"] else ():
            pending.append((*group, row["column"], rank, 0, *row["middle"], row["least"], row["most"]))
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by] + [_STATE])
    while pending:
        ranges = _ranges_of_ranks(values, df.sparkSession.createDataFrame(pending, schema), keys).collect()
        pending = []
        for row in ranges:
            group = tuple(row[c] for c in by)
            if row["least"] == row["most"]:
                found[group][row["column"]].append(row["least"])
            else:
                pending.append((*group, row["column"], row["rank"], row["skip"], row["least"], row["most"], row["least"], row["most"]))
    return {group: {c: sum(x) / len(x) if x else None for c, x in each.items()} for group, each in found.items()}


def _ranges_of_ranks(values: DataFrame, pending: DataFrame, keys: list[str]) -> DataFrame:
    """For each rank sought the smallest and largest value of the bin that holds it, and the count of values before it."""
    value, low, high = F.col("value"), F.col("low"), F.col("high")
    # quarters can't overflow where the difference of two values would
    share = (value / 4 - low / 4) / F.when(high > low, high / 4 - low / 4)
    inside = F.coalesce(F.least(F.floor(share * BINS), F.lit(BINS - 1)), F.lit(0))
    bin_of = F.when(value < low, -1).when(value > high, BINS).otherwise(inside)
    binned = values.join(F.broadcast(pending), keys).where(value.between(F.col("least"), F.col("most")))
    counts = binned.groupBy(*keys, "rank", "skip", bin_of.alias("bin")).agg(
        F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")
    )
    upto = F.col("skip") + F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("bin"))
    before = upto - F.col("n")
    placed = counts.select(*keys, "rank", "least", "most", before.alias("skip"), upto.alias("_upto"))
    return placed.where((F.col("skip") <= F.col("rank")) & (F.col("rank") < F.col("_upto")))


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Median of the non-null values of each column over all rows."""
    return {**dict.fromkeys(columns), **medians_by(df, columns, accuracy=accuracy).get((), {})} if columns else {}
