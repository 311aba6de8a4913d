"""Recursive weekly forecasts from the latest panel state.

State per county is its three most recent smoothed covariate values, newest
first. A step predicts

    p = b + e + w0*z0(l1) + w1*z1(l1) + w2*z2(l2) + w3*z3(l3)

(the newest value feeds both the current and the lag-1 feature) and moves the
state to (p, l1, l2). The whole recursion is one ``aggregate`` over a
``sequence`` of steps inside a single projection, so a county's path is
computed in the JVM on whichever executor holds its state row; the plan does
not grow with the horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.operators.model import PriceModel, PriceModels

KEY = "county_norm"
WEEK = "week_start"
TARGET_WEEKS = (dt.date(2025, 11, 24), dt.date(2025, 12, 1))


def seed_state(panel: DataFrame, value: str = "kamis_smooth", by: Sequence[str] = ()) -> DataFrame:
    """Last week and last three ``value``s per county, newest first; ``by`` names further keys of a series.

    Short histories repeat by row count, not by nulls: two rows give
    (newest, older, older), one row gives its value three times, and a null
    value stays null in its slot. Ranking keeps at most three rows per county
    through a window group limit before the aggregate.
    """
    w = Window.partitionBy(*by, KEY).orderBy(F.col(WEEK).desc())
    top = panel.select(*by, KEY, WEEK, value, F.row_number().over(w).alias("_rn")).where("_rn <= 3")

    def slot(i: int) -> Column:
        return F.max(F.when(F.col("_rn") == i, F.col(value)))

    agg = top.groupBy(*by, KEY).agg(
        F.max(WEEK).alias("last_week"),
        F.count(F.lit(1)).alias("_n"),
        slot(1).alias("_v1"),
        slot(2).alias("_v2"),
        slot(3).alias("_v3"),
    )
    n = F.col("_n")
    return agg.select(
        *by,
        KEY,
        "last_week",
        F.col("_v1").alias("lag1"),
        F.when(n >= 2, F.col("_v2")).otherwise(F.col("_v1")).alias("lag2"),
        F.when(n >= 3, F.col("_v3"))
        .when(n >= 2, F.col("_v2"))
        .otherwise(F.col("_v1"))
        .alias("lag3"),
    )


def price_step_inputs(l1: Column, l2: Column, l3: Column) -> list[Column]:
    """Feature values of one step: the newest level is both current value and lag 1."""
    return [l1, l1, l2, l3]


def _path(model: PriceModel | PriceModels, steps: Column, inputs=price_step_inputs) -> Column:
    """Array of predictions for steps 1..steps from the state columns lag1..lag3."""
    init = F.struct(
        F.col("lag1").cast("double").alias("l1"),
        F.col("lag2").cast("double").alias("l2"),
        F.col("lag3").cast("double").alias("l3"),
        F.array().cast("array<double>").alias("preds"),
    )

    def step(acc: Column, _i: Column) -> Column:
        p = model.linear(inputs(acc["l1"], acc["l2"], acc["l3"]), F.col("effect"))
        return F.struct(
            p.alias("l1"),
            acc["l1"].alias("l2"),
            acc["l2"].alias("l3"),
            F.array_append(acc["preds"], p).alias("preds"),
        )

    seq = F.when(steps >= 1, F.sequence(F.lit(1), steps)).otherwise(
        F.array().cast("array<int>")
    )
    return F.aggregate(seq, init, step, lambda acc: acc["preds"])


def forecast_paths(
    state: DataFrame, model: PriceModel | PriceModels, origin: Column, end: dt.date | Column, inputs=price_step_inputs
) -> DataFrame:
    """Every weekly step from ``origin`` (a date column or literal) through ``end``.

    Returns (county, week_start, step, agr_pred), after the group and setting
    when there are several models. An origin on or after ``end`` yields no rows
    for that county.
    """
    several = [*model.by, "setting"] if isinstance(model, PriceModels) else []
    last = end if isinstance(end, Column) else F.lit(end)
    # The origin may be a scalar subquery, which Spark does not allow inside
    # a higher-order function, so the step count is projected first.
    staged = model.attach(state.withColumn("_origin", origin))
    staged = staged.withColumn("_steps", F.floor(F.datediff(last, F.col("_origin")) / 7).cast("int"))
    staged = staged.select(*several, KEY, "_origin", _path(model, F.col("_steps"), inputs).alias("_preds"))
    return staged.select(
        *several,
        F.col(KEY).alias("county"),
        "_origin",
        F.posexplode("_preds").alias("_pos", "agr_pred"),
    ).select(
        *several,
        "county",
        F.date_add("_origin", (F.col("_pos") + 1) * 7).alias(WEEK),
        (F.col("_pos") + 1).cast("int").alias("step"),
        "agr_pred",
    )


def forecasts_by_group(panel: DataFrame, models: PriceModels, end: dt.date | Column) -> DataFrame:
    """Steps of every county from the last week of its group's panel through ``end``."""
    state = seed_state(panel, by=models.by)
    origin = F.max("last_week").over(Window.partitionBy(*models.by))
    return forecast_paths(state.withColumn("last_week", origin), models, F.col("last_week"), end)


def forecast_every_step(panel: DataFrame, model: PriceModel, end: dt.date = TARGET_WEEKS[-1]) -> DataFrame:
    """Steps from the panel's global last week through ``end`` for every county with rows."""
    origin = panel.select(F.max(WEEK)).scalar()
    return forecast_paths(seed_state(panel), model, origin, end)


def forecast_target_weeks(
    panel: DataFrame, model: PriceModel, targets: tuple[dt.date, ...] = TARGET_WEEKS
) -> DataFrame:
    """The recursive forecast kept only at the target weeks: (county, week_start, agr_pred)."""
    paths = forecast_every_step(panel, model, max(targets))
    return paths.where(F.col(WEEK).isin(*targets)).select("county", WEEK, "agr_pred")


def forecast_two_steps(panel: DataFrame, model: PriceModel) -> DataFrame:
    """Two steps from each county's own last week, one wide row per county."""
    state = model.attach(seed_state(panel))
    p1 = model.linear([F.col("lag1"), F.col("lag1"), F.col("lag2"), F.col("lag3")], F.col("effect"))
    staged = state.select(KEY, "last_week", "lag1", "lag2", "effect", p1.alias("agr_pred_h1"))
    p2 = model.linear(
        [F.col("agr_pred_h1"), F.col("agr_pred_h1"), F.col("lag1"), F.col("lag2")], F.col("effect")
    )
    return staged.select(
        F.col(KEY).alias("county"),
        F.col("last_week").alias("last_obs_week"),
        F.date_add("last_week", 7).alias("horizon1_date"),
        "agr_pred_h1",
        F.date_add("last_week", 14).alias("horizon2_date"),
        p2.alias("agr_pred_h2"),
    )
