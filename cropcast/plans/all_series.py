"""Forecasts of every county and commodity of the market feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import feeds, forecast, model, timeseries
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables

KEY = "county_norm"
WEEK = "week_start"
LAGS = ["price_lag1", "price_lag2", "price_lag3"]


def _previous_prices(l1, l2, l3):
    """Feature values of one step: the three newest prices."""
    return [l1, l2, l3]


def forecast_all_series(spark: SparkSession, data_dir: str, steps: int = 2) -> DataFrame:
    """Forecast each series ``steps`` weeks on from its own last week, with one pooled model per commodity.

    A price follows from the three before it in the gap-free weekly series and
    from its county. Models are fitted on weeks with an observed price; all are
    fitted in one job, on sums grouped by commodity and county. A commodity of
    which no series has four weeks has no forecasts. Commodity texts count as
    given, null being one of its own.
    """
    t = Tables(spark, data_dir)
    weekly = snapshot(feeds.weekly_price_all_series(t.market))
    # groups need a key that isn't null
    group = F.coalesce(F.concat(F.lit("="), F.col("commodity_classification")), F.lit(""))
    dense = timeseries.dense_weekly_all_series(weekly).withColumn("commodity", group)
    w = timeseries.series_window(["commodity", KEY])
    lagged = dense.select("commodity", KEY, "price", "observed", *[F.lag("price", k + 1).over(w).alias(c) for k, c in enumerate(LAGS)])
    models = model.fit_price_models(lagged.where(f"observed and {LAGS[-1]} is not null"), ["commodity"], LAGS, "price", impute=False)
    state = forecast.seed_state(dense, "price", by=["commodity"])
    end = F.date_add("last_week", 7 * steps)
    paths = forecast.forecast_paths(state, models, F.col("last_week"), end, inputs=_previous_prices)
    return paths.select(
        F.col("county").alias(KEY),
        F.when(F.col("commodity") != "", F.substring("commodity", F.lit(2), F.length("commodity"))).alias("commodity_classification"),
        WEEK,
        "step",
        F.col("agr_pred").alias("price_pred"),
    )
