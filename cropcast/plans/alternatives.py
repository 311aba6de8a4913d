"""Alternative forecasters on the same panel: boosted trees and forecast-then-map."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import features as feat
from cropcast.operators import forecast, model
from cropcast.operators.stats import exact_medians
from cropcast.plans import forecasting as fc
from cropcast.sources.storage import checkpoint_root, snapshot
from cropcast.sources.tables import Tables

KEY = "county_norm"
WEEK = "week_start"
TARGETS = forecast.TARGET_WEEKS


def fit_boosted_trees(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees on the four numeric features and the county as a category.

    Trees need neither imputation nor scaling beyond filling nulls with the
    training medians, which keeps the forecast inputs comparable with the
    linear model's.
    """
    medians = exact_medians(train, feat.NUMERIC_FEATURES)
    filled = train.fillna({c: v for c, v in medians.items() if v is not None})
    # a county enters as its mean price, a number like the others, so bins don't follow the county count
    levels = snapshot(filled.groupBy(KEY).agg(F.avg("agri_price").alias("county_level")))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*feat.NUMERIC_FEATURES, "county_level"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="agri_price", maxIter=50, maxDepth=4, maxBins=64, seed=seed),
        ]
    )
    return pipe.fit(filled.join(levels, KEY)), medians, levels


def boosted_tree_forecast(spark: SparkSession, data_dir: str, targets: tuple[dt.date, ...] = TARGETS) -> DataFrame:
    """Recursive forecast of the target weeks with boosted trees instead of the elastic net.

    A fitted tree ensemble is not a column expression, so the recursion runs
    one distributed ``transform`` per weekly step over all counties' states;
    each step's state is checkpointed so the plan stays flat.
    """
    checkpoint_root(spark)
    p = snapshot(fc.price_panel_of(Tables(spark, data_dir)))
    rows = snapshot(fc.training_rows_of(p))
    origin = p.agg(F.max(WEEK)).first()[0]
    schema = "county string, week_start date, agr_pred double"
    if origin is None or origin >= max(targets) or rows.isEmpty():
        return spark.createDataFrame([], schema)
    pipe, medians, levels = fit_boosted_trees(rows)
    overall = levels.agg(F.avg("county_level")).scalar()
    state = (
        forecast.seed_state(p)
        .join(levels, KEY, "left")
        .select(KEY, "lag1", "lag2", "lag3", F.coalesce("county_level", overall).alias("county_level"))
    )
    steps = (max(targets) - origin).days // 7
    out = []
    for k in range(1, steps + 1):
        x = state.select(
            KEY,
            *[F.coalesce(F.col(src), F.lit(medians[name])).alias(name)
              for name, src in zip(feat.NUMERIC_FEATURES, ["lag1", "lag1", "lag2", "lag3"])],
            "lag1", "lag2", "county_level",
        )
        pred = pipe.transform(x).select(KEY, "prediction", "lag1", "lag2", "county_level").checkpoint(eager=True)
        week = origin + dt.timedelta(days=7 * k)
        if week in targets:
            out.append(pred.select(F.col(KEY).alias("county"), F.lit(week).alias(WEEK), F.col("prediction").alias("agr_pred")))
        state = pred.select(KEY, F.col("prediction").alias("lag1"), F.col("lag1").alias("lag2"), F.col("lag2").alias("lag3"), "county_level")
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def covariate_step_inputs(l1, l2, l3):
    """An autoregression of the smoothed covariate on its three previous values."""
    return [l1, l2, l3]


def forecast_then_map(spark: SparkSession, data_dir: str, targets: tuple[dt.date, ...] = TARGETS) -> DataFrame:
    """Forecast the covariate on its own, then map covariate to target prices.

    1. A pooled elastic net of ``kamis_smooth`` on its three lags (plus county
       effects), fitted on the weeks that the covariate feed covers, is rolled
       forward from the last of them to the targets.
    2. A second pooled elastic net of ``agri_price`` on ``kamis_smooth`` (plus
       county effects), fitted where both are observed, maps each covariate
       forecast to a target price.
    """
    t = Tables(spark, data_dir)
    last_seen = fc.covariate_weekly(t).where(F.col("kamis_price").isNotNull()).agg(F.max(WEEK)).first()[0]
    p = snapshot(fc.price_panel_of(t).where(F.col(WEEK) <= F.lit(last_seen).cast("date")))
    lagged = feat.covariate_lags(p)
    lags = ["kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3"]
    ar_rows = lagged.where(F.col("kamis_smooth").isNotNull() & F.col("kamis_smooth_lag1").isNotNull()
                           & F.col("kamis_smooth_lag2").isNotNull() & F.col("kamis_smooth_lag3").isNotNull())
    ar = model.fit_price_model(ar_rows, features=lags, label="kamis_smooth")
    origin = p.select(F.max(WEEK)).scalar()
    cov_path = forecast.forecast_paths(
        forecast.seed_state(p), ar, origin, max(targets), inputs=covariate_step_inputs
    ).where(F.col(WEEK).isin(*targets))
    map_rows = p.where(F.col("kamis_smooth").isNotNull() & F.col("agri_price").isNotNull())
    mapping = model.fit_price_model(map_rows, features=["kamis_smooth"], label="agri_price")
    staged = mapping.attach(cov_path.withColumnRenamed("county", KEY))
    pred = mapping.linear([F.col("agr_pred")], F.col("effect"))
    return staged.select(
        F.col(KEY).alias("county"), WEEK, F.col("agr_pred").alias("kamis_forecast"), pred.alias("agr_pred")
    )
