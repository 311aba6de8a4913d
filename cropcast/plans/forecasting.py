"""The weekly forecasting pipeline, step by step and end to end.

Every function takes a SparkSession and the folder holding the input
tables and returns a DataFrame; nothing is collected except the model's
summary statistics and coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import features as feat
from cropcast.operators import feeds, forecast, model, panel
from cropcast.operators.model import PriceModel
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables

TARGET_WEEKS = forecast.TARGET_WEEKS


def covariate_weekly(t: Tables) -> DataFrame:
    """Weekly covariate means, computed once for the steps that read them.

    The result is one row per county-week, tiny next to the raw feed, and
    grid bounds, densifying and alignment all read it.
    """
    return snapshot(feeds.weekly_covariate_price(t.market, t.template))


def target_weekly(t: Tables, extra: DataFrame | None = None) -> DataFrame:
    """Weekly target means, with extra observations if given."""
    return snapshot(feeds.weekly_target_price(t.trader, t.template, extra))


def price_panel_of(t: Tables, extra_target: DataFrame | None = None) -> DataFrame:
    return panel.price_panel(
        covariate_weekly(t), target_weekly(t, extra_target), feeds.target_counties(t.template)
    )


def trailing_panel_of(t: Tables) -> DataFrame:
    return panel.trailing_panel(covariate_weekly(t), target_weekly(t))


def training_rows_of(panel_df: DataFrame) -> DataFrame:
    return feat.training_rows(feat.feature_table(panel_df))


def notebook_training_rows(panel_df: DataFrame) -> DataFrame:
    """Rows with the three previous smoothed covariates and the target present."""
    return feat.training_rows(feat.covariate_lags(panel_df))


def fitted_model(panel_df: DataFrame) -> PriceModel:
    return model.fit_price_model(training_rows_of(panel_df))


# ---- queries -------------------------------------------------------------


def weekly_covariate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean white-maize market price per target county and Monday week."""
    t = Tables(spark, data_dir)
    return feeds.weekly_covariate_price(t.market, t.template)


def weekly_target_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean white-maize trader price per target county and week, one vote per transaction."""
    t = Tables(spark, data_dir)
    return feeds.weekly_target_price(t.trader, t.template)


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global-grid panel: filled, centred-smoothed covariate full-outer-joined with the target."""
    return price_panel_of(Tables(spark, data_dir))


def build_trailing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-county-range panel with a trailing mean, left-joined with the target."""
    return trailing_panel_of(Tables(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel plus lags, prior-window rolling statistics and calendar parts."""
    return feat.feature_table(price_panel_of(Tables(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows usable for training."""
    return training_rows_of(price_panel_of(Tables(spark, data_dir)))


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted parameters: intercept, numeric weights with imputation and scaling, county weights."""
    return model.parameter_table(fitted_model(price_panel_of(Tables(spark, data_dir))))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of the training rows."""
    p = price_panel_of(Tables(spark, data_dir))
    rows = snapshot(training_rows_of(p))
    return model.design_matrix(rows, model.fit_price_model(rows))


def predict_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted predictions for every training row."""
    # training rows are county-weeks: small, and read by the fit and the prediction
    rows = snapshot(training_rows_of(price_panel_of(Tables(spark, data_dir))))
    m = model.fit_price_model(rows)
    return model.predict(rows, m).select("county_norm", "week_start", "agri_price", "prediction")


def in_sample_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MAE, RMSE and their blend over all training rows."""
    from cropcast.functions.metrics import error_aggregates

    pred = predict_training_rows(spark, data_dir)
    return pred.agg(*error_aggregates("agri_price", "prediction"))


def in_sample_error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MAE, RMSE and blend per county."""
    from cropcast.functions.metrics import error_aggregates

    pred = predict_training_rows(spark, data_dir)
    return pred.groupBy("county_norm").agg(*error_aggregates("agri_price", "prediction"))


def seed_forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the last week and three newest smoothed covariate values."""
    return forecast.seed_state(price_panel_of(Tables(spark, data_dir)))


def forecast_target_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive forecast from the panel's last week, kept at the two target weeks."""
    p = snapshot(price_panel_of(Tables(spark, data_dir)))
    return forecast.forecast_target_weeks(p, fitted_model(p))


def forecast_every_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recursive step from the panel's last week through the last target week."""
    p = snapshot(price_panel_of(Tables(spark, data_dir)))
    return forecast.forecast_every_step(p, fitted_model(p))


def notebook_model(panel_df: DataFrame) -> PriceModel:
    return model.fit_price_model(notebook_training_rows(panel_df))


def forecast_two_steps_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two steps ahead from each county's own last week on the trailing panel."""
    p = snapshot(trailing_panel_of(Tables(spark, data_dir)))
    return forecast.forecast_two_steps(p, notebook_model(p))
