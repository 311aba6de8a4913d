"""End-to-end forecast jobs that publish a filled submission template.

The submission has one row per template id ``<county>_Week_<n>``; forecast
weeks fill both error columns with the predicted price and every other id
gets 0.0.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.functions.text import forecast_id
from cropcast.operators import forecast
from cropcast.plans import forecasting as fc
from cropcast.plans.ingest import rejection_reason
from cropcast.plans.releases import history_path, upsert_releases
from cropcast.operators.releases import as_target_observations
from cropcast.sources.sinks import write_submission_csv
from cropcast.sources.storage import shared_dir, snapshot
from cropcast.sources.tables import Tables
from cropcast.sources.tablestore import latest_version, next_version, replace_table

SUBMISSION_COLUMNS = ["id", "target_rmse", "target_mae"]


def require_unique_ids(template: DataFrame) -> None:
    """Fail when an id appears twice: a submission must map ids one to one."""
    dup = template.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"forecast template repeats id {dup[0]['id']!r}")


def forecast_ids(rows: DataFrame) -> DataFrame:
    return rows.select(forecast_id("county", "week_start").alias("id"), "agr_pred")


def fill_template(template: DataFrame, rows: DataFrame) -> DataFrame:
    """Template ids with matching forecasts, 0.0 elsewhere; other forecasts are dropped."""
    j = template.select("id").join(forecast_ids(rows), "id", "left")
    v = F.coalesce(F.col("agr_pred"), F.lit(0.0))
    return j.select("id", v.alias("target_rmse"), v.alias("target_mae"))


def splice_template(template: DataFrame, rows: DataFrame) -> DataFrame:
    """Forecast rows by id plus the template rows they do not cover, values kept."""
    preds = forecast_ids(rows).select(
        "id", F.col("agr_pred").alias("target_rmse"), F.col("agr_pred").alias("target_mae")
    )
    rest = template.join(preds.select("id"), "id", "left_anti").select(*SUBMISSION_COLUMNS)
    return preds.unionByName(rest)


def quarantine_feeds(t: Tables, out_dir: str) -> None:
    """Keep feed rows without a usable county or date, with their reason, for review."""
    for name, raw in (("market_prices", t.market), ("trader_prices", t.trader)):
        rejected = raw.select("*", rejection_reason().alias("reject_reason")).where(F.col("reject_reason").isNotNull())
        replace_table(rejected, f"{out_dir}/quarantine/{name}")


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder to which every run of ``job`` over ``data_dir`` publishes."""
    return shared_dir(spark, job, hashlib.sha1(data_dir.encode()).hexdigest()[:12])


def publish(sub: DataFrame, out_dir: str) -> DataFrame:
    """Write the submission CSV as the newest version under ``out_dir`` and return it as read back.

    Readers take the newest complete version, so a stop while publishing
    leaves the last submission in force.
    """
    return _read_csv(sub.sparkSession, write_submission_csv(sub, next_version(sub.sparkSession, f"{out_dir}/submission")))


def published_submission(spark: SparkSession, out_dir: str) -> DataFrame:
    """The submission last published under ``out_dir``."""
    path = latest_version(spark, f"{out_dir}/submission")
    if path is None:
        raise FileNotFoundError(f"no submission under {out_dir}")
    return _read_csv(spark, path)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    columns = "ID string, Target_RMSE double, Target_MAE double"
    return spark.read.schema(columns).option("header", True).csv(path).toDF(*SUBMISSION_COLUMNS)


def run_submission(t: Tables, out_dir: str, extra_target: DataFrame | None = None) -> DataFrame:
    """Validate, build, fit, forecast and publish under ``out_dir``; a later run there supersedes this one."""
    require_unique_ids(t.template)
    quarantine_feeds(t, out_dir)
    panel = snapshot(fc.price_panel_of(t, extra_target))
    rows = forecast.forecast_target_weeks(panel, fc.fitted_model(panel))
    return publish(fill_template(t.template, rows), out_dir)


def forecast_submission_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw feeds to published submission: panel, features, fit, forecast, fill, CSV."""
    t = Tables(spark, data_dir)
    return run_submission(t, out_dir or _out(spark, data_dir, "submission_job"))


def weekly_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the weekly releases into target history, then rebuild and republish.

    Each release row becomes one more observation of its county's week, so
    the panel may gain weeks after the trader feed ends and the forecast
    origin moves with them. Everything is recomputed from the full history,
    so a rerun after a stop publishes the same file.
    """
    t = Tables(spark, data_dir)
    history = upsert_releases(t.releases, history_path(spark, data_dir))
    return run_submission(
        t, out_dir or _out(spark, data_dir, "refresh_job"), as_target_observations(history)
    )


def notebook_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing panel, notebook features, pooled fit, forecast spliced into the template."""
    t = Tables(spark, data_dir)
    out = out_dir or _out(spark, data_dir, "notebook_job")
    panel = snapshot(fc.trailing_panel_of(t))
    rows = forecast.forecast_target_weeks(panel, fc.notebook_model(panel))
    return publish(splice_template(t.template, rows), out)
