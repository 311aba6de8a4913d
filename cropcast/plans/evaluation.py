"""Approximate summaries at scale, honest backtests and scoring against releases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.functions.metrics import error_aggregates
from cropcast.functions.text import normalize_key, parse_day
from cropcast.operators import features as feat
from cropcast.operators import feeds, forecast, model, panel, repair
from cropcast.plans import forecasting as fc
from cropcast.plans.releases import history_path, upsert_releases
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables

KEY = "county_norm"
WEEK = "week_start"


def approx_weekly_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of white-maize market prices per target county and week.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is
    one partial aggregate however many prices a week holds; rank error is at
    most n / accuracy.
    """
    t = Tables(spark, data_dir)
    obs = feeds.only_counties(
        feeds.typed_observations(feeds.commodity_filter(t.market)), feeds.target_counties(t.template)
    )
    q = obs.groupBy(KEY, WEEK).agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.where(F.col("n") > 0).select(
        KEY, WEEK, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    )


def approx_reporting_days(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (market, day) pairs per county, with exact row counts."""
    t = Tables(spark, data_dir)
    typed = t.market.select(normalize_key("county").alias(KEY), parse_day("obs_date").alias("obs_day"), "market_id")
    return typed.where(F.col(KEY).isNotNull() & F.col("obs_day").isNotNull()).groupBy(KEY).agg(
        F.approx_count_distinct(F.struct("market_id", "obs_day"), rsd).alias("market_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians of the four numeric features over training rows."""
    rows = fc.training_rows_of(fc.price_panel_of(Tables(spark, data_dir)))
    wide = rows.agg(
        *[F.count(c).alias(f"n_{c}") for c in feat.NUMERIC_FEATURES],
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}") for c in feat.NUMERIC_FEATURES],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"), F.col(f"m_{c}").alias("median"))
                for c in feat.NUMERIC_FEATURES
            ]
        )
    )
    return wide.select(stacked.alias("_r")).select("_r.feature", "_r.n", "_r.median")


def holdout_forecasts(
    covariate: DataFrame,
    target: DataFrame,
    counties: DataFrame,
    cutoffs: Sequence[dt.date],
    weeks: int,
    settings: Sequence[tuple[float, float]] = ((model.ALPHA, model.L1_RATIO),),
) -> DataFrame:
    """Forecasts of the ``weeks`` Mondays from each of ``cutoffs`` (Mondays) on, by what was known before it.

    Takes weekly means and returns ``cutoff``, ``setting`` (the place of the
    penalty in ``settings``), ``county``, ``week_start`` and ``agr_pred``. No
    step of a panel reads a later week. All panels are built in one job and all
    models fitted in another; a cutoff without training rows has no forecasts.
    """
    by = ["cutoff"]
    dates = F.array(*[F.lit(day) for day in cutoffs]) if cutoffs else F.array().cast("array<date>")

    def known(weekly: DataFrame) -> DataFrame:
        return weekly.withColumn("cutoff", F.explode(dates)).where(F.col(WEEK) < F.col("cutoff"))

    each = counties.withColumn("cutoff", F.explode(dates))
    p = snapshot(panel.price_panel(known(covariate), known(target), each, centred=False, backfill=False, by=by))
    rows = snapshot(feat.training_rows(feat.covariate_lags(p, by=by), by=by))
    models = model.fit_price_models(rows, by, settings=settings)
    ahead = forecast.forecasts_by_group(p, models, F.date_add("cutoff", 7 * (weeks - 1)))
    return ahead.where(F.col(WEEK) >= F.col("cutoff")).select("cutoff", "setting", "county", WEEK, "agr_pred")


def _past_weeks(target: DataFrame, weeks_before: Sequence[int]) -> list[dt.date]:
    """Mondays so many weeks before the last week of ``target``; none if it is empty."""
    last = target.agg(F.max(WEEK)).first()[0]
    return [last - dt.timedelta(days=7 * k) for k in weeks_before] if last else []


def holdout_backtest(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, weeks: int = 8
) -> DataFrame:
    """Fit on history before ``cutoff`` without future-reading steps, forecast the
    ``weeks`` Mondays from the cutoff and score them per county.

    The default cutoff is eight weeks before the last target week. Feed rows
    dated on or after it are invisible to the panel and the fit; the panel
    uses a trailing mean and forward fills only.
    """
    t = Tables(spark, data_dir)
    cov, tgt = fc.covariate_weekly(t), fc.target_weekly(t)
    cutoffs = [cutoff] if cutoff else _past_weeks(tgt, [weeks])
    preds = holdout_forecasts(cov, tgt, feeds.target_counties(t.template), cutoffs, weeks)
    scored = preds.join(_actual(tgt), ["county", WEEK])
    return scored.groupBy(F.col("county").alias(KEY)).agg(*error_aggregates("agri_price", "agr_pred"))


def _actual(target: DataFrame) -> DataFrame:
    return target.where(F.col("agri_price").isNotNull()).select(F.col(KEY).alias("county"), WEEK, "agri_price")


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.01, 0.05, 0.25),
    l1_ratios: Sequence[float] = (0.2, 0.5, 0.8),
    weeks: int = 8,
    holdouts: int = 3,
) -> DataFrame:
    """Error of every pair of penalty and mix over several holdout periods, with the best pair chosen.

    The periods of ``weeks`` weeks follow each other up to the last target
    week. Each row covers the same ``n`` pairs of county and week; without any,
    the errors are null and no pair is chosen. Of equally good pairs the one
    with the stronger penalty, then the larger mix, is chosen.
    """
    t = Tables(spark, data_dir)
    cov, tgt = fc.covariate_weekly(t), fc.target_weekly(t)
    # a large penalty has few weights, and smaller ones start from there
    settings = sorted(product(alphas, l1_ratios), reverse=True)
    cutoffs = _past_weeks(tgt, [weeks * (k + 1) for k in range(holdouts)])
    preds = holdout_forecasts(cov, tgt, feeds.target_counties(t.template), cutoffs, weeks, settings)
    errors = preds.join(_actual(tgt), ["county", WEEK]).groupBy("setting").agg(*error_aggregates("agri_price", "agr_pred"))
    every = spark.createDataFrame([(k, *map(float, setting)) for k, setting in enumerate(settings)], "setting int, alpha double, l1_ratio double")
    scored = snapshot(every.join(errors, "setting", "left"))
    best = scored.where("blended is not null").select(F.min_by("setting", F.struct("blended", "setting"))).scalar()
    return scored.select(
        "alpha", "l1_ratio", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "rmse", "blended",
        F.coalesce(F.col("setting") == best, F.lit(False)).alias("chosen"),
    )


METHODS = ["model", "model_unrepaired", "last_price", "market_price", "last_year"]


def compare_forecast_methods(spark: SparkSession, data_dir: str, weeks: int = 8, holdouts: int = 3) -> DataFrame:
    """Error of the price model and of simple forecasts over past periods, by weeks ahead.

    The periods are those of ``tune_price_model``. Prices are repaired ones;
    'model_unrepaired' is the model as made from prices as given. The others
    carry on a county's last trader price ('last_price'), its last market price
    ('market_price') or its price 52 weeks before ('last_year'). All methods are
    judged on the same ``n`` cases, those that every one of them can forecast;
    without any, the errors are null.
    """
    t = Tables(spark, data_dir)
    counties = snapshot(feeds.target_counties(t.template))
    cov = snapshot(repair.weekly_repaired(repair.repaired_market(t.market), "kamis_price", counties))
    tgt = snapshot(repair.weekly_repaired(repair.repaired_trader(t.trader), "agri_price", counties))
    cutoffs = _past_weeks(tgt, [weeks * (k + 1) for k in range(holdouts)])
    on = ["cutoff", "county", WEEK]

    def modelled(covariate: DataFrame, target: DataFrame, name: str) -> DataFrame:
        return holdout_forecasts(covariate, target, counties, cutoffs, weeks).select(*on, F.col("agr_pred").alias(name))

    dates = F.array(*[F.lit(day) for day in cutoffs]) if cutoffs else F.array().cast("array<date>")

    def latest(weekly: DataFrame, price: str, name: str) -> DataFrame:
        known = weekly.where(F.col(price).isNotNull()).withColumn("cutoff", F.explode(dates)).where(F.col(WEEK) < F.col("cutoff"))
        return known.groupBy("cutoff", F.col(KEY).alias("county")).agg(F.max_by(price, WEEK).alias(name))

    actual = _actual(tgt)
    year_before = actual.select("county", F.date_add(WEEK, 364).alias(WEEK), F.col("agri_price").alias("last_year"))
    cases = (
        modelled(cov, tgt, "model")
        .join(modelled(fc.covariate_weekly(t), fc.target_weekly(t), "model_unrepaired"), on)
        .join(actual, ["county", WEEK])
        .join(year_before, ["county", WEEK])
        .join(latest(tgt, "agri_price", "last_price"), ["cutoff", "county"])
        .join(latest(cov, "kamis_price", "market_price"), ["cutoff", "county"])
        .dropna(subset=METHODS)
    )
    ahead = (F.datediff(WEEK, "cutoff") / 7 + 1).cast("int").alias("weeks_ahead")
    forecasts = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast")) for m in METHODS])).alias("_f")
    errors = cases.select(ahead, "agri_price", forecasts).groupBy("_f.method", "weeks_ahead").agg(*error_aggregates("agri_price", F.col("_f.forecast")))
    every = spark.createDataFrame(list(product(METHODS, range(1, weeks + 1))), "method string, weeks_ahead int")
    return every.join(errors, ["method", "weeks_ahead"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def forecast_interval(spark: SparkSession, data_dir: str, coverage: float = 0.8, weeks: int = 12) -> DataFrame:
    """The forecast of the target weeks with the range that past forecast errors suggest.

    A target week lies some weeks after the end of the panel. Each of the last
    ``weeks`` Mondays with target prices is forecast from as far away, by a
    model that knows only what came before. ``lower`` and ``upper`` add to the
    forecast the quantiles of a county's ``n`` errors that hold the middle
    ``coverage`` of them; both are null without errors.
    """
    t = Tables(spark, data_dir)
    cov, tgt = fc.covariate_weekly(t), fc.target_weekly(t)
    counties = snapshot(feeds.target_counties(t.template))
    p = snapshot(panel.price_panel(cov, tgt, counties))
    origin = p.agg(F.max(WEEK)).first()[0]
    steps = [(week - origin).days // 7 for week in forecast.TARGET_WEEKS if week > origin] if origin else []
    past = _past_weeks(tgt, range(weeks))
    # a model with a given cutoff serves every week that lies one of the steps after it
    cutoffs = sorted({week - dt.timedelta(days=7 * (step - 1)) for week in past for step in steps})
    step = (F.datediff(WEEK, F.col("cutoff")) / 7 + 1).cast("int")
    forecasts = holdout_forecasts(cov, tgt, counties, cutoffs, max(steps, default=1)).withColumn("step", step)
    errors = forecasts.where(F.col("step").isin(steps) & F.col(WEEK).isin(past)).join(_actual(tgt), ["county", WEEK])
    ranges = errors.groupBy("county", "step").agg(
        F.count(F.col("agri_price") - F.col("agr_pred")).alias("n"),
        F.percentile(F.col("agri_price") - F.col("agr_pred"), [(1 - coverage) / 2, (1 + coverage) / 2]).alias("range"),
    )
    ahead = forecast.forecast_every_step(p, fc.fitted_model(p)).where(F.col(WEEK).isin(*forecast.TARGET_WEEKS))
    return ahead.join(ranges, ["county", "step"], "left").select(
        "county",
        WEEK,
        "agr_pred",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.col("agr_pred") + F.col("range")[0]).alias("lower"),
        (F.col("agr_pred") + F.col("range")[1]).alias("upper"),
    )


def score_forecast_against_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the forecast path against later weekly releases, per county and overall."""
    t = Tables(spark, data_dir)
    p = snapshot(fc.price_panel_of(t))
    preds = forecast.forecast_every_step(p, fc.fitted_model(p))
    hist = upsert_releases(t.releases, history_path(spark, data_dir))
    actual = hist.where(F.col("price").isNotNull()).select("county", WEEK, "price")
    pairs = preds.join(actual, ["county", WEEK])
    return pairs.rollup("county").agg(*error_aggregates("price", "agr_pred"))
