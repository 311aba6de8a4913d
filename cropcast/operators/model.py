"""Pooled elastic-net model of the weekly target price.

Numeric features are median-imputed and standardised with the population
standard deviation (a zero deviation reads as 1); each training county gets
one unscaled 0/1 indicator, in ascending code-point order. The fit minimises

    sum((y - b - w.x)^2) / (2n) + alpha * l1_ratio * |w|_1
                                + alpha * (1 - l1_ratio) / 2 * |w|^2

with an unpenalised intercept. It reads the training rows once, after their
medians: what it needs of them are sums per county (see ``elastic_net``).

Only summary statistics and coefficients of a single model reach the Spark
driver. Many models, such as one for each past week or commodity, are fitted
side by side on the executors and stay a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cropcast.operators.elastic_net import SumsOfCounties, county_sums, fit_sums
from cropcast.operators.features import NUMERIC_FEATURES
from cropcast.operators.stats import exact_medians, medians_by
from cropcast.sources.storage import snapshot

KEY = "county_norm"
LABEL = "agri_price"
ALPHA = 0.05
L1_RATIO = 0.2

PARAMS_SCHEMA = StructType(
    [
        StructField("parameter", StringType()),
        StructField("weight", DoubleType()),
        StructField("median", DoubleType()),
        StructField("mean", DoubleType()),
        StructField("scale", DoubleType()),
    ]
)
EFFECTS_SCHEMA = StructType([StructField(KEY, StringType()), StructField("effect", DoubleType())])


@dataclass
class PriceModel:
    """Fitted imputation, scaling and linear weights.

    ``effects`` is a DataFrame (county_norm, effect) so prediction joins it
    instead of inlining one literal per county.
    """

    features: list[str]
    medians: list[float | None]
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float
    counties: list[str]
    effects: DataFrame
    n: int

    def z(self, j: int, x: Column) -> Column:
        """Impute-and-scale expression of numeric feature ``j`` applied to ``x``."""
        m = F.lit(self.medians[j]).cast("double")
        return (F.coalesce(x, m) - F.lit(self.means[j])) / F.lit(self.scales[j])

    def linear(self, xs: list[Column], effect: Column) -> Column:
        """``b + e + sum_j w_j z_j(x_j)`` for feature values ``xs``."""
        out = F.lit(self.intercept) + F.coalesce(effect, F.lit(0.0))
        for j, x in enumerate(xs):
            out = out + F.lit(self.weights[j]) * self.z(j, x)
        return out

    def attach(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """``df`` with each row's county effect (null when the county has no indicator)."""
        return df.join(self.effects.withColumnRenamed(KEY, key), key, "left")


def _above_median(feature: str, median: Column) -> Column:
    """A feature less its median, so that imputed values are 0 and sums stay small."""
    return F.coalesce(F.col(feature).cast("double") - median, F.lit(0.0))


def fit_price_model(
    train: DataFrame,
    features: list[str] | None = None,
    label: str = LABEL,
    alpha: float = ALPHA,
    l1_ratio: float = L1_RATIO,
    tol: float = 1e-9,
    max_iter: int = 20_000,
) -> PriceModel:
    """Fit the pooled model on training rows (county_norm, features..., agri_price)."""
    spark: SparkSession = train.sparkSession
    feats = list(features or NUMERIC_FEATURES)
    train = train.select(KEY, *feats, F.col(label).alias(LABEL)).persist()
    try:
        exact = exact_medians(train, feats)
        medians = [exact[c] for c in feats]
        values = [_above_median(c, F.lit(medians[j] or 0.0)) for j, c in enumerate(feats)]
        sums = sorted(county_sums(train, values, F.col(LABEL)).collect(), key=lambda row: row[KEY].encode())
        if not sums:
            return PriceModel(feats, [None] * len(feats), [0.0] * len(feats), [1.0] * len(feats),
                              [0.0] * len(feats), 0.0, [], spark.createDataFrame([], EFFECTS_SCHEMA), 0)
        data = SumsOfCounties({c: [row[c] for row in sums] for c in sums[0].asDict() if c != KEY}, len(feats))
        fit = fit_sums(data, alpha, l1_ratio, max_iter=max_iter, tol=tol)
        counties = [row[KEY] for row in sums]
        effects = spark.createDataFrame(list(zip(counties, fit.effects.tolist())), EFFECTS_SCHEMA)
        means = [(m or 0.0) + float(mean) for m, mean in zip(medians, fit.means)]
        return PriceModel(feats, medians, means, fit.scales.tolist(), fit.weights.tolist(), float(fit.intercept), counties, effects, fit.n)
    finally:
        train.unpersist()


@dataclass
class PriceModels:
    """Models of several groups of rows, each fitted with one or more penalties.

    ``table`` has for each group, ``setting`` (the number of the penalty) and
    county its ``effect``, and a row without a county that holds the rest of
    the model.
    """

    table: DataFrame
    by: tuple[str, ...]

    def attach(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """``df`` for every setting, with its group's model and its county's effect; groups without a model drop out."""
        models = self.table.where(F.col(KEY).isNull()).select(*self.by, "setting", "_model")
        effects = self.table.where(F.col(KEY).isNotNull()).select(*self.by, "setting", F.col(KEY).alias(key), "effect")
        return df.join(models, list(self.by)).join(effects, [*self.by, "setting", key], "left")

    def linear(self, xs: list[Column], effect: Column) -> Column:
        """``b + e + sum_j w_j z_j(x_j)`` for feature values ``xs`` of a row with its model attached."""
        model = F.col("_model")
        out = model["intercept"] + F.coalesce(effect, F.lit(0.0))
        for j, x in enumerate(xs):
            above = F.coalesce(x - model["medians"][j], F.lit(0.0))
            out = out + model["weights"][j] * (above - model["means"][j]) / model["scales"][j]
        return out


_MODEL = "struct<n:long,intercept:double,weights:array<double>,medians:array<double>,means:array<double>,scales:array<double>>"


def fit_price_models(
    train: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = tuple(NUMERIC_FEATURES),
    label: str = LABEL,
    settings: Sequence[tuple[float, float]] = ((ALPHA, L1_RATIO),),
    impute: bool = True,
) -> PriceModels:
    """Fit a model for each group of ``by`` and each ``(alpha, l1_ratio)`` of ``settings``, all in one job.

    The training rows are read once for all models; each fit of a group starts
    from the one before. Without ``impute`` the features must not be null, and
    there may be any number of groups; with it, their medians pass through the
    driver.
    """
    feats = list(features)
    medians = F.array(*[F.lit(0.0)] * len(feats))
    if impute:
        found = [(*group, [each[c] or 0.0 for c in feats]) for group, each in medians_by(train, feats, by).items()]
        schema = ", ".join([f"`{c}` {train.schema[c].dataType.simpleString()}" for c in by] + ["_medians array<double>"])
        train, medians = train.join(train.sparkSession.createDataFrame(found, schema), list(by)), F.col("_medians")
    train = train.withColumn("_medians", medians)
    values = [_above_median(c, F.col("_medians")[j]) for j, c in enumerate(feats)]
    sums = county_sums(train, values, F.col(label), [*by, "_medians"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        data, found, out = SumsOfCounties(group, len(feats)), None, []
        for k, setting in enumerate(settings):
            found = fit_sums(data, *setting, start=found)
            model = {"n": found.n, "intercept": float(found.intercept), "medians": group["_medians"].iloc[0]}
            model |= {name: getattr(found, name) for name in ("weights", "means", "scales")}
            rows = group[[*by, KEY]].assign(setting=k, effect=found.effects, _model=None)
            out += [rows, rows.head(1).assign(**{KEY: None, "effect": np.nan, "_model": [model]})]
        return pd.concat(out)

    keys = ", ".join(f"`{c}` {train.schema[c].dataType.simpleString()}" for c in by)
    fits = sums.groupBy(*by).applyInPandas(fit, f"{keys}, {KEY} string, setting int, effect double, _model {_MODEL}")
    return PriceModels(snapshot(fits), tuple(by))


def parameter_table(model: PriceModel) -> DataFrame:
    """One row per parameter: intercept, numeric features with their imputation
    and scaling, and ``county=<name>`` indicator weights."""
    spark = model.effects.sparkSession
    if model.n == 0:
        return spark.createDataFrame([], PARAMS_SCHEMA)
    rows = [("intercept", model.intercept, None, None, None)]
    for j, c in enumerate(model.features):
        rows.append((c, model.weights[j], model.medians[j], model.means[j], model.scales[j]))
    fixed = spark.createDataFrame(rows, PARAMS_SCHEMA)
    counties = model.effects.select(
        F.concat(F.lit("county="), F.col(KEY)).alias("parameter"),
        F.col("effect").alias("weight"),
        F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("scale"),
    )
    return fixed.unionByName(counties)


def predict(rows: DataFrame, model: PriceModel) -> DataFrame:
    """Rows plus ``prediction`` from their own four feature values."""
    joined = model.attach(rows)
    xs = [F.col(c) for c in model.features]
    return joined.withColumn("prediction", model.linear(xs, F.col("effect"))).drop("effect")


def design_matrix(rows: DataFrame, model: PriceModel) -> DataFrame:
    """The model's input vector per training row as ``array<double>``.

    Four scaled numerics, then one indicator per training county in
    ascending order.
    """
    spark = rows.sparkSession
    z = [model.z(j, F.col(c)).alias(f"_z{j}") for j, c in enumerate(model.features)]
    idx = spark.createDataFrame(
        [(c, i) for i, c in enumerate(model.counties)], "county_norm string, _i int"
    )
    scaled = rows.select(KEY, "week_start", F.col(LABEL).alias("label"), *z).join(idx, KEY, "left")
    k = len(model.counties)
    onehot = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)) if k > 0 else F.array().cast("array<int>"),
        lambda i: F.when(i == F.col("_i"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    nums = F.array(*[F.col(f"_z{j}") for j in range(len(model.features))])
    return scaled.select(
        KEY, "week_start", F.concat(nums, onehot).alias("features"), "label"
    )
