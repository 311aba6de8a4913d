"""The pooled fit reaches the optimum of its stated objective (KKT conditions)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropcast.operators import model as M
from cropcast.operators.stats import medians_by
from cropcast.plans import forecasting as fc
from cropcast.sources.tables import Tables


def kkt_violation(m, rows):
    dm = M.design_matrix(rows, m).toPandas()
    X = np.array(dm.features.tolist())
    y = dm.label.to_numpy()
    eff = dict((r.county_norm, r.effect) for r in m.effects.collect())
    w = np.array(m.weights + [eff[c] for c in m.counties])
    r = y - m.intercept - X @ w
    # d/dw of 0.02 * w^2 is 0.04 * w; the L1 weight is 0.01
    g = -(X.T @ r) / len(y) + 0.04 * w
    viol = np.where(np.abs(w) > 1e-9, np.abs(g + 0.01 * np.sign(w)), np.maximum(0.0, np.abs(g) - 0.01))
    return viol.max(), abs(r.mean())


def test_fit_that_does_not_converge_raises(spark, sf001):
    rows = fc.training_rows_of(fc.price_panel_of(Tables(spark, sf001)))
    with pytest.raises(RuntimeError, match="converge"):
        M.fit_price_model(rows, max_iter=2)


def test_fit_satisfies_kkt(spark, sf001):
    rows = fc.training_rows_of(fc.price_panel_of(Tables(spark, sf001))).persist()
    m = M.fit_price_model(rows)
    assert m.n == rows.count() > 0
    viol, intercept_grad = kkt_violation(m, rows)
    assert viol < 1e-6
    assert intercept_grad < 1e-6


def test_constant_label_gives_mean_and_zero_weights(spark):
    rows = spark.createDataFrame(
        [("A", 1.0, 2.0, 3.0, 4.0, 7.0), ("B", 2.0, 1.0, 0.0, 1.0, 7.0), ("B", None, 1.0, 2.0, 1.0, 7.0)],
        "county_norm string, kamis_smooth double, kamis_smooth_lag1 double, kamis_smooth_lag2 double, kamis_smooth_lag3 double, agri_price double",
    )
    m = M.fit_price_model(rows)
    assert m.intercept == 7.0 and all(w == 0.0 for w in m.weights)
    assert m.medians[0] == 1.5


def test_medians_and_population_scale(spark):
    rows = spark.createDataFrame(
        [("A", float(v), 0.0, 0.0, 0.0, float(v)) for v in (1, 2, 3, 4)],
        "county_norm string, kamis_smooth double, kamis_smooth_lag1 double, kamis_smooth_lag2 double, kamis_smooth_lag3 double, agri_price double",
    )
    m = M.fit_price_model(rows)
    assert m.medians[0] == 2.5 and m.means[0] == 2.5
    assert m.scales[0] == pytest.approx(np.sqrt(1.25))
    assert m.scales[1] == 1.0


def test_exact_medians_match_numpy(spark):
    import random

    from cropcast.operators.stats import exact_medians

    rnd = random.Random(3)
    rows = [(rnd.choice([None, rnd.uniform(-50, 50), float(rnd.randint(0, 3))]), float(i % 7), None) for i in range(5001)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    got = exact_medians(df, ["a", "b", "c"], accuracy=100)
    a = [r[0] for r in rows if r[0] is not None]
    assert got["a"] == pytest.approx(float(np.median(a)))
    assert got["b"] == pytest.approx(float(np.median([r[1] for r in rows])))
    assert got["c"] is None
    assert exact_medians(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"]) == {"x": 2.5}


def test_moments_count_imputed_values(spark):
    values = [3.0, 7.5, 1.25, 9.0, None, None, None]
    rows = [("A" if k % 2 else "B", v, 0.1, 0.1 if k else None, None, float(k)) for k, v in enumerate(values)]
    m = M.fit_price_model(spark.createDataFrame(rows, "county_norm string, a double, b double, c double, d double, agri_price double"), features=["a", "b", "c", "d"])
    filled = [5.25 if v is None else v for v in values]
    assert m.medians == [5.25, 0.1, 0.1, None] and m.scales[1:] == [1.0, 1.0, 1.0] and m.means[1:] == [0.1, 0.1, 0.0]
    assert m.means[0] == pytest.approx(np.mean(filled), rel=1e-12) and m.scales[0] == pytest.approx(np.std(filled), rel=1e-12)


def test_medians_of_groups_with_ties_and_outliers(spark):
    rng = np.random.default_rng(1)
    rows = [(k % 3, float(x)) for k, x in enumerate([*rng.choice([1.0, 2.0, 2.5], 9000), *10.0 ** rng.uniform(-300, 300, 3001), -1e308, 1e308])]
    df = spark.createDataFrame(rows, "part int, x double").repartition(3)
    found = medians_by(df, ["x"], ["part"], accuracy=50)
    assert {k[0]: v["x"] for k, v in found.items()} == {k: float(np.median([x for part, x in rows if part == k])) for k in range(3)}


def test_many_models_equal_single_ones(spark):
    rng = np.random.default_rng(4)
    rows = [(k % 2, f"c{k % 5}", *[None if j == 0 and k % 7 == 0 else float(x) for j, x in enumerate(rng.normal(40, 5, 4))], float(rng.normal(30 + k % 5, 2))) for k in range(400)]
    df = spark.createDataFrame(rows, "part int, county_norm string, kamis_smooth double, kamis_smooth_lag1 double, kamis_smooth_lag2 double, kamis_smooth_lag3 double, agri_price double")
    settings = [(0.05, 0.2), (0.01, 0.8)]
    models = M.fit_price_models(df, ["part"], settings=settings)
    found = models.attach(df).withColumn("p", models.linear([F.col(c) for c in M.NUMERIC_FEATURES], F.col("effect")))
    for part in (0, 1):
        for k, (alpha, l1_ratio) in enumerate(settings):
            own = df.where(f"part = {part}")
            want = sorted(r.prediction for r in M.predict(own, M.fit_price_model(own, alpha=alpha, l1_ratio=l1_ratio)).collect())
            got = sorted(r.p for r in found.where(f"part = {part} and setting = {k}").collect())
            assert got == pytest.approx(want, abs=1e-6) and len(got) == 200


def test_boosted_trees_fit_with_many_counties(spark):
    import random

    from cropcast.plans.alternatives import fit_boosted_trees

    rnd = random.Random(5)
    rows = [(f"c{i % 150}", *(rnd.uniform(10, 60) for _ in range(4)), rnd.uniform(10, 60)) for i in range(900)]
    df = spark.createDataFrame(
        rows,
        "county_norm string, kamis_smooth double, kamis_smooth_lag1 double, kamis_smooth_lag2 double, kamis_smooth_lag3 double, agri_price double",
    )
    pipe, medians, levels = fit_boosted_trees(df)
    assert levels.count() == 150 and pipe.transform(df.join(levels, "county_norm")).count() == 900 and set(medians) == {"kamis_smooth", "kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3"}
