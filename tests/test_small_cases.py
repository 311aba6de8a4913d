"""Hand-worked cases for the cleaning, series, model and forecast operators."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cropcast.functions import forecast_id, haversine_km, normalize_key, parse_day, parse_price, week_start
from cropcast.functions.metrics import error_aggregates
from cropcast.operators import features, feeds, forecast, geo, profile, releases, timeseries
from cropcast.operators.model import PriceModel
from cropcast.operators.quality import release_week_start

D = dt.date


def test_commodity_filter_is_case_sensitive_substring(spark):
    df = spark.createDataFrame(
        [("Dry_White_Maize",), ("white_maize",), (None,), ("Dry_White_Maize ",), ("Dry White Maize",)],
        "commodity_classification string",
    )
    got = [r[0] for r in feeds.commodity_filter(df).collect()]
    assert sorted(got) == ["Dry_White_Maize", "Dry_White_Maize "]


def test_normalize_key_strips_unicode_edges_only(spark):
    rows = [(" A",), ("A\t",), (None,), (" A B ",), ("  ",), ("a",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalize_key("s")).collect()]
    assert got == ["A", "A", None, "A B", None, "a"]


def test_parse_day_and_week_parts(spark):
    texts = ["2025-11-24", "2025-11-30 00:00:00", "2025-12-01", "2024-02-30", "31/12/2024", "", "not recorded", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(parse_day("s").alias("d")).select("d", week_start("d").alias("w")).collect()
    assert [r.d for r in got] == [D(2025, 11, 24), D(2025, 11, 30), D(2025, 12, 1), None, None, None, None, D(2024, 2, 29)]
    assert [r.w for r in got[:3]] == [D(2025, 11, 24), D(2025, 11, 24), D(2025, 12, 1)]


def test_parse_price_plain_numbers_only(spark):
    texts = ["45", "45.5", "-3", "NaN", "n/a", "-", "", "1,250", "41.5/=", "inf", "12d", ".5", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_price("s")).collect()]
    assert got == [45.0, 45.5, -3.0, None, None, None, None, None, None, None, None, 0.5, 7.0]


def test_weekly_mean_skips_junk_prices(spark):
    market = spark.createDataFrame(
        [(1, "m", "A", "White_Maize", "2025-01-06", p, None, dt.datetime(2025, 1, 7)) for p in ("10", "-", "NaN", "20")],
        "market_id long, market string, county string, commodity_classification string, obs_date string, wholesale string, retail string, loaded_at timestamp",
    )
    template = spark.createDataFrame([("A_Week_48", 0.0, 0.0)], "id string, target_rmse double, target_mae double")
    got = feeds.weekly_covariate_price(market, template).collect()
    assert [(r.county_norm, r.week_start, r.kamis_price) for r in got] == [("A", D(2025, 1, 6), 15.0)]


def test_forecast_id_has_iso_week_without_year(spark):
    df = spark.createDataFrame([("A", D(2025, 12, 29)), ("A", D(2025, 11, 24))], "c string, d date")
    assert [r[0] for r in df.select(forecast_id("c", "d")).collect()] == ["A_Week_1", "A_Week_48"]


def _series(spark, values, key="A"):
    start = D(2025, 1, 6)
    rows = [(key, start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "county_norm string, week_start date, kamis_price double")


def test_fill_gaps_forward_then_leading(spark):
    df = _series(spark, [None, 10.0, None, 16.0, None]).unionByName(_series(spark, [None, None], key="B"))
    out = timeseries.fill_series_gaps(df).orderBy("county_norm", "week_start").collect()
    a = [r for r in out if r.county_norm == "A"]
    assert [r.ffill_price for r in a] == [None, 10, 10, 16, 16]
    assert [r.filled_price for r in a] == [10, 10, 10, 16, 16]
    assert all(r.filled_price is None for r in out if r.county_norm == "B")
    again = timeseries.fill_series_gaps(
        timeseries.fill_series_gaps(df).select("county_norm", "week_start", F.col("filled_price").alias("kamis_price"))
    )
    assert [r.filled_price for r in again.orderBy("county_norm", "week_start").collect()] == [r.filled_price for r in out]


def test_centred_and_trailing_smoothing(spark):
    df = _series(spark, [10.0, 10.0, 10.0, 16.0, 16.0]).withColumnRenamed("kamis_price", "filled_price")
    c = timeseries.smooth_series(df, centred=True).orderBy("week_start").collect()
    t = timeseries.smooth_series(df, centred=False).orderBy("week_start").collect()
    assert [r.smooth for r in c] == [10, 10, 12, 14, 16]
    assert [r.smooth for r in t] == [10, 10, 10, 12, 14]


def _panel(spark, rows):
    return spark.createDataFrame(
        rows, "county_norm string, week_start date, kamis_price double, kamis_smooth double, agri_price double"
    )


def test_rolling_statistics_stay_within_county(spark):
    w = lambda i: D(2025, 1, 6) + dt.timedelta(days=7 * i)
    rows = [("A", w(i), None, None, v) for i, v in enumerate([1.0, 2.0, 3.0])]
    rows += [("B", w(i), None, None, v) for i, v in enumerate([100.0, 200.0])]
    out = features.feature_table(_panel(spark, rows)).orderBy("county_norm", "week_start").collect()
    assert [r.agri_price_roll_mean_4 for r in out] == [None, 1.0, 1.5, None, 100.0]
    rows = [("A", w(i), None, None, v) for i, v in enumerate([1.0, 3.0, 5.0])]
    out = features.feature_table(_panel(spark, rows)).orderBy("week_start").collect()
    assert out[0].agri_price_roll_std_4 is None and out[1].agri_price_roll_std_4 is None
    assert out[2].agri_price_roll_std_4 == pytest.approx(math.sqrt(2))
    assert [r.week_of_year for r in out] == [2, 3, 4]


def test_seed_state_pads_by_row_count(spark):
    w = lambda i: D(2025, 1, 6) + dt.timedelta(days=7 * i)
    rows = [("A", w(0), None, 5.0, None)]
    rows += [("B", w(0), None, 5.0, None), ("B", w(1), None, 7.0, None)]
    rows += [("C", w(i), None, v, None) for i, v in enumerate([1.0, 2.0, 3.0, 4.0])]
    rows += [("D", w(0), None, 1.0, None), ("D", w(1), None, None, None)]
    got = {r.county_norm: (r.lag1, r.lag2, r.lag3) for r in forecast.seed_state(_panel(spark, rows)).collect()}
    assert got == {"A": (5, 5, 5), "B": (7, 5, 5), "C": (4, 3, 2), "D": (None, 1, 1)}


def _toy_model(spark, weights, effects=()):
    eff = spark.createDataFrame(list(effects), "county_norm string, effect double")
    return PriceModel(
        features=features.NUMERIC_FEATURES, medians=[0.0] * 4, means=[0.0] * 4, scales=[1.0] * 4,
        weights=list(weights), intercept=0.0, counties=[c for c, _ in effects], effects=eff, n=1,
    )


def test_recursive_forecast_feeds_predictions_back(spark):
    state = spark.createDataFrame([("A", 1.0, 2.0, 9.0)], "county_norm string, lag1 double, lag2 double, lag3 double")
    m = _toy_model(spark, [0.5, 0.0, 0.25, 0.0])
    out = forecast.forecast_paths(state, m, F.lit(D(2025, 11, 10)), D(2025, 12, 1)).orderBy("step").collect()
    assert [r.agr_pred for r in out] == [1.0, 0.75, 0.625]
    assert [r.week_start for r in out] == [D(2025, 11, 17), D(2025, 11, 24), D(2025, 12, 1)]
    none = forecast.forecast_paths(state, m, F.lit(D(2025, 12, 1)), D(2025, 12, 1))
    assert none.count() == 0
    late = forecast.forecast_paths(state, m, F.lit(D(2025, 12, 15)), D(2025, 12, 1))
    assert late.count() == 0


def test_forecast_imputes_missing_state_and_unknown_county(spark):
    state = spark.createDataFrame([("Z", None, None, None)], "county_norm string, lag1 double, lag2 double, lag3 double")
    m = _toy_model(spark, [1.0, 0.0, 0.0, 0.0], effects=[("A", 5.0)])
    m.medians = [2.0, 2.0, 2.0, 2.0]
    out = forecast.forecast_paths(state, m, F.lit(D(2025, 11, 17)), D(2025, 12, 1)).orderBy("step").collect()
    assert [r.agr_pred for r in out] == [2.0, 2.0]


def test_error_aggregates(spark):
    df = spark.createDataFrame([(3.0, 0.0), (0.0, 4.0)], "y double, p double")
    r = df.agg(*error_aggregates("y", "p")).first()
    assert r.n == 2 and r.mae == pytest.approx(3.5) and r.rmse == pytest.approx(3.5355, abs=1e-4)
    assert r.blended == pytest.approx(3.5178, abs=1e-4)


def test_agreement_nulls_correlation(spark):
    w = lambda i: D(2025, 1, 6) + dt.timedelta(days=7 * i)
    rows = [("two", w(0), 1.0, 2.0), ("two", w(1), 2.0, 3.0)]
    rows += [("flat", w(i), float(i), 5.0) for i in range(4)]
    rows += [("gap", w(0), 1.0, 2.0), ("gap", w(1), None, 3.0), ("gap", w(2), 3.0, 1.0)]
    rows += [("ok", w(i), float(i), float(2 * i + 1)) for i in range(4)]
    df = spark.createDataFrame(rows, "county_norm string, week_start date, agri_price double, kamis_price double")
    ov = df.select("*", (F.col("agri_price") - F.col("kamis_price")).alias("diff"),
                   F.abs(F.col("agri_price") - F.col("kamis_price")).alias("abs_diff"))
    got = {r.county: r for r in profile.agreement(ov).collect()}
    assert got["two"].corr is None and got["flat"].corr is None and got["gap"].corr is None
    assert got["gap"].n == 3 and got["gap"].mean_bias == pytest.approx(0.5)
    assert got["ok"].corr == 1.0


def test_haversine_one_degree_on_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, -10.0, -160.0)], "a double, b double, c double, d double")
    km = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert km[0] == pytest.approx(111.195, abs=1e-3)
    assert km[1] == pytest.approx(math.pi * 6371, rel=1e-7)


def test_release_week_labels(spark):
    labels = ["2025-46", "2025-1", "2025-01", "2020-53", "2021-53", "2025-0", "2025-54", "25-46", "2025/46", None]
    df = spark.createDataFrame([(x,) for x in labels], "w string")
    got = [r[0] for r in df.select(release_week_start("w")).collect()]
    assert got == [D(2025, 11, 10), D(2024, 12, 30), D(2024, 12, 30), D(2020, 12, 28), None, None, None, None, None, None]


def test_release_upsert_keeps_latest_publication(spark):
    t0, t1 = dt.datetime(2025, 11, 11), dt.datetime(2025, 11, 14)
    raw = spark.createDataFrame(
        [("2025-46", "A ", 900.0, 90, 10.0, t0), ("2025-46", "A", 990.0, 90, 11.0, t1),
         ("2025-46", "A", 990.0, 90, 11.0, t1), ("bad", "A", 1.0, 1, 1.0, t0), ("2025-47", None, 1.0, 1, 1.0, t0),
         ("2025-47", "B", 900.0, 90, None, t0)],
        "week string, county string, avg_price_per_bag double, bag_size_kg int, avg_price_per_kg double, published_at timestamp",
    )
    conf = releases.conform_releases(raw)
    once = releases.latest_per_week(releases.accepted(conf))
    twice = releases.latest_per_week(once.unionByName(releases.accepted(conf)))
    got = sorted((r.county, r.week_start, r.price) for r in twice.collect())
    assert got == [("A", D(2025, 11, 10), 11.0), ("B", D(2025, 11, 17), None)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_neighbours_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    pts = [(f"p{i:02d}", rnd.uniform(-5, 5), rnd.uniform(33, 42)) for i in range(40)]
    pts += [("far", 60.0, 179.9), ("wrap", 60.0, -179.9), ("twin", pts[0][1], pts[0][2]), ("pole", 89.9, 10.0)]
    df = spark.createDataFrame(pts, "county_norm string, latitude double, longitude double")
    got = {r.county: (r.nearest_1, r.nearest_2, r.nearest_3) for r in geo.nearest_counties(df).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1.0, x)))

    for p in pts:
        ranked = sorted((hav(p, q), q[0]) for q in pts if q[0] != p[0])
        assert got[p[0]] == tuple(name for _, name in ranked[:3]), p[0]


def test_fill_template_keeps_template_ids_only(spark):
    from cropcast.plans.submission import fill_template

    template = spark.createDataFrame([("a_Week_48", 0.0, 0.0), ("b_Week_48", 0.0, 0.0)], "id string, target_rmse double, target_mae double")
    rows = spark.createDataFrame([("a", D(2025, 11, 24), 1.5), ("c", D(2025, 11, 24), 2.0)], "county string, week_start date, agr_pred double")
    got = sorted(map(tuple, fill_template(template, rows).collect()))
    assert got == [("a_Week_48", 1.5, 1.5), ("b_Week_48", 0.0, 0.0)]


def test_raw_release_rows_vanish_under_the_commodity_filter(spark, sf001):
    from cropcast.plans import reports

    widened = reports.widened_feed_union(spark, sf001)
    kept = feeds.commodity_filter(widened)
    assert kept.where(F.col("week").isNotNull()).count() == 0
    assert kept.count() == feeds.commodity_filter(widened.where(F.col("week").isNull())).count()
