"""Properties of the series operators over generated keyed series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cropcast.operators import features, timeseries

START = dt.date(2024, 1, 1)
values = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=12)
panels = st.dictionaries(st.sampled_from(["A", "B", "C", "Kugabi-East"]), values, min_size=1, max_size=3)


def rows_of(series):
    return [(k, START + dt.timedelta(days=7 * i), v) for k, vs in series.items() for i, v in enumerate(vs)]


def reference_fill(vs):
    out, last = [], None
    for v in vs:
        last = v if v is not None else last
        out.append(last)
    first = next((v for v in vs if v is not None), None)
    return [first if v is None else v for v in out]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=panels, parts=st.integers(min_value=1, max_value=5))
def test_fill_matches_reference_and_ignores_partitioning(spark, series, parts):
    df = spark.createDataFrame(rows_of(series), "county_norm string, week_start date, kamis_price double")
    df = df.repartition(parts).orderBy("kamis_price")
    got = timeseries.fill_series_gaps(df).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.county_norm, r.week_start)):
        by.setdefault(r.county_norm, []).append(r.filled_price)
    assert by == {k: reference_fill(v) for k, v in series.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=panels)
def test_features_of_a_county_ignore_other_counties(spark, series):
    schema = "county_norm string, week_start date, kamis_price double, kamis_smooth double, agri_price double"
    full = [(k, w, None, v, v) for k, w, v in rows_of(series)]
    alone_key = sorted(series)[0]
    alone = [r for r in full if r[0] == alone_key]
    a = features.feature_table(spark.createDataFrame(full, schema)).where(f"county_norm = '{alone_key}'")
    b = features.feature_table(spark.createDataFrame(alone, schema))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=panels)
def test_global_grid_is_gap_free(spark, series):
    weekly = spark.createDataFrame(rows_of(series), "county_norm string, week_start date, kamis_price double")
    keys = spark.createDataFrame([(k,) for k in ["A", "Z"]], "county_norm string")
    grid = timeseries.global_week_grid(weekly, keys).collect()
    n_weeks = max(len(v) for v in series.values())
    for k in ("A", "Z"):
        weeks = sorted(r.week_start for r in grid if r.county_norm == k)
        assert weeks == [START + dt.timedelta(days=7 * i) for i in range(n_weeks)]
