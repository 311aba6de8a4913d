"""Approximate summaries stay within their stated rank and relative-error bounds."""

import math
import os

from compare import duck
from cropcast.plans import duckdb_sql, evaluation


def _ranks_ok(values, got, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    allowed = max(1, slack * n)
    return any(abs((i + 1) - target) <= allowed for i, v in enumerate(sorted(values)) if v == got)


def test_weekly_price_quantiles_rank_bounds(spark, sf001):
    got = {(r.county_norm, r.week_start): r for r in evaluation.approx_weekly_price_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        duckdb_sql.WEEKLY_COVARIATE_PRICE.replace(
            "SELECT county_norm, week_start, avg(price) AS kamis_price FROM (",
            "SELECT county_norm, week_start, list(price) FILTER (WHERE price IS NOT NULL) AS prices FROM (",
        )
    ).fetchall()
    groups = {(c, w): p for c, w, p in rows if p}
    assert set(groups) == set(got)
    for key, prices in groups.items():
        r = got[key]
        assert r.n == len(prices)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _ranks_ok(prices, v, q, 0.01), (key, q, v)


def test_reporting_days_within_five_percent(spark, sf001):
    from cropcast.plans.duckdb_sql import _day, _norm

    got = {r.county_norm: r for r in evaluation.approx_reporting_days(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(f"""
        SELECT county_norm, count(DISTINCT (market_id, d)), count(*) FROM (
          SELECT {_norm('county')} AS county_norm, market_id, {_day('obs_date')} AS d FROM market_prices)
        WHERE county_norm IS NOT NULL AND d IS NOT NULL GROUP BY county_norm""").fetchall()
    assert len(exact) == len(got)
    for c, days, n in exact:
        assert got[c].n_rows == n
        assert abs(got[c].market_days - days) <= 0.05 * days


def test_feature_medians_rank_bounds(spark, sf001):
    got = {r.feature: r for r in evaluation.approx_feature_medians(spark, sf001).collect()}
    rows = duck(sf001).execute(duckdb_sql.TRAINING_ROWS).fetchall()
    names = ["kamis_smooth", "kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3"]
    for j, name in enumerate(names):
        vals = sorted(r[2 + j] for r in rows if r[2 + j] is not None)
        n = len(vals)
        assert got[name].n == n
        # values are sums of prices, so the two engines may differ in the last bits
        ok = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got[name].median, rel_tol=1e-9)]
        assert any(abs(r - n / 2) <= max(1, 0.001 * n) for r in ok)
