"""Forecasts equal a plain-Python recursion over the DuckDB panel and the fitted parameters."""

import datetime as dt

import pytest

from compare import compare, duck
from cropcast.plans import duckdb_sql, forecasting, submission

END = dt.date(2025, 12, 1)
TARGETS = (dt.date(2025, 11, 24), END)
FEATS = ["kamis_smooth", "kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3"]


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    params = {r.parameter: r for r in forecasting.fit_price_model(spark, sf001).collect()}
    panel = duck(sf001).execute(duckdb_sql.BUILD_PRICE_PANEL).fetchall()
    return params, panel


def step(params, county, xs):
    out = params["intercept"].weight
    eff = params.get(f"county={county}")
    out += eff.weight if eff else 0.0
    for name, x in zip(FEATS, xs):
        p = params[name]
        v = p.median if x is None else x
        out += p.weight * (v - p.mean) / p.scale
    return out


def seeds(panel):
    by = {}
    for c, w, _, s, _ in sorted(panel, key=lambda r: (r[0], r[1])):
        by.setdefault(c, []).append((w, s))
    state = {}
    for c, rows in by.items():
        last = [s for _, s in rows[-3:]][::-1]
        while len(last) < 3:
            last.append(last[-1])
        state[c] = (rows[-1][0], tuple(last))
    return state


def paths(params, panel, origin_of):
    out = {}
    for c, (last_week, (l1, l2, l3)) in seeds(panel).items():
        week = origin_of(last_week)
        k = 0
        while week < END:
            week += dt.timedelta(days=7)
            k += 1
            p = step(params, c, [l1, l1, l2, l3])
            out[(c, week)] = (k, p)
            l1, l2, l3 = p, l1, l2
    return out


def test_every_step_and_target_weeks(spark, sf001, fitted):
    params, panel = fitted
    t_global = max(r[1] for r in panel)
    expected = paths(params, panel, lambda _: t_global)
    got = {(r.county, r.week_start): (r.step, r.agr_pred) for r in forecasting.forecast_every_step(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (s, p) in expected.items():
        assert got[k][0] == s and got[k][1] == pytest.approx(p, rel=1e-9, abs=1e-9)
    tw = {(r.county, r.week_start): r.agr_pred for r in forecasting.forecast_target_weeks(spark, sf001).collect()}
    assert set(tw) == {k for k in expected if k[1] in TARGETS}
    sub = {r.id: r for r in submission.forecast_submission_job(spark, sf001).collect()}
    for (c, w), p in tw.items():
        r = sub[f"{c}_Week_{w.isocalendar()[1]}"]
        assert r.target_rmse == pytest.approx(p, rel=1e-9) and r.target_mae == r.target_rmse
    n_forecast = sum(1 for r in sub.values() if r.target_rmse != 0.0)
    assert n_forecast == len(tw)


def test_predict_training_rows(spark, sf001, fitted):
    params, _ = fitted
    train = duck(sf001).execute(duckdb_sql.TRAINING_ROWS).fetchall()
    got = {(r.county_norm, r.week_start): r.prediction for r in forecasting.predict_training_rows(spark, sf001).collect()}
    assert len(got) == len(train)
    for c, w, s, l1, l2, l3, _ in train:
        assert got[(c, w)] == pytest.approx(step(params, c, [s, l1, l2, l3]), rel=1e-9, abs=1e-9)


def test_in_sample_error_blend(spark, sf001):
    r = forecasting.in_sample_error(spark, sf001).first()
    assert r.blended == pytest.approx(0.5 * r.mae + 0.5 * r.rmse)
    per = forecasting.in_sample_error_by_county(spark, sf001).collect()
    assert sum(x.n for x in per) == r.n


def test_notebook_variants_match_python(spark, sf001):
    from cropcast.sources.tables import Tables

    p = forecasting.trailing_panel_of(Tables(spark, sf001))
    m = forecasting.notebook_model(p)
    eff = {r.county_norm: r.effect for r in m.effects.collect()}

    def step_nb(county, xs):
        out = m.intercept + eff.get(county, 0.0)
        for j, x in enumerate(xs):
            v = m.medians[j] if x is None else x
            out += m.weights[j] * (v - m.means[j]) / m.scales[j]
        return out

    panel = duck(sf001).execute(duckdb_sql.BUILD_TRAILING_PANEL).fetchall()
    state = seeds(panel)
    two = {r.county: r for r in forecasting.forecast_two_steps_per_county(spark, sf001).collect()}
    assert set(two) == set(state)
    for c, (last, (l1, l2, l3)) in state.items():
        h1 = step_nb(c, [l1, l1, l2, l3])
        h2 = step_nb(c, [h1, h1, l1, l2])
        r = two[c]
        assert r.last_obs_week == last and r.horizon1_date == last + dt.timedelta(days=7)
        assert r.agr_pred_h1 == pytest.approx(h1, rel=1e-9) and r.agr_pred_h2 == pytest.approx(h2, rel=1e-9)

    t_global = max(row[1] for row in panel)
    expected = {}
    for c, (_, (l1, l2, l3)) in state.items():
        week = t_global
        while week < END:
            week += dt.timedelta(days=7)
            p_ = step_nb(c, [l1, l1, l2, l3])
            if week in TARGETS:
                expected[f"{c}_Week_{week.isocalendar()[1]}"] = p_
            l1, l2, l3 = p_, l1, l2
    sub = {r.id: r for r in submission.notebook_forecast_job(spark, sf001).collect()}
    template = {r[0]: r for r in duck(sf001).execute("SELECT * FROM forecast_template").fetchall()}
    assert set(sub) == set(template) | set(expected)
    for i, r in sub.items():
        if i in expected:
            assert r.target_rmse == pytest.approx(expected[i], rel=1e-9) and r.target_mae == r.target_rmse
        else:
            assert (r.target_rmse, r.target_mae) == (template[i][1], template[i][2])


def test_holdout_backtest_matches_python(spark, sf001):
    import math

    from cropcast.functions.text import parse_day
    from cropcast.operators import feeds, model, panel
    from cropcast.plans import evaluation
    from cropcast.plans.duckdb_sql import _ALL, _UP, _day
    from cropcast.sources.tables import Tables
    from pyspark.sql import functions as F

    con = duck(sf001)
    last = con.execute(duckdb_sql.WEEKLY_TARGET_PRICE.replace("SELECT * FROM tgt", "SELECT max(week_start) FROM tgt")).fetchone()[0]
    cutoff = last - dt.timedelta(days=56)
    for t in ("market_prices", "trader_prices"):
        con.execute(f"CREATE VIEW {t}_cut AS SELECT * FROM {t} WHERE {_day('obs_date')} < DATE '{cutoff}'")
    sql = duckdb_sql.BUILD_PRICE_PANEL.replace("FROM market_prices", "FROM market_prices_cut").replace(
        "FROM trader_prices", "FROM trader_prices_cut")
    for c in ("kamis_price", "kamis_smooth"):
        sql = sql.replace(f"coalesce(last_value({c} IGNORE NULLS) OVER {_UP}, first_value({c} IGNORE NULLS) OVER {_ALL})",
                          f"last_value({c} IGNORE NULLS) OVER {_UP}")
    sql = sql.replace("ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING", "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW")
    honest = con.execute(sql).fetchall()

    t = Tables(spark, sf001)
    before = parse_day("obs_date") < F.lit(cutoff)
    sp = panel.price_panel(feeds.weekly_covariate_price(t.market.where(before), t.template),
                           feeds.weekly_target_price(t.trader.where(before), t.template),
                           feeds.target_counties(t.template), centred=False, backfill=False)
    assert not compare([tuple(r) for r in sp.collect()], honest, sp.columns)

    m = model.fit_price_model(forecasting.training_rows_of(sp))
    eff = {r.county_norm: r.effect for r in m.effects.collect()}

    def step_m(county, xs):
        out = m.intercept + eff.get(county, 0.0)
        for j, x in enumerate(xs):
            v = m.medians[j] if x is None else x
            out += m.weights[j] * (v - m.means[j]) / m.scales[j]
        return out

    actual = {(c, w): v for c, w, v in con.execute(duckdb_sql.WEEKLY_TARGET_PRICE).fetchall() if v is not None}
    t_global = max(r[1] for r in honest)
    errs = {}
    for c, (_, (l1, l2, l3)) in seeds(honest).items():
        week = t_global
        while week < cutoff + dt.timedelta(days=49):
            week += dt.timedelta(days=7)
            p_ = step_m(c, [l1, l1, l2, l3])
            if week >= cutoff and (c, week) in actual:
                errs.setdefault(c, []).append(actual[(c, week)] - p_)
            l1, l2, l3 = p_, l1, l2
    got = {r.county_norm: r for r in evaluation.holdout_backtest(spark, sf001).collect()}
    assert set(got) == set(errs)
    for c, e in errs.items():
        mae = sum(abs(x) for x in e) / len(e)
        rmse = math.sqrt(sum(x * x for x in e) / len(e))
        assert got[c].n == len(e)
        assert got[c].mae == pytest.approx(mae, rel=1e-9) and got[c].rmse == pytest.approx(rmse, rel=1e-9)
        assert got[c].blended == pytest.approx(0.5 * mae + 0.5 * rmse, rel=1e-9)


def test_score_against_releases_matches_python(spark, sf001, fitted):
    import math

    from cropcast.plans import evaluation

    params, panel = fitted
    t_global = max(r[1] for r in panel)
    preds = paths(params, panel, lambda _: t_global)
    hist = duck(sf001).execute(duckdb_sql.APPEND_WEEKLY_RELEASE).fetchall()
    errs = {}
    for county, week, _, price, _ in hist:
        if price is not None and (county, week) in preds:
            errs.setdefault(county, []).append(price - preds[(county, week)][1])
    errs[None] = [e for v in errs.values() for e in v]
    got = {r.county: r for r in evaluation.score_forecast_against_releases(spark, sf001).collect()}
    assert set(got) == set(errs)
    for c, e in errs.items():
        mae = sum(abs(x) for x in e) / len(e)
        rmse = math.sqrt(sum(x * x for x in e) / len(e))
        assert got[c].n == len(e)
        assert got[c].mae == pytest.approx(mae, rel=1e-9) and got[c].rmse == pytest.approx(rmse, rel=1e-9)


def test_weekly_refresh_matches_python(spark, sf001):
    from cropcast.operators.releases import as_target_observations
    from cropcast.plans.releases import upsert_releases
    from cropcast.sources.tables import Tables

    from cropcast.plans.duckdb_sql import _day, _monday, _norm, _price

    tgt_with_releases = f"""tgt AS (
  SELECT county_norm, week_start, avg(price) AS agri_price FROM (
    SELECT county_norm, week_start, price FROM (
      SELECT DISTINCT txn_id, {_norm('county')} AS county_norm, {_monday(_day('obs_date'))} AS week_start,
             {_price('wholesale')} AS price
      FROM trader_prices WHERE contains(commodity_classification, 'White_Maize'))
    WHERE week_start IS NOT NULL AND county_norm IN (SELECT county_norm FROM targets)
    UNION ALL
    SELECT county, week_start, price FROM ({duckdb_sql.APPEND_WEEKLY_RELEASE}) r
    WHERE county IN (SELECT county_norm FROM targets))
  GROUP BY county_norm, week_start)"""
    sql = duckdb_sql.BUILD_PRICE_PANEL.replace(duckdb_sql.TGT, tgt_with_releases)
    panel = duck(sf001).execute(sql).fetchall()

    t = Tables(spark, sf001)
    hist = upsert_releases(t.releases, str(__import__("tempfile").mkdtemp(prefix="hist-")))
    sp = forecasting.price_panel_of(t, as_target_observations(hist))
    assert not compare([tuple(r) for r in sp.collect()], panel, sp.columns)
    m = forecasting.fitted_model(sp)
    eff = {r.county_norm: r.effect for r in m.effects.collect()}
    params = {"intercept": type("P", (), {"weight": m.intercept})()}
    for j, name in enumerate(FEATS):
        params[name] = type("P", (), {"weight": m.weights[j], "median": m.medians[j], "mean": m.means[j], "scale": m.scales[j]})()
    for c, e in eff.items():
        params[f"county={c}"] = type("P", (), {"weight": e})()
    t_global = max(r[1] for r in panel)
    expected = {f"{c}_Week_{w.isocalendar()[1]}": p for (c, w), (_, p) in paths(params, panel, lambda _: t_global).items()
                if w in TARGETS}
    sub = {r.id: r for r in submission.weekly_refresh_job(spark, sf001).collect()}
    for i, r in sub.items():
        assert r.target_rmse == pytest.approx(expected.get(i, 0.0), rel=1e-9, abs=1e-12), i


def test_forecast_interval_matches_python(spark, sf001):
    """The range of each target week comes from forecasts made anew, as many weeks ahead, from feeds cut before them."""
    import numpy as np

    from cropcast.functions.text import parse_day
    from cropcast.operators import feeds, model, panel
    from cropcast.plans import evaluation
    from cropcast.sources.tables import Tables
    from pyspark.sql import functions as F

    t, week, weeks = Tables(spark, sf001), dt.timedelta(days=7), 2
    actual = {(c, w): v for c, w, v in duck(sf001).execute(duckdb_sql.WEEKLY_TARGET_PRICE).fetchall()}
    last = max(w for _, w in actual)
    ahead = {(r.county, r.week_start): r for r in forecasting.forecast_every_step(spark, sf001).collect() if r.week_start in TARGETS}
    holdouts = {}

    def errors(step):
        for v in (last - k * week for k in range(weeks)):
            cutoff = v - (step - 1) * week
            if cutoff not in holdouts:
                before = parse_day("obs_date") < F.lit(cutoff)
                p = panel.price_panel(feeds.weekly_covariate_price(t.market.where(before), t.template),
                                      feeds.weekly_target_price(t.trader.where(before), t.template),
                                      feeds.target_counties(t.template), centred=False, backfill=False)
                holdouts[cutoff] = [tuple(r) for r in p.collect()], model.fit_price_model(forecasting.training_rows_of(p))
            rows, m = holdouts[cutoff]
            effects = {r.county_norm: r.effect for r in m.effects.collect()}
            for c, (_, levels) in seeds(rows).items():
                at = max(r[1] for r in rows)
                while at < v:
                    at += week
                    xs = [levels[0], *levels]
                    p_ = m.intercept + effects.get(c, 0.0) + sum(
                        m.weights[j] * ((m.medians[j] if x is None else x) - m.means[j]) / m.scales[j] for j, x in enumerate(xs))
                    levels = (p_, *levels[:2])
                if actual.get((c, v)) is not None:
                    yield c, actual[(c, v)] - p_

    expected = {}
    for step in {r.step for r in ahead.values()}:
        for c, error in errors(step):
            expected.setdefault((c, step), []).append(error)
    got = evaluation.forecast_interval(spark, sf001, coverage=0.5, weeks=weeks).collect()
    assert {(r.county, r.week_start) for r in got} == set(ahead) and expected
    for r in got:
        a = ahead[(r.county, r.week_start)]
        found = expected.get((r.county, a.step), [])
        assert r.n == len(found) and r.agr_pred == pytest.approx(a.agr_pred, rel=1e-9)
        if found:
            assert [r.lower, r.upper] == pytest.approx(list(a.agr_pred + np.quantile(found, [0.25, 0.75])), rel=1e-6)
        else:
            assert r.lower is None and r.upper is None
