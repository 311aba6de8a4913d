"""Forecasts of all series, revisions and tuning against single models and plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cropcast.operators import model
from cropcast.plans import all_series, alternatives, evaluation, forecasting, incremental, reports, revisions, submission
from cropcast.sources.tables import Tables


def _copy(spark, source, target, **changed):
    """The tables of ``source`` in a new folder, some of them replaced."""
    t = Tables(spark, source)
    tables = {"market_prices": t.market, "trader_prices": t.trader, "weekly_releases": t.releases, "county_centroids": t.centroids, "forecast_template": t.template}
    for name, df in {**tables, **changed}.items():
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return str(target)


def test_all_series_equal_single_models(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    series = {}
    for row in reports.dense_weekly_all_series(spark, d).orderBy("week_start").collect():
        series.setdefault((row["county_norm"], row["commodity_classification"]), []).append(row)
    found = {}
    for row in all_series.forecast_all_series(spark, d).collect():
        found[row["county_norm"], row["commodity_classification"], row["step"]] = (row["week_start"], row["price_pred"])
    fitted = 0
    for commodity in {c for _, c in series}:
        own = {county: rows for (county, c), rows in series.items() if c == commodity}
        train = [
            (county, *(rows[k - j]["price"] for j in (1, 2, 3)), rows[k]["price"])
            for county, rows in own.items() for k in range(3, len(rows)) if rows[k]["observed"]
        ]
        if not train:
            assert not any(c == commodity for _, c, _ in found)
            continue
        if fitted == 4:
            continue  # a few commodities tell enough
        fitted += 1
        lags = ["l1", "l2", "l3"]
        m = model.fit_price_model(spark.createDataFrame(train, "county_norm string, l1 double, l2 double, l3 double, agri_price double"), features=lags)
        effects = {row["county_norm"]: row["effect"] for row in m.effects.collect()}
        for county, rows in own.items():
            state = [row["price"] for row in rows[-1:-4:-1]]
            state += [state[-1]] * (3 - len(state))
            for step in (1, 2):
                scaled = [w * (x - mean) / sd for w, x, mean, sd in zip(m.weights, state, m.means, m.scales)]
                state = [m.intercept + effects.get(county, 0.0) + sum(scaled), *state[:2]]
                week, price = found[county, commodity, step]
                assert week == rows[-1]["week_start"] + dt.timedelta(days=7 * step) and price == pytest.approx(state[0], rel=1e-6)
    assert fitted and len(found) <= 2 * len(series)


def test_revisions_equal_refreshes_of_the_past(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    rows = revisions.forecast_revisions(spark, d).collect()
    vintages = sorted({row["vintage"] for row in rows})
    assert len(vintages) > 2 and all(day.weekday() == 0 for day in vintages)
    t = Tables(spark, d)
    for k in (1, len(vintages) - 1):
        day = F.lit(dt.datetime.combine(vintages[k], dt.time(), dt.timezone.utc))
        past = _copy(
            spark, d, tmp_path / str(k), market_prices=t.market.where(F.col("loaded_at") < day),
            trader_prices=t.trader.where(F.col("loaded_at") < day), weekly_releases=t.releases.where(F.col("published_at") < day),
        )
        published = {row["id"]: row["target_rmse"] for row in submission.weekly_refresh_job(spark, past).collect()}
        own = [row for row in rows if row["vintage"] == vintages[k]]
        assert own and len(own) == sum(price != 0 for price in published.values())
        for row in own:
            assert row["agr_pred"] == pytest.approx(published[f"{row['county']}_Week_{row['week_start'].isocalendar()[1]}"], rel=1e-6)
            earlier = [x for x in rows if x["vintage"] < row["vintage"] and (x["county"], x["week_start"]) == (row["county"], row["week_start"])]
            assert row["previous_pred"] == (max(earlier, key=lambda x: x["vintage"])["agr_pred"] if earlier else None)


def test_tuning_covers_the_holdouts(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    found = evaluation.tune_price_model(spark, d).collect()
    last = forecasting.weekly_target_price(spark, d).agg(F.max("week_start")).first()[0]
    parts = [row for k in (1, 2, 3) for row in evaluation.holdout_backtest(spark, d, last - dt.timedelta(days=56 * k)).collect()]
    n = sum(row["n"] for row in parts)
    usual = next(row for row in found if (row["alpha"], row["l1_ratio"]) == (0.05, 0.2))
    assert len(found) == 9 and {row["n"] for row in found} == {n}
    assert usual["mae"] == pytest.approx(sum(row["n"] * row["mae"] for row in parts) / n, rel=1e-6)
    assert usual["rmse"] == pytest.approx((sum(row["n"] * row["rmse"] ** 2 for row in parts) / n) ** 0.5, rel=1e-6)
    assert [row["blended"] for row in found if row["chosen"]] == [min(row["blended"] for row in found)]


@pytest.mark.parametrize("empty", ["market_prices", "trader_prices", "weekly_releases"])
def test_empty_feeds(spark, data_root, tmp_path, empty):
    d = os.path.join(data_root, "sf0.001")
    t = Tables(spark, d)
    none = {"market_prices": t.market, "trader_prices": t.trader, "weekly_releases": t.releases}[empty].limit(0)
    path = _copy(spark, d, tmp_path, **{empty: none})
    assert all_series.forecast_all_series(spark, path).count() == 0 or empty != "market_prices"
    assert revisions.forecast_revisions(spark, path).count() == 0 or empty == "trader_prices"  # releases hold target prices too
    if empty == "market_prices":
        changes = incremental.panel_changes_since_checkpoint(spark, path)
        assert changes.count() == 0 and changes.columns[2] == "change"
        assert alternatives.boosted_tree_forecast(spark, path).count() == 0
    tuned = evaluation.tune_price_model(spark, path).collect()
    assert len(tuned) == 9 and (empty == "weekly_releases" or all(row["n"] == 0 and row["mae"] is None and not row["chosen"] for row in tuned))
