"""Repaired prices, the market index and leading series on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from cropcast.functions.text import read_price
from cropcast.operators.leading import leading_series
from cropcast.operators.market_index import market_index
from cropcast.operators.repair import county_medians, repaired_market

MONDAY = dt.date(2024, 1, 1)


def week(k):
    return MONDAY + dt.timedelta(days=7 * k)


def test_prices_are_read_and_repaired(spark):
    texts = ["40", " 41.5/=", "2,961", "3600", "1,25", "NaN", None, "12,34,567", " 42\t", "800.0", "0.5"]
    rows = [(k, "Kitale", "Dry_Beans", "2024-01-02", text) for k, text in enumerate(texts)]
    rows += [(98, None, "Dry_Beans", "2024-01-02", "1"), (99, "Kitale", "Dry_Beans", "2024-02-30", "1")]
    feed = spark.createDataFrame(rows, "market_id long, county string, commodity_classification string, obs_date string, wholesale string")
    found = {r["source_id"]: (r["price"], r["repair"]) for r in repaired_market(feed).collect()}
    # read: 0.5, 40, 41.5, 42, 800, 2961, 3600, so the median is 42 and bags start at 840
    assert found == {
        0: (40.0, "none"), 1: (41.5, "text"), 2: (2961 / 90, "bag"), 3: (40.0, "bag"), 4: (None, None), 5: (None, None),
        6: (None, None), 7: (None, None), 8: (42.0, "text"), 9: (800.0, "none"), 10: (0.5, "none"),
    }


def test_loose_numbers(spark):
    texts = {
        "+1,234.": 1234.0, "-.5/=": -0.5, "\u00a012,345.6/=\u2003": 12345.6, "0" * 400 + "7": 7.0, "0" * 400 + "7/=": 7.0, "9" * 400: None, "9" * 400 + "/=": None,
        "41.5 /=": None, "41/=/=": None, "1234,567": None, ",123": None, "1e3": None, ".": None, "/=": None, " ": None, "": None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r["text"]: r["number"] for r in rows.select("text", read_price("text").alias("number")).collect()} == texts


def test_medians_read_each_price_text_once(spark, tmp_path):
    rows = [("Kitale", text) for text in ("10", "10", " 10", "2,000/=", "30", "-", None)] + [("Thika", "-")]
    spark.createDataFrame(rows, "county string, price_text string").write.parquet(str(tmp_path / "rows"))
    medians = county_medians(spark.read.parquet(str(tmp_path / "rows")))
    assert {r["county"]: r["median"] for r in medians.collect()} == {"Kitale": 10.0, "Thika": None}
    innermost, scanned = None, medians._jdf.queryExecution().optimizedPlan()
    while scanned.children().nonEmpty():
        scanned, above = scanned.children().head(), scanned
        innermost = above if above.nodeName() == "Aggregate" else innermost
    assert "RLIKE" not in innermost.children().head().toString()


def test_index_reads_the_prices_once(spark, tmp_path):
    prices = spark.createDataFrame([("Kitale", 1, week(k), 10.0 + k) for k in range(3)], "county string, source_id long, week_start date, price double")
    prices.write.parquet(str(tmp_path / "prices"))
    found = market_index(spark.read.parquet(str(tmp_path / "prices")))
    assert "parquet" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 3


@pytest.mark.parametrize("part", [500_000, 10])
def test_index_equals_least_squares(spark, part):
    rng = np.random.default_rng(5)
    cells = {(m, w): float(rng.uniform(20, 60)) for m in range(5) for w in range(12) if rng.random() < 0.6}
    cells |= {(0, 0): 30.0, (7, 20): 50.0, (7, 21): 55.0}  # market 7 reports in weeks that no other market has
    rows = [("Kitale", m, week(w), price) for (m, w), price in cells.items()] + [("Thika", 1, week(3), 10.0)]
    found = {(r["county"], r["week_start"]): r for r in market_index(
        spark.createDataFrame(rows, "county string, source_id long, week_start date, price double"), part).collect()}
    linked = [(m, w) for m, w in cells if m != 7]
    weeks = sorted({w for _, w in linked})
    design = np.zeros((len(linked), 5 + len(weeks)))
    for k, (m, w) in enumerate(linked):
        design[k, m] = design[k, 5 + weeks.index(w)] = 1
    levels = np.linalg.lstsq(design, np.log([cells[c] for c in linked]), rcond=None)[0][5:]
    for w, level in zip(weeks, levels):
        row = found.pop(("Kitale", week(w)))
        assert row["price_index"] == pytest.approx(100 * np.exp(level - levels[0]))
        assert row["n_markets"] == sum(x == w for _, x in linked)
    assert found[("Thika", week(3))]["price_index"] == 100
    assert [found[("Kitale", week(w))]["price_index"] for w in (20, 21)] == [None, None]
    assert len(found) == 3


def test_leading_series_finds_the_lag_and_ignores_constant_ones(spark):
    prices = [10.0, 14.0, 9.0, 17.0, 12.0, 20.0, 11.0, 15.0]
    schema = "county_norm string, week_start date, price double"
    target = [("A", week(k), p) for k, p in enumerate(prices)] + [("A", week(30), None), ("Flat", week(1), 5.0), ("Short", week(1), 5.0)]
    ahead = [(name, week(k - 2), 2 * p) for name in ("B", "b") for k, p in enumerate(prices)]
    source = ahead + [("Flat", week(k), 7.0) for k in range(-3, 9)]
    found = leading_series(spark.createDataFrame(target, schema), spark.createDataFrame(source, schema)).orderBy("rank").collect()
    assert [tuple(r)[:5] for r in found] == [("A", 1, "B", 2, 8), ("A", 2, "b", 2, 8)]
    assert found[0]["corr"] == pytest.approx(1)
    assert leading_series(spark.createDataFrame([], schema), spark.createDataFrame(source, schema)).count() == 0
