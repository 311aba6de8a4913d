"""Panel changes after a checkpoint equal a DuckDB diff of two full panel builds."""

import datetime as dt
import os

import pytest

from compare import compare, duck
from cropcast.plans import duckdb_sql, incremental


def duck_panel_diff(data_dir, checkpoint):
    con = duck(data_dir)
    ts = checkpoint.strftime("%Y-%m-%d %H:%M:%S.%f")
    for t in ("market_prices", "trader_prices"):
        con.execute(f"CREATE VIEW {t}_old AS SELECT * FROM {t} WHERE loaded_at <= TIMESTAMPTZ '{ts}+00'")
    old_sql = duckdb_sql.BUILD_PRICE_PANEL.replace("FROM market_prices", "FROM market_prices_old").replace(
        "FROM trader_prices", "FROM trader_prices_old")
    con.execute(f"CREATE TABLE p0 AS {old_sql}")
    con.execute(f"CREATE TABLE p1 AS {duckdb_sql.BUILD_PRICE_PANEL}")
    same = lambda c: f"((a.{c} IS NULL AND b.{c} IS NULL) OR abs(a.{c} - b.{c}) <= 1e-9 * greatest(abs(a.{c}), abs(b.{c})))"
    return con.execute(f"""
      SELECT coalesce(b.county_norm, a.county_norm), coalesce(b.week_start, a.week_start),
             CASE WHEN a.county_norm IS NULL THEN 'added' WHEN b.county_norm IS NULL THEN 'removed' ELSE 'changed' END,
             b.kamis_price, b.kamis_smooth, b.agri_price
      FROM p0 a FULL JOIN p1 b ON a.county_norm = b.county_norm AND a.week_start = b.week_start
      WHERE a.county_norm IS NULL OR b.county_norm IS NULL
         OR NOT ({same('kamis_price')} AND {same('kamis_smooth')} AND {same('agri_price')})""").fetchall()


@pytest.mark.parametrize("days_back", [30, 400])
def test_changes_match_full_rebuild_diff(spark, sf001, tmp_path, days_back):
    from pyspark.sql import functions as F

    latest = spark.read.parquet(os.path.join(sf001, "market_prices.parquet")).agg(F.max("loaded_at")).first()[0]
    c = latest - dt.timedelta(days=days_back)
    got = incremental.panel_changes_since_checkpoint(spark, sf001, c, str(tmp_path / "state"))
    expected = duck_panel_diff(sf001, c)
    errs = compare([tuple(r) for r in got.collect()], expected, got.columns)
    assert not errs, errs
    if days_back == 400:
        assert len(expected) > 0
    again = incremental.panel_changes_since_checkpoint(spark, sf001, c, str(tmp_path / "state"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
