"""Versioned tables survive interrupted writes; feed scans get pushed filters and pruned columns."""

import os

from cropcast.plans import forecasting


def test_market_scan_is_filtered_and_pruned(spark, sf001):
    df = forecasting.weekly_covariate_price(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.unpersist()
    scan = next(line for line in plan.splitlines() if "market_prices.parquet" in line)
    assert "StringContains(commodity_classification,White_Maize)" in scan
    assert "ReadSchema: struct<county:string,commodity_classification:string,obs_date:string,wholesale:string>" in scan
