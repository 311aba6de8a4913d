"""CSV exports with their own header spellings feed the same jobs as Parquet tables."""

import os

import pytest

from compare import compare
from cropcast.plans import forecasting, releases, reports


def write_csv(spark, df, path, rename):
    out = df
    for src, dst in rename.items():
        out = out.withColumnRenamed(src, dst)
    out.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)


@pytest.fixture(scope="module")
def csv_dir(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("csvfeeds"))
    market = spark.read.parquet(os.path.join(src, "market_prices.parquet"))
    trader = spark.read.parquet(os.path.join(src, "trader_prices.parquet"))
    rel = spark.read.parquet(os.path.join(src, "weekly_releases.parquet"))
    tmpl = spark.read.parquet(os.path.join(src, "forecast_template.parquet"))
    cen = spark.read.parquet(os.path.join(src, "county_centroids.parquet"))
    write_csv(spark, market, f"{out}/market_prices.csv",
              {"county": "County", "commodity_classification": "Commodity_Classification",
               "obs_date": "Date", "wholesale": "Wholesale", "retail": "Retail"})
    write_csv(spark, trader, f"{out}/trader_prices.csv",
              {"county": "County", "commodity_classification": "Commodity_Classification",
               "obs_date": "Date", "wholesale": "WholeSale"})
    write_csv(spark, rel, f"{out}/weekly_releases.csv",
              {"week": "Week", "county": "County", "avg_price_per_bag": "AvgPricePerBag",
               "bag_size_kg": "BagSizeKg", "avg_price_per_kg": "AvgPricePerKg"})
    write_csv(spark, tmpl, f"{out}/forecast_template.csv", {"id": "ID", "target_rmse": "Target_RMSE", "target_mae": "Target_MAE"})
    write_csv(spark, cen, f"{out}/county_centroids.csv", {})
    return out


@pytest.mark.parametrize("job", [forecasting.build_price_panel, forecasting.weekly_target_price,
                                 reports.feed_quality_report, releases.append_weekly_release])
def test_csv_folder_gives_parquet_results(spark, data_root, csv_dir, job):
    a = job(spark, csv_dir)
    b = job(spark, os.path.join(data_root, "sf0.001"))
    errs = compare([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], b.columns)
    assert not errs, errs


def test_trader_export_without_ids_counts_each_row(spark, tmp_path):
    from cropcast.sources.csv_feeds import read_csv_table
    from cropcast.sources.tables import TRADER_SCHEMA

    p = tmp_path / "t.csv"
    p.write_text("Commodity_Classification,County,Date,WholeSale\nWhite_Maize,A ,2025-01-06,10\nWhite_Maize,A,2025-01-07,10\n")
    df = read_csv_table(spark, str(p), TRADER_SCHEMA)
    assert df.columns == [f.name for f in TRADER_SCHEMA.fields]
    assert df.select("txn_id").distinct().count() == 2
