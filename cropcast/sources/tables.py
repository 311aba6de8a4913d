"""Fixed schemas of the input tables and a loader for a folder of them.

Feeds are read with declared schemas instead of inference, so a malformed
file fails at the scan rather than silently changing a column's type. Price
and date columns stay text: they are validated and typed downstream, where a
bad value becomes null or a quarantined row instead of a failed job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cropcast.sources.storage import path_exists

MARKET_SCHEMA = StructType(
    [
        StructField("market_id", LongType()),
        StructField("market", StringType()),
        StructField("county", StringType()),
        StructField("commodity_classification", StringType()),
        StructField("obs_date", StringType()),
        StructField("wholesale", StringType()),
        StructField("retail", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

TRADER_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("county", StringType()),
        StructField("commodity_classification", StringType()),
        StructField("obs_date", StringType()),
        StructField("wholesale", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

RELEASES_SCHEMA = StructType(
    [
        StructField("week", StringType()),
        StructField("county", StringType()),
        StructField("avg_price_per_bag", DoubleType()),
        StructField("bag_size_kg", IntegerType()),
        StructField("avg_price_per_kg", DoubleType()),
        StructField("published_at", TimestampType()),
    ]
)

CENTROIDS_SCHEMA = StructType(
    [
        StructField("county_norm", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

TEMPLATE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("target_rmse", DoubleType()),
        StructField("target_mae", DoubleType()),
    ]
)

SCHEMAS = {
    "market_prices": MARKET_SCHEMA,
    "trader_prices": TRADER_SCHEMA,
    "weekly_releases": RELEASES_SCHEMA,
    "county_centroids": CENTROIDS_SCHEMA,
    "forecast_template": TEMPLATE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    When the folder holds ``<name>.csv`` instead, the CSV is read and
    conformed to the same schema (see ``cropcast.sources.csv_feeds``).
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    csv_path = os.path.join(data_dir, f"{name}.csv")
    if not path_exists(spark, path) and path_exists(spark, csv_path):
        from cropcast.sources.csv_feeds import read_csv_table

        return read_csv_table(spark, csv_path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class Tables:
    """Lazily read input tables of one data folder.

    Each property is a fresh scan plan; nothing is read until an action runs,
    and Catalyst prunes columns and pushes filters into each scan separately.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def market(self) -> DataFrame:
        return self._get("market_prices")

    @property
    def trader(self) -> DataFrame:
        return self._get("trader_prices")

    @property
    def releases(self) -> DataFrame:
        return self._get("weekly_releases")

    @property
    def centroids(self) -> DataFrame:
        return self._get("county_centroids")

    @property
    def template(self) -> DataFrame:
        return self._get("forecast_template")
