"""Spatial jobs over county centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import feeds, geo, timeseries
from cropcast.plans.forecasting import covariate_weekly
from cropcast.sources.storage import snapshot
from cropcast.sources.tables import Tables


def present_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids of counties with white-maize market data."""
    t = Tables(spark, data_dir)
    return geo.present_centroids(t.centroids, t.market)


def nearest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three nearest other present counties of each present county."""
    return geo.nearest_counties(present_centroids(spark, data_dir))


def county_pairs_within(spark: SparkSession, data_dir: str, km: float = 150.0) -> DataFrame:
    """Ordered pairs of present counties at most ``km`` kilometres apart, with their distance."""
    return geo.pairs_within(present_centroids(spark, data_dir), km)


def borrow_nearest_covariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate for every target county-week, borrowed from the nearest county when missing."""
    t = Tables(spark, data_dir)
    cov = covariate_weekly(t)
    grid = timeseries.global_week_grid(cov, feeds.target_counties(t.template))
    weekly_all = snapshot(feeds.white_maize_weekly(t.market))
    return geo.borrow_nearest(grid, weekly_all, t.centroids)
