"""Profiling and validation jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import feeds, profile, quality, timeseries
from cropcast.plans.forecasting import covariate_weekly, price_panel_of, target_weekly
from cropcast.sources.tables import Tables


def white_maize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw market rows whose commodity names white maize (case-sensitive substring)."""
    return feeds.white_maize_rows(Tables(spark, data_dir).market)


def weekly_price_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly count, mean, min and max price for every county and commodity."""
    return feeds.weekly_price_all_series(Tables(spark, data_dir).market)


def dense_weekly_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly price for every county and commodity, carried forward."""
    return timeseries.dense_weekly_all_series(feeds.weekly_price_all_series(Tables(spark, data_dir).market))


def normalize_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw county text with its normalized key."""
    t = Tables(spark, data_dir)
    return profile.county_texts([t.market, t.trader, t.releases])


def parse_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct observation-date text parsed to day, week, ISO week and month."""
    t = Tables(spark, data_dir)
    return profile.date_texts([t.market, t.trader])


def parse_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price text with its numeric value (junk is null)."""
    t = Tables(spark, data_dir)
    return profile.price_text_values(
        [t.market.select("wholesale"), t.market.select("retail"), t.trader.select("wholesale")]
    )


def distinct_feed_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized counties per feed."""
    t = Tables(spark, data_dir)
    return profile.distinct_counties(
        {"market_prices": t.market, "trader_prices": t.trader, "weekly_releases": t.releases}
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and emptiness of each input table."""
    t = Tables(spark, data_dir)
    return profile.table_shapes(
        {
            "market_prices": t.market,
            "trader_prices": t.trader,
            "weekly_releases": t.releases,
            "county_centroids": t.centroids,
            "forecast_template": t.template,
        }
    )


def target_county_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of each feed per target county."""
    t = Tables(spark, data_dir)
    return profile.target_row_counts(t.market, t.trader, feeds.target_counties(t.template))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per feed and check."""
    t = Tables(spark, data_dir)
    return quality.feed_quality({"market_prices": t.market, "trader_prices": t.trader})


def release_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of the weekly release rows."""
    return quality.release_quality(Tables(spark, data_dir).releases)


def template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id format, duplicates and weeks per county of the forecast template."""
    return quality.template_report(Tables(spark, data_dir).template)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations landing more than a week after their week closed."""
    t = Tables(spark, data_dir)
    return profile.late_arrivals({"market_prices": t.market, "trader_prices": t.trader})


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First week, last week and week count per county and feed."""
    t = Tables(spark, data_dir)
    return profile.coverage(covariate_weekly(t), target_weekly(t))


def feed_coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """County by feed table of week counts."""
    return profile.coverage_pivot(feed_coverage(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-weeks in both weekly feeds with their spread."""
    t = Tables(spark, data_dir)
    return profile.overlap(covariate_weekly(t), target_weekly(t))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, correlation, bias and mean absolute difference of the feeds per county."""
    return profile.agreement(feed_overlap(spark, data_dir))


def feed_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week of each weekly feed and their span."""
    t = Tables(spark, data_dir)
    return profile.week_bounds(covariate_weekly(t), target_weekly(t))


def stacked_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weekly feeds stacked with a dataset label."""
    t = Tables(spark, data_dir)
    return feeds.stacked_weekly_series(covariate_weekly(t), target_weekly(t))


def single_series(spark: SparkSession, data_dir: str, county: str | None = None) -> DataFrame:
    """Both weekly series of one county side by side (default: most covariate weeks)."""
    t = Tables(spark, data_dir)
    return profile.single_series(covariate_weekly(t), target_weekly(t), county)


def sorted_panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten panel rows by county then week."""
    from cropcast.operators.panel import panel_head

    return panel_head(price_panel_of(Tables(spark, data_dir)))


def global_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Monday of the covariate's global range for every target county."""
    t = Tables(spark, data_dir)
    return timeseries.global_week_grid(covariate_weekly(t), feeds.target_counties(t.template))


def county_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Monday of each county's own covariate range."""
    return timeseries.key_week_grid(covariate_weekly(Tables(spark, data_dir)))


def densify_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global grid with observed covariate means and an observed flag."""
    t = Tables(spark, data_dir)
    cov = covariate_weekly(t)
    grid = timeseries.global_week_grid(cov, feeds.target_counties(t.template))
    return timeseries.densify(grid, cov, "kamis_price")


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled and fully filled covariate per county."""
    return timeseries.fill_series_gaps(densify_weekly_series(spark, data_dir))


def centred_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-week centred mean of the filled covariate."""
    return timeseries.smooth_series(fill_series_gaps(spark, data_dir), centred=True)


def trailing_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-week trailing mean of the filled covariate."""
    return timeseries.smooth_series(fill_series_gaps(spark, data_dir), centred=False)


def longest_covariate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing covariate weeks inside each target county's range and the longest run."""
    t = Tables(spark, data_dir)
    return timeseries.longest_gap(covariate_weekly(t), feeds.target_counties(t.template))


def forecast_id_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission id per target county and forecast Monday, flagged when in the template."""
    t = Tables(spark, data_dir)
    return profile.id_calendar(feeds.target_counties(t.template), t.template)


def widened_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw release rows stacked under the raw trader feed by column name."""
    t = Tables(spark, data_dir)
    return t.trader.unionByName(t.releases, allowMissingColumns=True)


def bag_price_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-maize market rows whose price looks like a bag price (20x the county-week median)."""
    return quality.bag_price_suspects(Tables(spark, data_dir).market)
