"""Lag, rolling and calendar features of the price panel.

All windows are per county in week order, and steps are rows, not calendar
weeks: outside the covariate's range the panel holds only observed target
weeks, so one row back may be several weeks back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import iso_week
from cropcast.operators.timeseries import KEY, WEEK, series_window

LAGS = (1, 2, 3, 4)
ROLLING = (4, 8, 12)
NUMERIC_FEATURES = ["kamis_smooth", "kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3"]
TRAINING_COLUMNS = [KEY, WEEK, *NUMERIC_FEATURES, "agri_price"]


def feature_table(panel: DataFrame) -> DataFrame:
    """Panel plus covariate and target lags 1-4, prior-window rolling statistics
    of the target over 4, 8 and 12 rows, ISO week and month.

    Rolling frames end one row before the current row and never cross a
    county boundary; the mean needs one non-null value and the sample
    deviation two.
    """
    w = series_window()
    cols = [F.col(c) for c in ("county_norm", "week_start", "kamis_price", "kamis_smooth", "agri_price")]
    cols += [F.lag("kamis_smooth", k).over(w).alias(f"kamis_smooth_lag{k}") for k in LAGS]
    cols += [F.lag("agri_price", k).over(w).alias(f"agri_price_lag{k}") for k in LAGS]
    for n in ROLLING:
        frame = w.rowsBetween(-n, -1)
        cols.append(F.avg("agri_price").over(frame).alias(f"agri_price_roll_mean_{n}"))
        cols.append(F.stddev_samp("agri_price").over(frame).alias(f"agri_price_roll_std_{n}"))
    cols.append(iso_week(WEEK).alias("week_of_year"))
    cols.append(F.month(WEEK).alias("month"))
    return panel.select(*cols)


def covariate_lags(panel: DataFrame, lags=(1, 2, 3), by: Sequence[str] = ()) -> DataFrame:
    """Panel plus the smoothed covariate's row lags (the notebook's feature set)."""
    w = series_window([*by, KEY])
    return panel.select(
        "*", *[F.lag("kamis_smooth", k).over(w).alias(f"kamis_smooth_lag{k}") for k in lags]
    )


def training_rows(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows with covariate lags 1-3 and the target present; the current covariate may be null."""
    need = ["kamis_smooth_lag1", "kamis_smooth_lag2", "kamis_smooth_lag3", "agri_price"]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond).select(*by, *TRAINING_COLUMNS)
