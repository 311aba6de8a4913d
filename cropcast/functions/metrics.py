"""Forecast error aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_aggregates(actual: str | Column, predicted: str | Column) -> list[Column]:
    """``n``, ``mae``, ``rmse`` and their equal blend as aggregate expressions.

    Rows where either side is null are not counted. The blend
    ``0.5 * mae + 0.5 * rmse`` is the score used to rank forecasts.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    err = a - p
    mae = F.avg(F.abs(err))
    rmse = F.sqrt(F.avg(err * err))
    return [
        F.count(err).alias("n"),
        mae.alias("mae"),
        rmse.alias("rmse"),
        (0.5 * mae + 0.5 * rmse).alias("blended"),
    ]
