"""Column expressions: text cleaning, calendar arithmetic, distances, errors."""

from cropcast.functions.text import (
    county_of_id,
    forecast_id,
    iso_week,
    is_plain_number,
    normalize_key,
    parse_day,
    parse_price,
    week_start,
)
from cropcast.functions.geo import haversine_km
from cropcast.functions.metrics import error_aggregates

__all__ = [
    "county_of_id",
    "forecast_id",
    "iso_week",
    "is_plain_number",
    "normalize_key",
    "parse_day",
    "parse_price",
    "week_start",
    "haversine_km",
    "error_aggregates",
]
