"""Weekly price releases conformed to the target feed's weekly grain.

A release row names an ISO week ('2025-46') and a county and carries a price
per bag and per kg. Conformed, it becomes one target observation
(county, week_start, price) with the commodity the target feed uses. Rows
are re-sent and corrected, so the valid row of a (county, week) is the one
with the latest ``published_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import normalize_key
from cropcast.operators.quality import release_week_start

RELEASE_COMMODITY = "White_Maize"
HISTORY_COLUMNS = ["county", "week_start", "commodity_classification", "price", "published_at"]
HISTORY_SCHEMA = "county string, week_start date, commodity_classification string, price double, published_at timestamp"


def conform_releases(releases: DataFrame) -> DataFrame:
    """Typed release rows plus ``reject_reason`` (null for usable rows).

    The price is the per-kg price as published; it is never derived from
    the bag price, which may refer to a 50 or 90 kg bag.
    """
    county = normalize_key("county")
    ws = release_week_start("week")
    reason = F.concat_ws(
        ";",
        F.when(ws.isNull(), F.lit("bad_week")),
        F.when(county.isNull(), F.lit("null_county")),
    )
    return releases.select(
        county.alias("county"),
        ws.alias("week_start"),
        F.lit(RELEASE_COMMODITY).alias("commodity_classification"),
        F.col("avg_price_per_kg").alias("price"),
        "published_at",
        F.when(reason != "", reason).alias("reject_reason"),
    )


def latest_per_week(rows: DataFrame) -> DataFrame:
    """The latest publication per (county, week_start).

    ``max_by`` is a partial aggregate, so each map task keeps only its
    latest row per key before the shuffle; rows sharing the latest
    timestamp are copies, so any of them is the answer.
    """
    latest = rows.groupBy("county", "week_start").agg(
        F.max_by(F.struct(*HISTORY_COLUMNS[2:]), F.col("published_at")).alias("_r")
    )
    return latest.select("county", "week_start", *[F.col(f"_r.{c}").alias(c) for c in HISTORY_COLUMNS[2:]])


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNull()).select(*HISTORY_COLUMNS)


def as_target_observations(history: DataFrame) -> DataFrame:
    """History rows as extra target observations (county_norm, week_start, price)."""
    return history.select(F.col("county").alias("county_norm"), "week_start", "price")
