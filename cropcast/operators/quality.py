"""Validation reports for the raw feeds, the weekly releases and the template.

Each report is one aggregation. Checks that need whole-row repeats group by
the row first and count each distinct one with its multiplicity, so the
repeat count and all other checks come from the same single shuffle, and the
map-side partial aggregate removes copies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.text import (
    ID_SEPARATOR,
    is_plain_number,
    normalize_key,
    parse_day,
)
from cropcast.operators.feeds import WHITE_MAIZE

FEED_CHECKS = ["rows", "null_county", "bad_date", "null_price", "bad_price", "other_commodity", "repeated"]
RELEASE_CHECKS = ["rows", "bad_week", "null_county", "null_price", "price_mismatch", "repeated", "superseded"]

WEEK_LABEL = r"^(\d{4})-(\d{1,2})\z"


def _count_if(cond: Column, weight: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("long")


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values, nulls included: equal only for rows identical in all columns."""
    values = [F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.unhex(F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256))


def feed_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Counts per feed and check; a row counts under every check it fails.

    Only a digest of each row and the checks it fails are shuffled, not its texts.
    """
    out = None
    for name, df in feeds.items():
        failed = {
            "null_county": normalize_key("county").isNull(),
            "bad_date": parse_day("obs_date").isNull(),
            "null_price": F.col("wholesale").isNull(),
            "bad_price": F.col("wholesale").isNotNull() & ~is_plain_number("wholesale"),
            "other_commodity": ~F.coalesce(F.col("commodity_classification").contains(WHITE_MAIZE), F.lit(False)),
        }
        checked = df.select(_row_digest(df).alias("_row"), *[check.alias(c) for c, check in failed.items()])
        g = checked.groupBy("_row", *failed).agg(F.count(F.lit(1)).alias("_c"))
        c = F.col("_c")
        wide = g.agg(
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("rows"),
            *[_count_if(F.col(check), c).alias(check) for check in failed],
            F.coalesce(F.sum(c - 1), F.lit(0)).cast("long").alias("repeated"),
        )
        long = wide.unpivot([], FEED_CHECKS, "check_name", "n").select(
            F.lit(name).alias("feed"), "check_name", "n"
        )
        out = long if out is None else out.unionByName(long)
    return out


def release_week_start(week: str | Column) -> Column:
    """Monday of an ISO week label 'YYYY-W' or 'YYYY-WW'; null if no such week.

    ISO week 1 is the week holding 4 January; a year has week 53 exactly when
    28 December falls in week 53.
    """
    w = F.col(week) if isinstance(week, str) else week
    year = F.regexp_extract(w, WEEK_LABEL, 1)
    num = F.regexp_extract(w, WEEK_LABEL, 2)
    y = F.when(year != "", year.cast("int"))
    n = F.when(num != "", num.cast("int"))
    week1 = F.trunc(F.make_date(y, F.lit(1), F.lit(4)), "week")
    weeks_in_year = F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))
    ok = w.rlike(WEEK_LABEL) & (n >= 1) & (n <= weeks_in_year)
    return F.when(ok, F.date_add(week1, (n - 1) * 7))


def release_quality(releases: DataFrame) -> DataFrame:
    """Counts per release check; a row may count under several."""
    g = releases.groupBy(*releases.columns).agg(F.count(F.lit(1)).alias("_c"))
    norm = normalize_key("county")
    ws = release_week_start("week")
    key_week = F.coalesce(ws.cast("string"), F.col("week"))
    latest = F.max("published_at").over(Window.partitionBy(norm, key_week))
    staged = g.select(
        "*",
        ws.alias("_ws"),
        norm.alias("_norm"),
        (F.col("published_at") < latest).alias("_superseded"),
    )
    c = F.col("_c")
    implied = F.try_divide(F.col("avg_price_per_bag"), F.col("bag_size_kg"))
    all_prices = (
        F.col("avg_price_per_bag").isNotNull()
        & F.col("bag_size_kg").isNotNull()
        & F.col("avg_price_per_kg").isNotNull()
    )
    mismatch = all_prices & (
        F.abs(F.col("avg_price_per_kg") - implied) > F.lit(1e-9) * F.abs(implied)
    )
    wide = staged.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("rows"),
        _count_if(F.col("_ws").isNull(), c).alias("bad_week"),
        _count_if(F.col("_norm").isNull(), c).alias("null_county"),
        _count_if(F.col("avg_price_per_kg").isNull(), c).alias("null_price"),
        _count_if(F.coalesce(mismatch, F.lit(False)), c).alias("price_mismatch"),
        F.coalesce(F.sum(c - 1), F.lit(0)).cast("long").alias("repeated"),
        _count_if(F.coalesce(F.col("_superseded"), F.lit(False)), c).alias("superseded"),
    )
    return wide.unpivot([], RELEASE_CHECKS, "check_name", "n")


def template_report(template: DataFrame) -> DataFrame:
    """Per county of well-formed ids: count, duplicates, week numbers, all-zero flag.

    One extra row with a null county counts malformed ids. An id is well
    formed when a non-empty county precedes the first '_Week_' and an
    unpadded number from 1 to 53 follows it.
    """
    pos = F.instr(F.col("id"), ID_SEPARATOR)
    county = F.substring_index(F.col("id"), ID_SEPARATOR, 1)
    rest = F.expr(f"substr(id, instr(id, '{ID_SEPARATOR}') + {len(ID_SEPARATOR)})")
    num_ok = rest.rlike(r"^[1-9][0-9]?\z")
    week = F.when(num_ok, rest.cast("int"))
    good = (pos > 1) & num_ok & (week <= 53)
    zero = (F.col("target_rmse") == 0.0) & (F.col("target_mae") == 0.0)
    staged = template.select(
        "id",
        F.coalesce(good, F.lit(False)).alias("_good"),
        county.alias("_county"),
        week.alias("_week"),
        F.coalesce(zero, F.lit(False)).alias("_zero"),
    )
    ok = staged.where("_good").groupBy(F.col("_county").alias("county")).agg(
        F.count(F.lit(1)).alias("n_ids"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_ids"),
        F.array_sort(F.collect_set("_week")).alias("weeks"),
        F.bool_and("_zero").alias("all_zero"),
    )
    bad = staged.where(~F.col("_good")).agg(
        F.lit(None).cast("string").alias("county"),
        F.count(F.lit(1)).alias("n_ids"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_ids"),
        F.array().cast("array<int>").alias("weeks"),
        F.coalesce(F.bool_and("_zero"), F.lit(True)).alias("all_zero"),
    )
    return ok.unionByName(bad)


def bag_price_suspects(market: DataFrame, ratio: float = 20.0) -> DataFrame:
    """White-maize market rows priced at ``ratio`` times their county-week median or more.

    Feeds quote prices per kg, but a row sometimes carries the price of a
    whole 50 or 90 kg bag, which inflates the weekly mean by an order of
    magnitude. The week's median is the exact lower middle value. It keeps one
    count for each distinct price, so a busy county-week is summarised before
    the shuffle; the flagged rows are then found by joining the medians back.
    """
    from cropcast.operators.feeds import commodity_filter, typed_observations

    obs = typed_observations(commodity_filter(market), keep=("market_id",)).where(
        F.col("price").isNotNull()
    )
    medians = obs.groupBy("county_norm", "week_start").agg(
        F.expr("percentile_disc(0.5) within group (order by price)").alias("week_median")
    )
    flagged = obs.join(medians, ["county_norm", "week_start"]).where(
        (F.col("week_median") > 0) & (F.col("price") >= F.lit(ratio) * F.col("week_median"))
    )
    return flagged.select(
        "county_norm",
        "week_start",
        "market_id",
        "obs_day",
        "price",
        "week_median",
        (F.col("price") / F.col("week_median")).alias("ratio"),
    )
