"""Incremental panel refresh: what changes when rows loaded after a checkpoint arrive.

The state kept under a folder is small and additive: white-maize price sums
and counts per target county and week, the de-duplicated trader
transactions, the panel built from them and the load time they reflect. An
update reads only feed rows loaded after the stored checkpoint, adds their
weekly sums, appends transactions not seen before (a re-sent copy of an
old transaction is dropped by an anti join on its id), rebuilds the panel
from the weekly state - one row per county-week, not per observation - and
reports the county-weeks added, changed or removed. Every table is written
as a new version and never rewritten. The checkpoint is written last and
names the versions that belong to it, so a stop at any point leaves the
last complete state and a rerun resumes from its checkpoint; the stored
panel always equals a full rebuild over the rows applied so far.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import feeds, panel
from cropcast.sources.storage import shared_dir
from cropcast.sources.tables import Tables
from cropcast.sources.tablestore import next_version, read_table_version, replace_table, table_exists

KEYS = ["county_norm", "week_start"]
VALUES = ["kamis_price", "kamis_smooth", "agri_price"]


def _loaded(df: DataFrame, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("loaded_at") > F.lit(after))
    if until is not None:
        cond = cond & (F.col("loaded_at") <= F.lit(until))
    return df.where(cond)


def weekly_state(t: Tables, after: dt.datetime | None, until: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """Covariate weekly sums and new transactions among rows loaded in (after, until]."""
    counties = feeds.target_counties(t.template)
    sums = feeds.white_maize_weekly_sums(_loaded(t.market, after, until), counties)
    txns = feeds.deduplicated_transactions(_loaded(t.trader, after, until), counties)
    return sums, txns


def panel_from_state(t: Tables, sums: DataFrame, txns: DataFrame) -> DataFrame:
    cov = feeds.mean_of_sums(sums, "kamis_price")
    tgt = feeds.weekly_mean(txns.select("county_norm", "week_start", "price"), "agri_price")
    return panel.price_panel(cov, tgt, feeds.target_counties(t.template))


def panel_as_of(t: Tables, loaded_by: dt.datetime | None) -> DataFrame:
    """The price panel built from feed rows loaded at or before ``loaded_by`` (all if None)."""
    sums, txns = weekly_state(t, None, loaded_by)
    return panel_from_state(t, sums, txns)


def _same(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both = a.isNotNull() & b.isNotNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | (both & close)


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, changed (null equals null, relative 1e-9) or removed between two panels."""
    o = old.select(*KEYS, *[F.col(v).alias(f"_o_{v}") for v in VALUES], F.lit(True).alias("_in_old"))
    n = new.select(*KEYS, *VALUES, F.lit(True).alias("_in_new"))
    j = o.join(n, KEYS, "full")
    unchanged = F.lit(True)
    for v in VALUES:
        unchanged = unchanged & _same(F.col(v), F.col(f"_o_{v}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~unchanged, F.lit("changed"))
    )
    return j.select(*KEYS, change.alias("change"), *VALUES).where(F.col("change").isNotNull())


STATE_TABLES = ("weekly_sums", "transactions", "panel")


def _store(t: Tables, state_dir: str, sums: DataFrame, txns: DataFrame, loaded_by: dt.datetime) -> None:
    """Write the state as of ``loaded_by``; it counts once the checkpoint that names its versions is written."""
    versions = [next_version(t.spark, f"{state_dir}/{name}") for name in STATE_TABLES]
    sums.write.parquet(versions[0])
    txns.write.parquet(versions[1])
    panel_from_state(t, t.spark.read.parquet(versions[0]), t.spark.read.parquet(versions[1])).write.parquet(versions[2])
    names = [version.rsplit("/", 1)[1] for version in versions]
    columns = "loaded_by timestamp, " + ", ".join(f"{name} string" for name in STATE_TABLES)
    replace_table(t.spark.createDataFrame([(loaded_by, *names)], columns), f"{state_dir}/checkpoint")


def _state(spark: SparkSession, state_dir: str) -> tuple[dt.datetime | None, list[DataFrame]]:
    """The time of the last complete state and its tables, in the order of ``STATE_TABLES``."""
    if not table_exists(spark, f"{state_dir}/checkpoint"):
        return None, []
    row = read_table_version(spark, f"{state_dir}/checkpoint").first()
    return row["loaded_by"], [spark.read.parquet(f"{state_dir}/{name}/{row[name]}") for name in STATE_TABLES]


def refresh_panel(t: Tables, state_dir: str, checkpoint: dt.datetime) -> DataFrame:
    """Changes from the panel stored at ``checkpoint`` to the panel over all rows."""
    held, tables = _state(t.spark, state_dir)
    if held != checkpoint:
        _store(t, state_dir, *weekly_state(t, None, checkpoint), checkpoint)
        _, tables = _state(t.spark, state_dir)
    sums0, txns0, old_panel = tables
    latest = t.market.select("loaded_at").unionByName(t.trader.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    if latest is None or latest <= checkpoint:
        return panel_changes(old_panel, old_panel)
    # rows that land during this run are left to the next one
    d_sums, d_txns = weekly_state(t, checkpoint, latest)
    sums1 = sums0.unionByName(d_sums).groupBy(*KEYS).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    fresh = d_txns.join(txns0.select("txn_id"), "txn_id", "left_anti")
    _store(t, state_dir, sums1, txns0.unionByName(fresh.select(*txns0.columns)), latest)
    return panel_changes(old_panel, _state(t.spark, state_dir)[1][2])


def panel_changes_since_checkpoint(
    spark: SparkSession, data_dir: str, checkpoint: dt.datetime | None = None, state_dir: str | None = None
) -> DataFrame:
    """Panel rows that change when rows loaded after ``checkpoint`` are applied.

    Default checkpoint: 30 days before the latest market ``loaded_at``; an
    empty market feed then gives no rows.
    """
    t = Tables(spark, data_dir)
    if checkpoint is None:
        latest = t.market.agg(F.max("loaded_at")).first()[0]
        if latest is None:
            # without market rows no time is known from which to look for changes
            none = panel_as_of(t, None).limit(0)
            return panel_changes(none, none)
        checkpoint = latest - dt.timedelta(days=30)
    state = state_dir or shared_dir(spark, "panel_state", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    return refresh_panel(t, state, checkpoint)
