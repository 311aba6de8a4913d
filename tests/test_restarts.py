"""Jobs that stop between two writes, or run again in the same place, end where an undisturbed run ends."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cropcast.plans import incremental, releases, submission
from cropcast.sources.bucketed import superseded_folders
from cropcast.sources.tables import RELEASES_SCHEMA
from cropcast.streaming.releases import run_refresh_forecast


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(str, df.collect()))


def stop_after(monkeypatch, writes):
    """Let ``writes`` Parquet tables be written, then fail."""
    write, done = DataFrameWriter.parquet, []

    def parquet(self, *args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(write(self, *args, **kwargs))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_panel_refresh_resumes_after_a_stop_between_any_two_writes(spark, data_root, tmp_path, monkeypatch):
    data = f"{data_root}/odd"
    latest = spark.read.parquet(f"{data}/market_prices.parquet").agg(F.max("loaded_at")).first()[0]
    since = latest - dt.timedelta(days=400)
    expected = rows(incremental.panel_changes_since_checkpoint(spark, data, since, str(tmp_path / "whole")))
    assert expected
    for writes in range(1, 8):
        state = str(tmp_path / f"stopped-{writes}")
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_after(patch, writes)
            incremental.panel_changes_since_checkpoint(spark, data, since, state)
        assert rows(incremental.panel_changes_since_checkpoint(spark, data, since, state)) == expected


def test_stream_publishes_after_a_stop_and_without_releases(spark, data_root, tmp_path, monkeypatch):
    data = f"{data_root}/odd"
    spark.read.parquet(f"{data}/weekly_releases.parquet").write.parquet(str(tmp_path / "releases"))
    expected = rows(submission.weekly_refresh_job(spark, data, str(tmp_path / "batch")))
    for writes in (1, 2, 3):  # rejected releases, the history, the list of its folders; then the submission is missing
        out = str(tmp_path / f"out-{writes}")
        with monkeypatch.context() as patch, pytest.raises(Exception):
            stop_after(patch, writes)
            run_refresh_forecast(spark, str(tmp_path / "releases"), data, out)
        assert rows(run_refresh_forecast(spark, str(tmp_path / "releases"), data, out)) == expected

    spark.createDataFrame([], RELEASES_SCHEMA).write.parquet(str(tmp_path / "none"))
    alone = run_refresh_forecast(spark, str(tmp_path / "none"), data, str(tmp_path / "out-none"))
    assert rows(alone) == rows(submission.forecast_submission_job(spark, data, str(tmp_path / "feeds")))


def test_a_small_release_rewrites_few_buckets(spark, data_root, tmp_path, monkeypatch):
    path, written = str(tmp_path / "history"), []
    weekly = spark.read.parquet(f"{data_root}/odd/weekly_releases.parquet")
    before = rows(releases.upsert_releases(weekly, path))
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *args, **more: (written.append(to), write(self, to, *args, **more))[1])
    assert rows(releases.upsert_releases(weekly.where("county is not null and week like '2025-%'"), path)) == before and written == []
    # an invented correction of one county's price
    one = weekly.where("avg_price_per_kg is not null and week like '2025-%'").limit(1).withColumn("avg_price_per_kg", F.lit(99.5))
    after = rows(releases.upsert_releases(one.withColumn("published_at", F.expr("timestamp'2026-06-01'")), path))
    assert len(after) == len(before) and len(set(after) - set(before)) == 1
    rewritten = next(to for to in written if "/rows/" in to)
    assert len(list(Path(rewritten).glob("bucket=*"))) == 1
    assert len(superseded_folders(spark, path)) == 1
