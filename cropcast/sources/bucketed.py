"""Tables that grow by small updates, kept in buckets so that an update rewrites few files.

Rows lie in buckets by a hash of their key. A list, itself a versioned table,
names the folder that holds each bucket's live rows. An update reads and
rewrites only the buckets in which something changes and then writes the next
list. Until that is complete the old list counts, so a stop at any write leaves
the last complete update. Superseded folders are never removed here, as another
reader may still be at them; ``superseded_folders`` names them for whoever keeps
the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.sources.tablestore import next_version, read_table_version, replace_table, table_exists

BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _live(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each bucket, below ``path``; at most one row a bucket reaches the driver."""
    if not table_exists(spark, f"{path}/live"):
        return {}
    return {row["bucket"]: row["folder"] for row in read_table_version(spark, f"{path}/live").collect()}


def read_buckets(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All live rows of the table at ``path``, which has the schema ``columns``; none before the first update."""
    folders = [f"{path}/{folder}" for folder in _live(spark, path).values()]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def update_buckets(new: DataFrame, path: str, columns: str, key: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``new`` rows into the table at ``path`` and return it.

    ``merge`` makes the rows that shall live from held and new ones together,
    and leaves rows alone whose ``key`` has none of the new ones. A bucket that
    ``merge`` leaves as it was isn't written.
    """
    spark, path = new.sparkSession, path.rstrip("/")
    live = _live(spark, path)
    reached = [row["bucket"] for row in new.select(_bucket(key).alias("bucket")).distinct().collect()]
    folders = [f"{path}/{live[bucket]}" for bucket in reached if bucket in live]
    held = spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)
    merged = merge(held.unionByName(new.select(*held.columns))).withColumn("bucket", _bucket(key))
    digests = [
        df.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*held.columns).cast("decimal(38,0)")).alias("digest"))
        for df in (merged, held.withColumn("bucket", _bucket(key)))
    ]
    changed = [row["bucket"] for row in digests[0].exceptAll(digests[1]).select("bucket").collect()]
    if changed:
        folder = next_version(spark, f"{path}/rows")
        merged.where(F.col("bucket").isin(changed)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        live |= {bucket: f"{folder.removeprefix(f'{path}/')}/bucket={bucket}" for bucket in changed}
        replace_table(spark.createDataFrame(sorted(live.items()), "bucket int, folder string").coalesce(1), f"{path}/live")
    return read_buckets(spark, path, columns)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier rows that the newest list no longer names, below ``path``."""
    newest = set(_live(spark, path).values())
    if not newest:
        return []
    lists = spark.read.option("basePath", f"{path}/live").parquet(f"{path}/live")
    return sorted({row["folder"] for row in lists.select("folder").distinct().collect()} - newest)
