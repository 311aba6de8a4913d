"""Centroids, distances and exact nearest neighbours without all-pairs joins.

Nearest-neighbour search divides the cube around the globe into ever smaller
cubes and knows how many candidates each holds. On every level a query keeps the
cubes that can hold one of its nearest: those no farther than a distance within
which it surely has enough. Only candidates in the last cubes left are measured,
so a query far away from all others costs no more than one among them, and
neither the poles nor the antimeridian are special.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.geo import EARTH_RADIUS_KM, haversine_km
from cropcast.sources.storage import snapshot

KEY = "county_norm"


#: Halvings of the finest cubes along each axis, about 200 m a side, and halvings from one level to the next.
FINEST, STEP = 16, 2


def _axes(lat: Column, lon: Column) -> list[Column]:
    """The point of a sphere of radius 1 with its centre at 0."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cube(level: int) -> Column:
    """One number for the cube of ``level`` that holds the finest cube (x, y, z)."""
    x, y, z = (F.shiftright(F.col(axis).cast("long"), FINEST - level) for axis in "xyz")
    return F.shiftleft(F.shiftleft(x, FINEST) + y, FINEST) + z


def _reach(level: int) -> tuple[Column, Column]:
    """The least and the greatest straight distance from a query (_qx, _qy, _qz) to a cube of ``level``."""
    side = 2.0 / 2**level
    near = far = F.lit(0.0)
    for axis in "xyz":
        from_low = F.col(f"_q{axis}") + 1.0 - F.shiftright(F.col(axis), FINEST - level) * side
        near = near + F.pow(F.greatest(-from_low, from_low - side, F.lit(0.0)), 2)
        far = far + F.pow(F.greatest(F.abs(from_low), F.abs(from_low - side)), 2)
    return F.sqrt(near), F.sqrt(far)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, qkey: str = "qkey", ckey: str = "ckey", by: tuple[str, ...] = (), crowd: int | None = None
) -> DataFrame:
    """The ``k`` nearest candidates of each query, exactly, ties broken by candidate key.

    ``queries``: (qkey, *by, lat, lon); ``candidates``: (ckey, *by, lat, lon,
    extra columns...). Candidates must share the query's ``by`` values and
    have a different key. Returns (qkey, *by, rank, ckey, km, extra...) with
    up to ``k`` rows per query. Cubes are divided until none holds more than
    ``crowd`` candidates, by default a few times ``k``, or they are the finest.
    """
    by, crowd = list(by), crowd or 4 * (k + 1)
    extra = [c for c in candidates.columns if c not in {ckey, "lat", "lon", *by}]
    finest = [F.least(F.floor((x + 1.0) * 2 ** (FINEST - 1)), F.lit(2**FINEST - 1)).cast("int").alias(axis)
              for axis, x in zip("xyz", _axes(F.col("lat"), F.col("lon")))]
    # of candidates in one place only the first few keys can be among the nearest
    here = F.row_number().over(Window.partitionBy(*by, "lat", "lon").orderBy(ckey))
    placed = snapshot(candidates.withColumn("_here", here).where(F.col("_here") <= k + 1).select(ckey, *by, *extra, "lat", "lon", *finest))
    cubes = placed.groupBy(*by, *"xyz").agg(F.count(F.lit(1)).alias("n"))
    levels = range(STEP, FINEST + 1, STEP)
    fullest = {
        row["level"]: row["n"]
        for row in reduce(DataFrame.unionByName, [
            cubes.groupBy(*by, _cube(level)).agg(F.sum("n").alias("n")).agg(F.lit(level).alias("level"), F.max("n").alias("n")) for level in levels
        ]).collect()
    }
    depth = next((level for level in levels if (fullest[level] or 0) <= crowd), FINEST)

    query = [qkey, *by]
    at = [x.alias(f"_q{axis}") for axis, x in zip("xyz", _axes(F.col("lat"), F.col("lon")))]
    open_cubes = queries.select(*query, F.col("lat").alias("_qlat"), F.col("lon").alias("_qlon"), *at, F.lit(0).cast("long").alias("_in"))
    for level in range(STEP, depth + 1, STEP):
        parts = cubes.groupBy(*by, _cube(level - STEP).alias("_in"), _cube(level).alias("_cube")).agg(
            F.sum("n").alias("n"), *[F.min(axis).alias(axis) for axis in "xyz"]
        )
        near, far = _reach(level)
        met = open_cubes.join(parts, [*by, "_in"]).withColumn("_near", near).withColumn("_far", far)
        # so many candidates lie no farther than this; one may be the query itself
        upto = F.sum("n").over(Window.partitionBy(*query).orderBy("_far"))
        enough = F.min(F.when(F.col("_upto") > k, F.col("_far"))).over(Window.partitionBy(*query))
        met = met.withColumn("_upto", upto).withColumn("_enough", enough)
        kept = met.where(F.col("_enough").isNull() | (F.col("_near") <= F.col("_enough") + 1e-9))
        open_cubes = kept.select(*[c for c in open_cubes.columns if c != "_in"], F.col("_cube").alias("_in"))
    pairs = open_cubes.join(placed.withColumn("_in", _cube(depth)), [*by, "_in"]).where(F.col(qkey) != F.col(ckey))
    km = haversine_km(F.col("_qlat"), F.col("_qlon"), F.col("lat"), F.col("lon"))
    rank = F.row_number().over(Window.partitionBy(*query).orderBy("km", ckey))
    return pairs.withColumn("km", km).withColumn("rank", rank).where(F.col("rank") <= k).select(*query, "rank", ckey, "km", *extra)


def present_counties(market: DataFrame) -> DataFrame:
    """Counties with at least one white-maize market row on a valid date."""
    from cropcast.operators.feeds import by_raw_texts, commodity_filter

    pairs = by_raw_texts(commodity_filter(market), [], [F.count(F.lit(1)).alias("_rows")])
    return pairs.select(KEY).distinct()


def present_centroids(centroids: DataFrame, market: DataFrame) -> DataFrame:
    """Centroid rows of counties present in the white-maize market data."""
    return centroids.join(present_counties(market), KEY, "left_semi")


def nearest_counties(points: DataFrame, k: int = 3) -> DataFrame:
    """Each county's ``k`` nearest other counties as ``nearest_1..k`` (null when too few)."""
    # One point per county: small, and read by every widening round.
    pts = snapshot(
        points.select(F.col(KEY).alias("qkey"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    )
    cands = pts.withColumnRenamed("qkey", "ckey")
    nn = nearest_neighbours(pts, cands, k)
    wide = nn.groupBy("qkey").agg(
        *[F.max(F.when(F.col("rank") == i, F.col("ckey"))).alias(f"nearest_{i}") for i in range(1, k + 1)]
    )
    return pts.select("qkey").join(wide, "qkey", "left").select(
        F.col("qkey").alias("county"), *[f"nearest_{i}" for i in range(1, k + 1)]
    )


def pairs_within(points: DataFrame, km: float) -> DataFrame:
    """Ordered pairs of counties at most ``km`` apart, each with itself included: ``src``, ``dst``, ``km``.

    Points lie in cubes as wide as the straight line between two points that
    far apart, so a point meets only its own cube and those around it, also
    across the poles and the antimeridian.
    """
    side = max(1.0, 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(axis * EARTH_RADIUS_KM / side).cast("int") for axis in axes]
    placed = points.select(KEY, "latitude", "longitude", *[c.alias(name) for c, name in zip(cube, "xyz")])
    around = placed.select(F.col(KEY).alias("src"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *"xyz")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    distance = haversine_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    half = (
        around.join(placed.withColumnRenamed(KEY, "dst"), list("xyz"))
        .where(F.col("src") <= F.col("dst"))
        .select("src", "dst", F.when(F.col("src") == F.col("dst"), 0.0).otherwise(distance).alias("km"))
        .where(F.col("km") <= km)
    )
    return half.unionByName(half.where("src < dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"), "km"))


def borrow_nearest(
    grid: DataFrame, weekly_all: DataFrame, centroids: DataFrame, value: str = "kamis_price"
) -> DataFrame:
    """Fill each grid (county, week) lacking its own value from the nearest county with one.

    ``grid``: (county_norm, week_start); ``weekly_all``: (county_norm,
    week_start, value) over all counties. Own values keep distance 0; a
    county without a centroid or with nobody to borrow from gets nulls.
    """
    WEEK = "week_start"
    have = weekly_all.where(F.col(value).isNotNull()).select(KEY, WEEK, value)
    own = grid.join(have, [KEY, WEEK], "left")
    missing = own.where(F.col(value).isNull()).select(KEY, WEEK)
    cen = snapshot(centroids.select(KEY, F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    queries = missing.join(cen, KEY).select(F.col(KEY).alias("qkey"), WEEK, "lat", "lon")
    cands = have.join(cen, KEY).select(F.col(KEY).alias("ckey"), WEEK, "lat", "lon", F.col(value).alias("_v"))
    nn = nearest_neighbours(queries, cands, 1, by=(WEEK,)).select(
        F.col("qkey").alias(KEY), WEEK, F.col("ckey").alias("_src"), F.col("km").alias("_km"), "_v"
    )
    j = own.join(nn, [KEY, WEEK], "left")
    has_own = F.col(value).isNotNull()
    return j.select(
        KEY,
        WEEK,
        F.when(has_own, F.col(value)).otherwise(F.col("_v")).alias(value),
        F.when(has_own, F.col(KEY)).otherwise(F.col("_src")).alias("source_county"),
        F.when(has_own, F.lit(0.0)).otherwise(F.col("_km")).alias("distance_km"),
    )
