"""Results follow the files, and odd values give nulls."""

import math
import random

from pyspark.sql import functions as F

from cropcast.functions.geo import EARTH_RADIUS_KM
from cropcast.functions.text import parse_day, parse_price
from cropcast.operators import geo
from cropcast.operators.profile import agreement
from cropcast.plans import forecasting


def test_a_new_feed_file_shows_in_the_next_result(spark, data_root, tmp_path):
    for name in ("market_prices", "trader_prices", "forecast_template"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")

    def total() -> float:
        return forecasting.build_price_panel(spark, str(tmp_path)).agg(F.sum("kamis_price")).first()[0]

    before = total()
    more = spark.read.parquet(f"{data_root}/odd/market_prices.parquet").withColumn("wholesale", F.lit("1000"))
    more.write.mode("append").parquet(f"{tmp_path}/market_prices.parquet")
    assert total() > 2 * before


def test_line_ends_and_overlong_numbers_are_junk(spark):
    row = spark.range(1).select(
        parse_price(F.lit("45\n")), parse_price(F.lit("9" * 320)), parse_day(F.lit("2025-01-06\n")), parse_price(F.lit("45"))
    )
    assert tuple(row.first()) == (None, None, None, 45.0)


def test_a_constant_price_has_no_correlation(spark):
    rows = [("A", 41.3 + (k % 2) * 1e-14, float(k)) for k in range(9)]
    overlap = spark.createDataFrame(rows, "county_norm string, agri_price double, kamis_price double")
    diff = F.col("agri_price") - F.col("kamis_price")
    found = agreement(overlap.withColumn("diff", diff).withColumn("abs_diff", F.abs(diff))).first()
    assert found["n"] == 9 and found["corr"] is None


def _km(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _globe(spark):
    rng = random.Random(5)
    spots = {f"c{k}": (rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(120)}
    spots |= {"east": (0.0, 179.5), "west": (0.0, -179.5), "pole": (90.0, 0.0), "near_pole": (89.5, 180.0), "twin": (0.0, 179.5)}
    rows = [(name, *spot) for name, spot in spots.items()]
    return spots, spark.createDataFrame(rows, "county_norm string, latitude double, longitude double")


def test_pairs_within_equal_brute_force(spark):
    spots, points = _globe(spark)
    for km in (0.0, 150.0, 2500.0, 30000.0):
        found = {(r.src, r.dst): r.km for r in geo.pairs_within(points, km).collect()}
        near = {(a, b) for a in spots for b in spots if _km(spots[a], spots[b]) <= km}
        assert set(found) == near
        assert all(math.isclose(found[a, b], _km(spots[a], spots[b]), abs_tol=1e-6) for a, b in near)


def test_nearest_across_the_antimeridian_at_any_depth(spark):
    spots, points = _globe(spark)
    queries = points.select(F.col("county_norm").alias("qkey"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    for crowd in (1, 40, 1000):
        near = geo.nearest_neighbours(queries, queries.withColumnRenamed("qkey", "ckey"), 1, crowd=crowd)
        for row in near.collect():
            least = min(_km(spots[row.qkey], spot) for name, spot in spots.items() if name != row.qkey)
            assert math.isclose(row.km, least, abs_tol=1e-6)


def test_distant_queries_find_the_nearest_of_a_crowd(spark):
    rng = random.Random(6)
    crowd = [(f"c{k}", rng.uniform(-1, 1), rng.uniform(36, 38)) for k in range(3000)] + [(f"t{k}", 0.5, 37.0) for k in range(500)]
    cands = spark.createDataFrame(crowd, "ckey string, lat double, lon double")
    queries = spark.createDataFrame([("north", 89.0, 0.0), ("island", -40.0, -170.0), ("c7", *crowd[7][1:])], "qkey string, lat double, lon double")
    near = geo.nearest_neighbours(queries, cands, 3)
    found = {(row.qkey, row["rank"]): (row.ckey, row.km) for row in near.collect()}
    for name, *spot in map(tuple, queries.collect()):
        best = sorted((_km(spot, (lat, lon)), key) for key, lat, lon in crowd if key != name)[:3]
        assert [found[name, k + 1][0] for k in range(3)] == [key for _, key in best]
