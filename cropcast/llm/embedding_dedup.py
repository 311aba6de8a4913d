"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learnt on a sample (Gong & Lazebnik, 2011) turns each vector into a
binary code whose bits are balanced and close to the vector's directions. The
code is cut into parts of 16 bits, one table each (Norouzi et al., 2012). Two
vectors meet in a table where their parts differ in one bit at most, which
needs no probing: each part is filed 16 times, with one bit masked each time.
Vectors that meet a close code there are compared by their exact cosine.

No pair leaves a task. Equal vectors form one class with a weight. A crowded
cell is cut into blocks, and each pair of blocks is compared by itself; only
counts of links and the smallest vector in reach leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.components import connected_components
from cropcast.llm.shared import read_input, stored

BITS, PART = 64, 16
#: Vectors of a cell in one block, and about how many rows one task compares at once.
BLOCK, SHARD = 512, 20_000


def learn_rotation(sample: np.ndarray, iterations: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``sample`` (unit vectors as rows) and a projection to at most 64 balanced bits."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :BITS]
    projected = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(10).standard_normal((axes.shape[1],) * 2))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ vt).T
    return mean, axes @ rotation


def encode(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Codes of unit vectors as 64-bit integers; bits beyond the projection's are 0."""
    bits = np.zeros((len(unit), BITS), np.uint8)
    bits[:, : projection.shape[1]] = (unit - mean) @ projection >= 0
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64).ravel()


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, max_distance: int = 16, sample_rows: int = 20_000
) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``) with a cosine of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that
    is its own), one row per input row. Cosines are taken in double precision.
    Null or zero vectors, and those with null or non-finite components, link
    with nothing, and so do vectors of another length than the most common one.
    A repeated row counts as one more vector.

    The rotation is learnt on the ``sample_rows`` rows with the smallest id
    hashes; every row is indexed. A pair is missed if its codes differ in more
    than ``max_distance`` bits, or in two bits or more in every table: about
    one pair in 15 at a cosine of 0.95, one in 200 at 0.98.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    unusable = F.exists("v", lambda x: x.isNull() | F.isnan(x)) | ~length.between(1e-150, 1e150)
    rows = rows.withColumn("v", F.when(~unusable & F.col("vec_id").isNotNull(), F.transform("v", lambda x: x / length)))
    common = rows.filter("v is not null").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common:
        rows = rows.withColumn("v", F.when(F.size("v") == common["size"], F.col("v")))
    classes = stored(
        rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    )
    sample = classes.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    if sample.empty:
        linked = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    else:
        coded = stored(_coded(classes, *learn_rotation(np.stack(sample["v"]))))
        met = stored(_meetings(coded, classes, min_cosine, max_distance))
        components = connected_components(met.select(F.col("id").alias("a"), F.col("other").alias("b")))
        links = met.groupBy("id").agg(F.sum("links").alias("links"))
        linked = links.join(components.withColumnRenamed("node", "id"), "id")
    members = classes.join(linked, "id", "left").select(
        "v", "id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    return rows.join(members, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _coded(classes: DataFrame, mean: np.ndarray, projection: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = encode(np.stack(batch["v"].to_numpy(zero_copy_only=False)), mean, projection)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes)], ["id", "code"])

    return classes.select("id", "v").mapInArrow(code, "id long, code long")


def _meetings(coded: DataFrame, classes: DataFrame, min_cosine: float, max_distance: int) -> DataFrame:
    """Per class and pair of blocks: the weight of its links (``links``) and the smallest class in reach (``other``)."""
    cells = F.array(
        *[
            F.struct(
                F.lit(table).alias("table"),
                F.lit(masked).alias("masked"),
                F.shiftrightunsigned("code", table * PART).bitwiseAND(F.lit(0xFFFF & ~(1 << masked))).alias("part"),
            )
            for table in range(BITS // PART)
            for masked in range(PART)
        ]
    )
    filed = coded.select("id", "code", F.inline(cells))
    others = filed.select("table", "masked", "part", F.col("id").alias("other"), F.col("code").alias("other_code"))
    close = F.bit_count(F.col("code").bitwiseXOR(F.col("other_code"))) <= max_distance
    cell = ["table", "masked", "part"]
    # a semi-join ends at the first close code, so a crowded cell costs no more than its rows; Spark would
    # judge a broadcast by the codes' size, but each is filed 64 times
    busy = stored(
        filed.join(others.hint("merge"), [filed[c] == others[c] for c in cell] + [close, F.col("id") != F.col("other")], "left_semi")
    )

    def compare(rows: pa.Table) -> pa.Table:
        columns = {name: rows[name].to_numpy() for name in rows.column_names if name != "v"}
        order = np.argsort(columns["pair"], kind="stable")
        columns = {name: column[order] for name, column in columns.items()}
        unit = rows["v"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
        a, b = _linked_pairs(columns, unit, min_cosine, max_distance)
        ids, weight = columns["id"], columns["weight"]
        links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": _reach(ids, a, b)[some]})

    return _dealt(busy).join(classes, "id").groupBy("shard").applyInArrow(compare, "id long, links long, other long")


def _dealt(busy: DataFrame) -> DataFrame:
    """The rows of each cell, once for each block that theirs is compared with, in shards of about ``SHARD`` rows."""
    cell = ["table", "masked", "part"]
    blocks = stored(busy.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")))
    shards = (blocks.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // SHARD + 1
    return (
        busy.join(blocks, cell)
        .withColumn("own", F.expr("pmod(hash(id), blocks)"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.xxhash64(*cell, F.least("own", "with"), F.greatest("own", "with")))
        .withColumn("within", F.col("own") == F.col("with"))
        .select("pair", "table", "masked", "own", "within", "id", "code", F.pmod("pair", F.lit(shards)).alias("shard"))
    )


def _linked_pairs(
    rows: dict[str, np.ndarray], unit: np.ndarray, min_cosine: float, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs in rows sorted by ``pair``, each in the first cell where its vectors meet."""
    code, found, apart = rows["code"].view(np.uint64), [], 0
    a = np.arange(len(code))
    while True:
        apart += 1
        a = a[a + apart < len(code)]
        a = a[rows["pair"][a] == rows["pair"][a + apart]]
        if not len(a):
            return tuple(np.concatenate([x[k] for x in found]) if found else a for k in (0, 1))
        b = a + apart
        differ = code[a] ^ code[b]
        parts = [np.bitwise_count(differ >> np.uint64(table * PART) & np.uint64(0xFFFF)) for table in range(BITS // PART)]
        table, masked = rows["table"][a], rows["masked"][a]
        # equal parts meet under every mask, and count under the first
        bit = np.uint64(1) << (table * PART + masked).astype(np.uint64)
        first = np.where(np.choose(table, parts) == 0, masked == 0, differ & bit != 0)
        for earlier in range(len(parts) - 1):
            first &= (table <= earlier) | (parts[earlier] > 1)
        first &= (sum(parts) <= max_distance) & (rows["within"][a] | (rows["own"][a] != rows["own"][b]))
        x, y = a[first], b[first]
        near = np.einsum("ij,ij->i", unit[x], unit[y]) >= min_cosine
        found.append((x[near], y[near]))


def _reach(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the pairs ``a``, ``b``."""
    reach = ids.copy()
    while True:
        least = np.minimum(reach[a], reach[b])
        if (least == reach[a]).all() and (least == reach[b]).all():
            return reach
        np.minimum.at(reach, a, least)
        np.minimum.at(reach, b, least)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of ``embeddings`` with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_input(spark, data_dir, "embeddings"))
