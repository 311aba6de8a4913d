"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles gives two signature values, its
minimum and its maximum, so a signature costs half the hash evaluations of
plain minwise hashing (Ji et al., 2013). Bands of the signature only propose
documents; every link is confirmed on the full shingle sets.

Work never grows with the square of a group of copies:

* documents with equal shingle sets form one class before anything is paired;
* a band value links its members to the smallest of them, not to each other,
  and the parts of that graph are the groups in which links can exist;
* in a group every member meets the group's smallest document. Only those it
  does not resemble are compared with the whole group, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.components import connected_components
from cropcast.llm.shared import mixed, read_input, sized_broadcast, split_words, stored, window_hashes, word_hashes

#: Members of a group that one task compares with the documents unlike its smallest one.
BLOCK = 256


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    bands: int = 64,
    rows: int = 8,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity_percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is its own).

    Words are runs of anything but ASCII white space, with A-Z lowered; a text
    of fewer words than a shingle is one shingle. At the limit a pair is
    proposed with a probability of ``1 - (1 - 0.8 ** rows) ** bands``, over
    0.99999 by default. A null, empty or blank text links with nothing. Rows
    with the same ``doc_id`` share its component. A null ``doc_id`` links with
    nothing, has a null component and is kept.
    """
    signed = stored(_signatures(docs.select("doc_id", "text"), shingle_words, bands, rows))
    classes = stored(
        signed.filter("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    groups = _groups(signed, classes)
    sets = stored(_shingle_sets(docs, groups, shingle_words))
    components = stored(connected_components(_links(sets, similarity_percent)))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(sized_broadcast(components), "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document the set's size and digest, and a key for each band; nulls without words."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**32, bands * rows // 2, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    band_seeds = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def keys(shingles: np.ndarray) -> np.ndarray:
        x = mixed(shingles).astype(np.uint32)
        low, high = np.full(len(factors), 2**32 - 1, np.uint32), np.zeros(len(factors), np.uint32)
        for k in range(0, len(x), 4096):
            permuted = x[None, k : k + 4096] * factors[:, None]
            np.minimum(low, permuted.min(axis=1), out=low)
            np.maximum(high, permuted.max(axis=1), out=high)
        signature = np.stack([low, high], axis=1).reshape(bands, rows).astype(np.uint64)
        out = band_seeds
        for k in range(rows):
            out = mixed(out ^ signature[:, k])
        return out.view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, signed = batch["doc_id"].to_pylist(), [], [], []
            for text in batch["text"].cast(pa.binary()):
                shingles = shingle_set(text.as_py(), size)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signed.append(keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words."""
    return np.unique(window_hashes(word_hashes(split_words(text and text.lower())), size))


def _groups(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes that share a band value, directly or through others: ``node`` and its ``component``."""
    keys = (
        signed.join(classes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
        .select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    )
    hubs = keys.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    edges = keys.join(hubs.select("band", "hub"), "band").filter("node <> hub")
    return stored(connected_components(edges.select(F.col("node").alias("a"), F.col("hub").alias("b"))))


def _shingle_sets(docs: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents in ``groups``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                sets = [shingle_set(text.as_py(), size).view(np.int64) for text in part["text"].cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part["component"], part["node"], pa.array([len(x) for x in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    ["component", "node", "n", "shingles"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(sized_broadcast(groups), "node")
    return texts.select("component", "node", "text").mapInArrow(
        shingle, "component long, node long, n long, shingles array<long>"
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join every linked pair of a group, as columns ``a`` and ``b``."""

    def alike(n: Column, shingles: Column, n_other: Column, others: Column) -> Column:
        # equal to intersection / union >= percent / 100; sizes alone rule most pairs out
        shared = F.size(F.array_intersect(shingles, others))
        return (
            (F.least(n, n_other) * 100 >= F.greatest(n, n_other) * percent)
            & (shared * (100 + percent) >= (n + n_other) * percent)
        )

    hubs = sets.filter("node = component").select(
        "component", F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles")
    )
    members = sets.filter("node <> component").join(hubs, "component")
    near = stored(
        members.select(
            "component", "node", alike(F.col("n"), F.col("shingles"), F.col("hub_n"), F.col("hub_shingles")).alias("near")
        )
    )
    blocks = near.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count_if(~F.col("near")).alias("far")
    )
    rest = sets.join(near, ["component", "node"]).join(blocks.filter("far > 0").drop("far"), "component")
    far = rest.filter("not near").select(
        "component",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("node").alias("a"),
        F.col("n").alias("a_n"),
        F.col("shingles").alias("a_shingles"),
    )
    others = rest.withColumn("block", F.expr("pmod(hash(node), blocks)").cast("int"))
    further = far.join(others, ["component", "block"]).filter(
        (F.col("near") | (F.col("node") < F.col("a")))
        & (F.col("node") != F.col("a"))
        & alike(F.col("a_n"), F.col("a_shingles"), F.col("n"), F.col("shingles"))
    )
    return (
        near.filter("near")
        .select(F.col("node").alias("a"), F.col("component").alias("b"))
        .union(further.select("a", F.col("node").alias("b")))
    )


def one_of_each_group(docs: DataFrame, **parameters: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest ``doc_id`` stays.

    Takes the parameters of ``near_duplicates``. Of rows with the same ``doc_id`` one stays.
    """
    found = near_duplicates(docs, **parameters).filter("doc_id is not null").groupBy("doc_id")
    counted = stored(found.agg(F.first("kept").alias("kept"), F.count("*").alias("rows")).filter("not kept or rows > 1"))
    gone, repeated = counted.filter("not kept").select("doc_id"), counted.filter("kept").select("doc_id")
    rest = docs.join(sized_broadcast(gone), "doc_id", "left_anti")
    if repeated.isEmpty():
        return rest.select(*docs.columns)
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over two-word shingles."""
    return near_duplicates(read_input(spark, data_dir, "documents"), shingle_words=2)
