"""Training sequences in a keyed random order, as shards that are read by offset.

A Feistel network over the sequences' numbers is a permutation that needs no
memory: with the key, the place of any sequence can be computed anywhere. Its
domain is a power of four; a number that lands beyond the last sequence walks
on along its cycle until it lands within. Sequences are dealt to tasks by range of
places, and each task writes its shards, files of records of one length. A reader
that stopped at a place opens the shard that holds it and goes on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import mixed, read_input, stored
from cropcast.llm.token_ids import TextEncoder, default_vocabulary
from cropcast.sources.storage import path_exists, shared_dir

ROUNDS = 6
#: Shards that one task writes, and the most tasks; with more shards each task writes more.
TASK_SHARDS, MOST_TASKS = 8, 20_000
SHARD = "shard long, first_place long, sequences long, records binary"


def places(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each of ``numbers`` (below ``n``) in the order that ``key`` gives to 0 .. n - 1."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mixed(np.array([key], np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for round_key in keys:
            left, right = right, left ^ (mixed(right + round_key) >> np.uint64(20) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def _as_16_bits(ids: np.ndarray) -> np.ndarray:
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError("the vocabulary has ids beyond 65535, which records of 16-bit ids can't hold")
    return ids.astype("<u2")


def training_shards(
    docs: DataFrame,
    path: str | None = None,
    vocabulary: str | None = None,
    sequence_tokens: int = 1024,
    end_id: int = 50256,
    shard_sequences: int = 2048,
    key: int = 1,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), cut them into sequences and write these in training order.

    The shards go to ``path``, a folder that doesn't exist yet, by default a new
    one in the shared folder; ``read_from`` reads sequences there.

    Each task joins its texts, with ``end_id`` after each, and cuts them every
    ``sequence_tokens`` ids; its last sequence is filled up with ``end_id``.
    Returns the written shards, a row each: ``shard``, ``first_place``, ``sequences`` and
    ``records``, little-endian 16-bit ids with a stride of ``2 * sequence_tokens``
    bytes. Place p lies in shard ``p // shard_sequences``. Null and empty texts
    are an end alone; repeated rows repeat. An empty table has no shards. A
    vocabulary with ids beyond 65535 raises an error.
    """
    end = _as_16_bits(np.array([end_id]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(vocabulary or default_vocabulary()), TaskContext.get().partitionId()
        rest, number = np.empty(0, "<u2"), 0

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            records = [x.tobytes() for x in ids.reshape(-1, sequence_tokens)]
            number += len(records)
            numbers = np.arange(number - len(records), number)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(records), part, np.int32)), pa.array(numbers), pa.array(records, pa.binary())],
                ["part", "number", "record"],
            )

        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                texts = encoder.encode(batch["text"].slice(k, 1024).to_pylist())
                ids = np.concatenate([rest, *[x for ids in texts for x in (_as_16_bits(ids), end)]])
                full = len(ids) // sequence_tokens * sequence_tokens
                rest = ids[full:]
                yield rows(ids[:full])
        if len(rest):
            yield rows(np.pad(rest, (0, sequence_tokens - len(rest)), constant_values=end_id))

    sequences = stored(docs.select(F.col("text").cast("string").alias("text")).mapInArrow(cut, "part int, number long, record binary"))
    sizes = dict(sequences.groupBy("part").count().collect())  # one number for each task of the first step
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([before[part] for part in batch["part"].to_pylist()], np.int64)
            place = places(first + batch["number"].to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place // shard_sequences), pa.array(place), batch["record"]], ["shard", "place", "record"]
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, records = None, 0, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"shard": [shard], "first_place": [first], "sequences": [len(records)], "records": pa.array([b"".join(records)], pa.binary())}
            )

        for batch in batches:
            for own, place, record in zip(*[column.to_pylist() for column in batch.columns]):
                if own != shard:
                    if records:
                        yield row()
                    shard, first, records = own, place, []
                records.append(record)
        if records:
            yield row()

    shards = -(-total // shard_sequences)
    each = max(TASK_SHARDS, -(-shards // MOST_TASKS))
    placed = sequences.mapInArrow(place, "shard long, place long, record binary")
    ranges = placed.repartitionById(max(1, -(-shards // each)), (F.col("shard") / each).cast("int")).sortWithinPartitions("place")
    path = path or shared_dir(docs.sparkSession, "llm", uuid.uuid4().hex)
    ranges.mapInArrow(join, SHARD).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(SHARD).parquet(path).select("shard", "first_place", "sequences", "records")


def read_from(spark: SparkSession, path: str, place: int, sequence_tokens: int = 1024, shard_sequences: int = 2048) -> Iterator[np.ndarray]:
    """The sequences written to ``path`` from ``place`` on; opens one shard after another and shuffles nothing."""
    shard = place // shard_sequences
    while path_exists(spark, f"{path}/shard={shard}"):
        row = spark.read.schema("first_place long, records binary").parquet(f"{path}/shard={shard}").first()
        sequences = np.frombuffer(row["records"], "<u2").reshape(-1, sequence_tokens)
        yield from sequences[max(0, place - row["first_place"]) :]
        shard += 1


def ordered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as written shards of 2048 sequences in training order."""
    return training_shards(read_input(spark, data_dir, "documents"))
