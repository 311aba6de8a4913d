"""Packing of tokenised documents into training sequences, best fit with bounded space.

Every task packs the documents it reads as they come, so no token is shuffled.
It keeps a fixed number of open sequences in a bitset keyed by free space: the
tightest one that still fits is a shift and a lowest set bit away. When a new
sequence is needed and all are open, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import read_input
from cropcast.llm.token_ids import TextEncoder, default_vocabulary


#: Documents that are tokenised, sorted and written together.
SLICE = 1000


class OpenSequences:
    """Open sequences of ``capacity`` tokens, at most ``most`` of them, numbered from ``first``."""

    def __init__(self, capacity: int, most: int, first: int = 0) -> None:
        self.capacity, self.most, self.next = capacity, most, first
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._bits, self._open = 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes ``length`` tokens, and their offset in it."""
        fitting = self._bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self._open == self.most:
                self._take((self._bits & -self._bits).bit_length() - 1)
            space, number = self.capacity, self.next
            self.next += 1
        if left := space - length:
            self._by_space[left].append(number)
            self._bits |= 1 << left
            self._open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        numbers = self._by_space[space]
        number = numbers.pop()
        if not numbers:
            self._bits ^= 1 << space
        self._open -= 1
        return number


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: full ones, after what is left over."""
    return [n % capacity] * bool(n % capacity) + [capacity] * (n // capacity)


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_tokens: int = 1024,
    end_id: int = 2,
    open_sequences: int = 4096,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``sequence_tokens``.

    Each text is followed by ``end_id``; only longer documents are cut.
    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and, with
    ``keep_ids``, ``ids``. Sequences have no gaps; ``sequence_id`` is unique
    but not dense. A null or empty text is its end alone. Repeated rows and
    null ids are packed like others.

    Among ``SLICE`` documents the longest pieces are placed first.
    ``vocabulary`` is a rank file that every executor can read; without it,
    each takes its own from ``TOKENIZER_DIR``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary or default_vocabulary())
        space = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 36)
        for batch in (batch.slice(k, SLICE) for batch in batches for k in range(0, batch.num_rows, SLICE)):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids, start = np.append(ids, np.uint32(end_id)).astype("<u4"), 0
                for k, length in enumerate(piece_lengths(len(ids), sequence_tokens)):
                    piece = ids[start : start + length]
                    pieces.append((doc_id, k, start, length, zlib.crc32(piece), piece.view("<i4") if keep_ids else None))
                    start += length
            pieces.sort(key=lambda piece: -piece[3])
            placed = [(*piece[:5], *space.place(piece[3]), piece[5]) for piece in pieces]
            arrays = [pa.array(x, kind) for x, kind in zip(zip(*placed), kinds)]
            yield pa.RecordBatch.from_arrays(arrays[: len(names)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * keep_ids
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, schema + ", ids array<int>" * keep_ids
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_input(spark, data_dir, "documents"))
