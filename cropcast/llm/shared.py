"""Helpers shared by the training-data operators: stored tables, words, sized broadcasts."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.sources.storage import shared_dir

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Rows of two or three numbers that a broadcast may hold, about 32 MB in each executor.
BROADCAST_ROWS = 1_000_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    The written table cuts the lineage: a lost executor costs one task of the
    next step, and no later step computes the table anew.
    """
    path = shared_dir(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast when it has at most ``max_rows`` rows; beyond that Spark shuffles both sides.

    ``df`` should be a stored table of a few numbers a row: it is counted here.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space (space and 0x09-0x0D), as ``bytes.split`` has them."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` words; of all words if there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _MULTIPLIER + hashes[k : k + n]
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))
