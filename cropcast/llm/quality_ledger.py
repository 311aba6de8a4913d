"""Quality rules as a ledger: measure once, judge by versioned policies later.

``rule_ledger`` evaluates every rule on every document once and stores the
measurements and one failure bit per rule. A policy is only a mask of the
rules that count, so a new policy, or the question what a rule costs, is a
bitwise pass over the small ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cropcast.llm.shared import read_input, split_words, window_hashes, word_hashes

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``failed``, a SQL condition on the measurements, is true."""

    name: str
    failed: str


#: Bit k of ``failures`` belongs to rule k. Append new rules; never reorder, or old ledgers change their meaning.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("shouting", "100 * n_capitals > 70 * word_chars"),
)

#: The rules that count, by policy version.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "web-1": tuple(rule.name for rule in RULES),
}

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def measurements(text: str | None) -> tuple[int, ...]:
    """The values of ``_MEASURES`` for one text; all 0 for null."""
    text = text or ""
    data = text.encode()
    words = split_words(data)
    lines = [line for line in text.split("\n") if split_words(line.encode())]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, _WHITE))),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(data) - len(data.translate(None, _CAPITALS)),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    _, which, counts = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the measurements and ``failures``, whose bit k is set
    where rule k of ``RULES`` fails. A null text measures 0 everywhere and so
    has too few words. Repeated rows and null ids are measured like others.
    """
    return _measured(docs.select(F.col("doc_id").cast("long").alias("row"), "text")).withColumnRenamed("row", "doc_id")


def good_documents(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` in which no rule of ``policy`` fails, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return apply_policy(_measured(rows), policy).filter("kept").select("row.*")


def _measured(rows: DataFrame) -> DataFrame:
    """``row`` with the measurements and failure bits of the ``text`` beside it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measurements(text.as_py()) for text in batch["text"]]
            columns = [pa.array(column, pa.int64()) for column in zip(*values)] or [pa.array([], pa.int64())] * len(_MEASURES)
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", *_MEASURES])

    # a schema rather than its text, in which odd column names would need quotes
    schema = StructType([StructField("row", rows.schema["row"].dataType), *[StructField(name, LongType()) for name in _MEASURES]])
    measured = rows.withColumn("text", F.col("text").cast("string")).mapInArrow(measure, schema)
    failures = F.lit(0).cast("long")
    for k, rule in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(rule.failed), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` counts."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: true where no rule of ``policy`` fails."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: ``failed`` documents, and those ``rescued`` if the rule were dropped.

    Documents are first counted by their failure bits, of which there are few
    combinations, so the report reads the ledger once however many rules there are.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    named = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if mask >> k & 1])
    return (
        combinations.select("bits", "n", F.inline(named))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rescued"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements of every document, whether the basic rules fail it, and the verdict of the web policy."""
    ledger = apply_policy(rule_ledger(read_input(spark, data_dir, "documents")), "web-1")
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failures").bitwiseAND(F.lit(policy_mask("basic"))) != 0).alias("base_failed"),
        "kept",
        "failures",
    )
