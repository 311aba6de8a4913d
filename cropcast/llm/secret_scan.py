"""Secrets in texts, found through an inverted index of trigrams.

From each rule's regular expression follows a Boolean query over trigrams that
every match must contain (Cox, 2012). A batch of documents is indexed by the
trigrams that some rule asks for, postings are intersected and united as the
queries say, and only the documents left are searched with the expression.
A rule from which no trigram follows searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import read_input


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret of ``kind``; of group ``group``, at least ``least`` characters are asked for."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans with the same start are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    # starting only where a token can't have begun before keeps the search from trying every part of a long one
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

#: A trigram query: ("all" | "any", parts), whose parts are trigrams or queries. None: no trigram follows.
Query = tuple[str, tuple]


def trigram_query(pattern: str) -> Query | None:
    """The trigrams, in lower case, that any match of ``pattern`` must contain."""
    return _joined("all", _required(_parser.parse(pattern)))


def _joined(kind: str, parts: Sequence) -> Query | None:
    parts = tuple(dict.fromkeys(parts))
    return (kind, parts) if parts else None


def _required(items: Sequence) -> list:
    """What a sequence of parsed items needs: trigrams of its literal runs, and its parts' own queries."""
    needed: list = []
    runs = [""]  # every text that the literals since the last gap can spell

    def close() -> None:
        nonlocal runs
        options = [_joined("all", [run[k : k + 3] for k in range(len(run) - 2)]) for run in runs]
        if all(options):
            needed.append(options[0] if len(options) == 1 else _joined("any", options))
        runs = [""]

    for item in items:
        spelled = _spelled(item)
        if spelled and len(runs) * len(spelled) <= 64:
            runs = [run + text for run in runs for text in spelled]
            continue
        close()
        op, value = item
        if op is ops.SUBPATTERN:
            needed += _required(value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
            needed += _required(value[2])
        elif op is ops.BRANCH:
            options = [_joined("all", _required(branch)) for branch in value[1]]
            if all(options):
                needed.append(_joined("any", options))
    close()
    return needed


def _spelled(item: tuple) -> list[str] | None:
    """The few texts that an item can match, in lower case; None if they are many."""
    op, value = item
    if op is ops.LITERAL:
        return [chr(value).lower()]
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value) and len(value) <= 8:
        return list(dict.fromkeys(chr(x).lower() for _, x in value))
    if op is ops.BRANCH:
        return _united([_all_spelled(branch) for branch in value[1]])
    if op is ops.SUBPATTERN:
        return _all_spelled(value[3])
    if op is ops.MAX_REPEAT and tuple(value[:2]) == (0, 1):
        return _united([[""], _all_spelled(value[2])])
    return None


def _united(options: list) -> list[str] | None:
    return None if None in options else list(dict.fromkeys(text for option in options for text in option))


def _all_spelled(items: Sequence) -> list[str] | None:
    texts = [""]
    for item in items:
        spelled = _spelled(item)
        if spelled is None or len(texts) * len(spelled) > 64:
            return None
        texts = [a + b for a in texts for b in spelled]
    return texts


def _trigrams(query: Query | None) -> set[str]:
    return set().union(*({x} if isinstance(x, str) else _trigrams(x) for x in query[1])) if query else set()


def index_postings(texts: Sequence[str], trigrams: set[str]) -> dict[str, set[int]]:
    """For each trigram the positions of the texts that contain it in either case."""
    postings: dict[str, set[int]] = {trigram: set() for trigram in trigrams}
    for position, text in enumerate(texts):
        lowered = text.lower()
        for trigram, found in postings.items():
            if trigram in lowered:
                found.add(position)
    return postings


def candidates(query: Query | None, postings: dict[str, set[int]], n: int) -> set[int]:
    """Positions of the texts that satisfy ``query``; all ``n`` without one."""
    if query is None:
        return set(range(n))
    parts = [postings[x] if isinstance(x, str) else candidates(x, postings, n) for x in query[1]]
    return set.intersection(*parts) if query[0] == "all" else set.union(*parts)


def _finder(rule: SecretRule) -> Callable[[str], list[tuple[int, int]]]:
    search = re.compile(rule.pattern, re.ASCII).finditer
    return lambda text: [m.span() for m in search(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Every secret in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) ordered by start, then by the order
    of ``rules``. Matches of a rule don't overlap; those of two rules can. A
    null or empty text has an empty array. Repeated rows and null ids are
    searched like others.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*map(_trigrams, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [_finder(rule) for rule in rules]
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            postings = index_postings(texts, trigrams)
            found: list[list] = [[] for _ in texts]
            for k, rule in enumerate(rules):
                for position in candidates(queries[k], postings, len(texts)):
                    found[position] += [(start, k, end) for start, end in finders[k](texts[position])]
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of the secrets in every document."""
    found = find_secrets(read_input(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
