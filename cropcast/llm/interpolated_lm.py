"""A bigram language model by deleted interpolation, with counts as large as the corpus.

The probability of a word is a mixture of three maximum-likelihood estimates:
the word after its predecessor, the word alone, and any word. How far the
first two can be trusted depends on how often the predecessor was seen, so
each range of context frequencies has its own weights, learnt by expectation
maximisation on training texts, each with its own n-grams deleted from the
counts (Jelinek & Mercer, 1980). Texts that test the model teach it nothing.

Neither counts nor texts ever meet in one place. Documents are dealt into
blocks; a block sends its distinct n-grams to shards by hash, each shard adds
up what all blocks sent, and returns the totals to the blocks in the order in
which they asked. A block then scores its own documents. N-grams travel as
packed arrays: a row is a block and a shard, not an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import mixed, read_input, split_words, stored, word_hashes

#: Characters of text in one block, and n-grams that a shard adds up at once, both about.
BLOCK_CHARS, SHARD_NGRAMS = 6_000_000, 3_000_000
#: Estimates are grouped in steps of a quarter of a bit for learning the weights.
STEPS = 4
_END = mixed(np.array([1], np.uint64))[0]
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document only tests the model: every tenth by the checksum of its id's digits; null ids do."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(True))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in a row, an end after each text, and the number of tokens of each."""
    parts, sizes = [], []
    for text in texts:
        data = text.as_py()
        hashes = word_hashes(split_words(data and data.lower()))
        parts += [hashes, np.array([_END])]
        sizes.append(len(hashes) + 1)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(sizes, np.int64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first token of a text follows an end."""
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return mixed(before * _PAIR + tokens)


def _in_shards(grams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order, the shard of each, and which of them each given one is."""
    distinct, which = np.unique(grams, return_inverse=True)
    # shards are ranges of hashes, so the sorted order is also the order by shard
    shard = (distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return distinct, shard.astype(np.int64), which


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``).

    The model learns from the texts that ``held_out`` leaves. Tokens are runs
    of anything but ASCII white space with A-Z lowered, then one end per text.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (an add-0.1 unigram model) and
    ``score``. A null or empty text is its end alone. Repeated rows are learnt
    from as often as they occur. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks, shards = chars // BLOCK_CHARS + 1, chars // (4 * SHARD_NGRAMS) + 1
    # blocks below 0 hold the texts that test the model
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    dealt = docs.withColumn("held_out", held_out(F.col("doc_id"))).withColumn(
        "block", F.when(F.col("held_out"), -1 - F.pmod(number, F.lit(blocks // 8 + 1))).otherwise(number)
    )
    totals = stored(_totals(dealt, shards))
    size = totals.filter("order = 1").groupBy("shard").agg(F.first("known").alias("known"), F.first("all").alias("all"))
    known, trained = size.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("all"), F.lit(0))).first()
    weights = learn_weights(_deleted_counts(dealt.filter("block >= 0"), totals.filter("block >= 0"), shards, known, trained))

    def score(_: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(texts["text"].cast(pa.binary()))
        context, single, pair = _counts(tokens, counts, shards)
        likely = np.log10(_mixture(weights, context, single, pair, known, trained))
        base = np.log10((single + 0.1) / (trained + 0.1 * (known + 1)))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((single > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(sizes), trained, np.int64),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(likely, starts),
            }
        )

    return _with_counts(dealt, totals, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _totals(dealt: DataFrame, shards: int) -> DataFrame:
    """For each block, shard and ``order`` of n-gram, the training counts of the block's n-grams.

    ``totals`` holds them as 64-bit numbers in the order of ``_in_shards``;
    ``known`` and ``all`` are the shard's distinct and total n-grams in training.
    """

    def ask(texts: pa.Table) -> pa.Table:
        tokens, _ = _tokens(texts["text"].cast(pa.binary()))
        block, rows = texts["block"][0].as_py(), []
        for order, grams in ((1, tokens), (2, _pairs(tokens))):
            distinct, shard, which = _in_shards(grams, shards)
            counts = np.bincount(which, minlength=len(distinct)).astype(np.uint32) * np.uint32(block >= 0)
            starts = np.flatnonzero(np.diff(shard, prepend=-1))
            rows += [
                (int(shard[a]), order, block, distinct[a:b].tobytes(), counts[a:b].tobytes())
                for a, b in zip(starts, np.append(starts[1:], len(shard)))
            ]
        return pa.Table.from_pandas(pd.DataFrame(rows, columns=["shard", "order", "block", "grams", "counts"]), preserve_index=False)

    asked = dealt.groupBy("block").applyInArrow(ask, "shard long, order long, block long, grams binary, counts binary")
    return asked.groupBy("order", "shard").applyInArrow(
        add_up, "shard long, order long, block long, totals binary, known long, all long"
    )


def add_up(asked: pa.Table) -> pa.Table:
    """The sums over all blocks of the counts that they sent to one shard, in the order in which each block asked."""
    grams = [np.frombuffer(x.as_py(), np.uint64) for x in asked["grams"]]
    distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in asked["counts"]])
    sums = np.zeros(len(distinct), np.uint64)
    np.add.at(sums, which, counts.astype(np.uint64))
    parts = np.split(sums[which], np.cumsum([len(x) for x in grams])[:-1])
    n = asked.num_rows
    return pa.table(
        {
            "shard": asked["shard"],
            "order": asked["order"],
            "block": asked["block"],
            "totals": pa.array([x.tobytes() for x in parts], pa.binary()),
            "known": np.full(n, np.count_nonzero(sums)),
            "all": np.full(n, sums.sum(dtype=np.int64)),
        }
    )


def _counts(tokens: np.ndarray, counts: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token's predecessor, of the token, and of both together."""
    totals = {}
    for order in (1, 2):
        own = sorted(
            (shard, data)
            for shard, kind, data in zip(counts["shard"].to_pylist(), counts["order"].to_pylist(), counts["totals"].to_pylist())
            if kind == order
        )
        totals[order] = np.frombuffer(b"".join(data for _, data in own), np.int64)
    distinct, _, which = _in_shards(tokens, shards)
    single = totals[1][which]
    ends = totals[1][np.searchsorted(distinct, _END)]
    return np.concatenate([[ends], single[:-1]]), single, totals[2][_in_shards(_pairs(tokens), shards)[2]]


def _with_counts(dealt: DataFrame, totals: DataFrame, function, schema: str) -> DataFrame:
    """Run ``function`` on the texts of each block together with the block's counts."""
    counts = totals.select(F.col("block").cast("int").alias("block"), "shard", "order", "totals")
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(function, schema)


def _range(context: np.ndarray) -> np.ndarray:
    """The range of a context's frequency: 0 if unseen, else the number of its binary digits."""
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def _estimates(context, single, pair, known: int | np.ndarray, trained: int | np.ndarray) -> np.ndarray:
    """The estimates to be mixed: after the predecessor, alone, and of any word, a new one included."""
    return np.stack([pair / np.maximum(context, 1), single / np.maximum(trained, 1), np.full(len(single), 1 / (known + 1))])


def _mixture(weights: np.ndarray, context, single, pair, known: int, trained: int) -> np.ndarray:
    mixed_by = weights[np.minimum(_range(context), len(weights) - 1)].T
    return (mixed_by * _estimates(context, single, pair, known, trained)).sum(axis=0)


def _own_counts(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each n-gram stands in its own text; ``text`` numbers the texts."""
    _, which, counts = np.unique(mixed(grams + mixed(text.astype(np.uint64) + _PAIR)), return_inverse=True, return_counts=True)
    return counts[which]


def _deleted_counts(dealt: DataFrame, totals: DataFrame, shards: int, known: int, trained: int) -> pd.DataFrame:
    """How many training tokens have which estimates from all other texts, in steps: a table whose size doesn't follow the corpus."""

    def count(_: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(texts["text"].cast(pa.binary()))
        context, single, pair = _counts(tokens, counts, shards)
        text = np.repeat(np.arange(len(sizes)), sizes)
        own = _own_counts(tokens, text)
        # words that stand in this text alone are unknown without it
        lost = np.bincount(text, (single == own) / own, len(sizes)).round()
        # the first token follows an end, which every text has once
        context, single, pair = context - np.append(1, own[:-1]), single - own, pair - _own_counts(_pairs(tokens), text)
        with np.errstate(divide="ignore"):
            estimates = _estimates(context, single, pair, known - lost[text], trained - sizes[text])
            steps = np.maximum(np.log2(estimates) * STEPS, -999).round()
        table = pd.DataFrame({"range": _range(context), "after": steps[0], "alone": steps[1], "any": steps[2]}).astype("int64")
        return pa.Table.from_pandas(table.value_counts().rename("n").reset_index(), preserve_index=False)

    found = _with_counts(dealt, totals, count, "range long, after long, alone long, any long, n long")
    return found.groupBy("range", "after", "alone", "any").agg(F.sum("n").alias("n")).toPandas()


def learn_weights(counts: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Mixture weights for each range of context frequencies, by expectation maximisation.

    ``counts`` has the estimates of tokens from other texts as steps of log2 (-999: 0)
    and how many tokens ``n`` have them. Ranges without any share the weights
    of all ranges together. The estimate of any word keeps a weight of at
    least one in 100,000, so that no text is impossible.
    """

    def learn(part: pd.DataFrame) -> np.ndarray:
        steps = part[["after", "alone", "any"]].to_numpy(float)
        estimates = np.where(steps <= -999, 0, 2 ** (steps / STEPS))
        weights = np.full(3, 1 / 3)
        for _ in range(rounds if len(part) else 0):
            shares = estimates * weights
            shares *= (part["n"].to_numpy() / shares.sum(axis=1))[:, None]
            weights = np.maximum(shares.sum(axis=0) / shares.sum(), [0, 0, 1e-5])
            weights /= weights.sum()
        return weights

    ranges = dict(tuple(counts.groupby("range")))
    everything = learn(counts)
    return np.stack([learn(ranges[k]) if k in ranges else everything for k in range(64)])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, by a model learnt from nine tenths of them."""
    return score_documents(read_input(spark, data_dir, "documents"))
