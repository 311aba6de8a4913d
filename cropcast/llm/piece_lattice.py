"""The n best ways to cut texts into the pieces of a SentencePiece vocabulary, and back.

All ways to spell a text are the paths of a lattice. One forward pass gives the
best score up to each position (Viterbi). A search from the end then knows
exactly how good the rest of each path can be, so it opens no path that isn't
among the n best (Nagata, 1994).

No piece reaches from a word into the space after it, so words are segmented
alone and remembered, and a document's n best follow from those of its words.
Only the few words that lose least by their second choice can differ between
them, so only these are searched for more than their best segmentation. Short
words are searched together, as arrays.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cropcast.llm.shared import read_input

MODEL = "piece_bpe_32k.model"
#: How vocabulary files write a space.
SPACE = "▁"
#: Parts of a text over whose ends no piece may reach: words with the spaces before them, line ends, other spaces.
PART = re.compile(r"\n| *[^ \n]+| +")
#: Documents whose segmentations are written together.
SLICE = 256
#: Longer words are searched one by one.
SHORT = 40
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: What is left of a key, to look it up in a table, after this shift.
_SHIFT = np.uint64(44)


class PieceLattice:
    """Segments text in the ``n`` best ways by the pieces and scores of a SentencePiece model file."""

    def __init__(self, model: str, n: int, max_words: int = 200_000) -> None:
        self._model = SentencePieceProcessor(model_file=model)
        ids = range(self._model.get_piece_size())
        normal = [k for k in ids if not (self._model.is_control(k) or self._model.is_unknown(k) or self._model.is_byte(k))]
        self._pieces = {self._model.id_to_piece(k).replace(SPACE, " "): (k, self._model.get_score(k)) for k in normal}
        if not all(PART.fullmatch(piece) for piece in self._pieces):
            raise ValueError(f"{model} has pieces that reach over the end of a word")
        self._longest = max(map(len, self._pieces))
        self._bytes = [self._model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self._spelled = {piece_id: piece.encode() for piece, (piece_id, _) in self._pieces.items()}
        self._spelled |= {piece_id: bytes([k]) for k, piece_id in enumerate(self._bytes)}
        self._unknown = min(score for _, score in self._pieces.values()) - 10
        self._n, self._max_words = n, max_words
        self._forget()
        keys = np.array([self._key(piece) for piece in self._pieces], np.uint64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._ids, self._scores = (np.array(x)[order] for x in zip(*self._pieces.values()))
        # by the first bits of a key: how many pieces have them, and the first of these
        shared = np.bincount((keys >> _SHIFT).astype(np.int64), minlength=1 << 20)
        self._likely, self._most_shared = shared > 0, int(shared.max())
        self._first = (np.cumsum(shared) - shared).astype(np.int32)

    def _forget(self) -> None:
        """Start without known words."""
        # a new word gets the next number
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        # by number: the best score, what the second choice loses, and where the best ids start and end
        self._best, self._second = np.empty(0), np.empty(0)
        self._bounds, self._spellings = np.empty((0, 2), np.int64), np.empty(0, np.int32)
        # what all choices lose and their ids, of the words that were asked for
        self._choices: dict[str, tuple[list[float], list[np.ndarray]]] = {}

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for character in piece:
            key = (key + ord(character) + 1) * int(_FACTOR) % 2**64
        return key

    def n_best(self, text: str) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``text``, best first, as scores and ids; fewer if there are fewer.

        A character without a piece is spelled by its bytes. The order of equal
        scores is always the same. The empty text has one, empty segmentation.
        """
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(text) + 1)]
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self._longest), end):
                if piece := self._pieces.get(text[start:end]):
                    into[end].append((start, piece[1], piece[:1]))
            if text[end - 1] not in self._pieces:
                spelled = tuple(self._bytes[x] for x in text[end - 1].encode())
                into[end].append((end - 1, self._unknown, spelled))
            best[end] = max(best[start] + score for start, score, _ in into[end])
        # of equally good paths the one nearest to its end goes on, or repetitive texts would open them all
        found, heap, opened = [], [(0.0, len(text), 0, 0.0, None)], 0
        while heap and len(found) < self._n:
            _, at, _, behind, tail = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                found.append((behind, ids))
                continue
            for start, score, ids_here in into[at]:
                opened += 1
                loss = round(best[-1] - best[start] - score - behind, 6)
                heapq.heappush(heap, (loss, start, opened, score + behind, (ids_here, tail)))
        return found

    def _alike(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
        """The short ones of ``words`` in groups of similar length: their places, themselves and their lengths."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        left = np.argsort(lengths, kind="stable")
        left = left[: np.count_nonzero(lengths <= SHORT)]
        while len(left):
            # the longest words first, as many as fit
            length = int(lengths[left[-1]])
            size = (1 << 18) // (length * min(length, self._longest))
            left, at = left[:-size], left[-size:]
            yield at, [words[k] for k in at.tolist()], lengths[at]

    def _learn(self) -> None:
        """Find the best segmentation of the words that have a number but none yet, and what their second choice loses."""
        words = list(islice(self._numbers, len(self._best), None))
        best, second, bounds = np.empty(len(words)), np.empty(len(words)), np.empty((len(words), 2), np.int64)
        spellings, end, alone = [self._spellings], len(self._spellings), np.ones(len(words), bool)
        for at, group, lengths in self._alike(words):
            whole, best[at], second[at], sizes, ids = self._best_of(group, lengths)
            alone[at] = ~whole
            bounds[at, 1] = end + np.cumsum(sizes)
            bounds[at, 0] = bounds[at, 1] - sizes
            spellings.append(ids)
            end += len(ids)
        for k in np.flatnonzero(alone).tolist():
            found = self.n_best(words[k])
            losses = [found[0][0] - score for score, _ in found]
            self._choices[words[k]] = losses, [np.array(ids, np.int32) for _, ids in found]
            best[k], second[k] = found[0][0], losses[1] if len(losses) > 1 else np.inf
            bounds[k] = end, end + len(found[0][1])
            spellings.append(self._choices[words[k]][1][0])
            end += len(found[0][1])
        self._best, self._second = np.concatenate([self._best, best]), np.concatenate([self._second, second])
        self._bounds, self._spellings = np.concatenate([self._bounds, bounds]), np.concatenate(spellings)

    def _match(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scores and ids of the piece of k + 1 characters that ends after position p of each word, at [k, p].

        Also returns which words have pieces for all their characters. Others get the score of unknown ones there.
        """
        length, count = int(lengths.max()), len(words)
        most = min(length, self._longest)
        letters = np.array(words, f"U{length}").view(np.uint32).reshape(count, length).T.astype(np.uint64, "C") + np.uint64(1)
        scores, ids = np.full((most, length, count), -np.inf), np.zeros((most, length, count), np.int32)
        keys = np.zeros_like(letters)
        for k in range(most):
            keys = (keys[: length - k] + letters[k:]) * _FACTOR
            start = np.flatnonzero(self._likely[keys >> _SHIFT])
            wanted = keys.reshape(-1)[start]
            at = self._first[wanted >> _SHIFT]
            for _ in range(self._most_shared - 1):
                at += self._keys[at] < wanted
            same = self._keys[at] == wanted
            start, at = start[same], at[same]
            scores[k, k:].reshape(-1)[start], ids[k, k:].reshape(-1)[start] = self._scores[at], self._ids[at]
        unknown = np.isneginf(scores[0])
        scores[0][unknown] = self._unknown
        return scores, ids, ~(unknown & (np.arange(length)[:, None] < lengths)).any(axis=0)

    def _best_of(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best segmentation of each word.

        Returns which words have pieces for all their characters (what is
        returned for others means nothing), the best scores, what the second
        choice loses, how many ids the best one has, and the ids of all.
        """
        scores, ids, whole = self._match(words, lengths)
        most, length, count = scores.shape
        # up to each position: the scores of the two best paths, and the length of the last piece of the best one
        best, second = np.full((2, length + 1, count), -np.inf)
        best[0] = 0
        last = np.zeros((length, count), np.int8)
        for p in range(length):
            for k in range(min(p + 1, most)):
                score = best[p - k] + scores[k, p]
                np.maximum(last[p], (score > best[p + 1]) * np.int8(k + 1), out=last[p])
                np.maximum(second[p + 1], np.minimum(score, best[p + 1]), out=second[p + 1])
                np.maximum(second[p + 1], second[p - k] + scores[k, p], out=second[p + 1])
                np.maximum(best[p + 1], score, out=best[p + 1])
        stands = lengths.astype(np.int8)
        for p in range(length - 1, -1, -1):
            last[p] *= stands == p + 1
            stands -= last[p]
        row, end = np.nonzero(last.T)
        each = np.arange(count)
        return (
            whole, best[lengths, each], best[lengths, each] - second[lengths, each],
            np.bincount(row, minlength=count), ids[last[end, row] - 1, end, row],
        )

    def _choose(self, words: set[str]) -> None:
        """Find all ``n`` best segmentations of ``words``."""
        n = self._n
        for _, group, lengths in self._alike(list(words - self._choices.keys())):
            scores, ids, _ = self._match(group, lengths)
            _, length, count = scores.shape
            best = np.zeros((length + 1, count))
            for p in range(length):
                # what a path scores by each piece that ends here
                into = scores[: p + 1, p]
                into += best[p + 1 - len(into) : p + 1][::-1]
                into.max(axis=0, out=best[p + 1])
            # Open paths from the end: what they lose in all, where they stand, and the lengths of their pieces by end.
            # That loss is exact, so a path behind n others is never among the n best.
            loss = np.full((count, n), np.inf)
            loss[:, 0] = 0
            stands = np.repeat(lengths[:, None], n, axis=1)
            taken = np.zeros((count, n, length), np.int8)
            for p in range(length - 1, -1, -1):
                at = np.flatnonzero(((stands == p + 1) & np.isfinite(loss)).any(axis=1))
                own, here, each = loss[at], stands[at] == p + 1, np.arange(len(at))
                lost = (best[p + 1, at] - scores[: p + 1, p, at]).T  # by taking each piece instead of the best one
                width = lost.shape[1] + 1
                options = np.empty((len(at), n, width))
                options[:, :, 0] = np.where(here, np.inf, own)
                options[:, :, 1:] = np.where(here, own, np.inf)[:, :, None] + lost[:, None, :]
                options = options.reshape(len(at), n * width)
                chosen = np.empty(own.shape, np.int64)
                for k in range(n):
                    chosen[:, k] = options.argmin(axis=1)
                    own[:, k] = options[each, chosen[:, k]]
                    options[each, chosen[:, k]] = np.inf
                path, piece = chosen // width, chosen % width
                loss[at], stands[at], taken[at] = own, stands[at[:, None], path] - piece, taken[at[:, None], path]
                taken[at, :, p] = piece
            for k, word in enumerate(group):
                ends = [np.flatnonzero(path) for path in taken[k, np.isfinite(loss[k])]]
                spelled = [ids[path[end] - 1, end, k] for path, end in zip(taken[k], ends)]
                self._choices[word] = loss[k, : len(ends)].tolist(), spelled

    def encode(self, texts: Sequence[str | None]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``n`` best segmentations of each document, as scores and ids; none for null.

        A document gets a space before it, as the vocabulary expects. Changing
        the word that loses least by its second choice is better than changing
        any other, so only the ``n - 1`` words that lose least can differ from
        the best segmentation.
        """
        if len(self._numbers) > self._max_words:
            self._forget()
        split = [[] if text is None else PART.findall(" " + text) for text in texts]
        words = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64)
        self._learn()
        # the best ids of all words, one after another
        first, sizes = self._bounds[words, 0], self._bounds[words, 1] - self._bounds[words, 0]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        best = self._spellings[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        scores, second = self._best[words], self._second[words]
        starts = np.cumsum([0, *map(len, split)]).tolist()
        least = [np.argsort(second[a:b], kind="stable")[: self._n - 1].tolist() for a, b in zip(starts, starts[1:])]
        self._choose({text[k] for text, places in zip(split, least) for k in places})
        for text, places, start, stop in zip(split, least, starts, starts[1:]):
            if not text:
                yield []
                continue
            chosen: list[tuple[float, dict[int, int]]] = [(0.0, {})]
            for k in places:
                options = [
                    (loss + more, changes | {k: choice} if choice else changes)
                    for loss, changes in chosen
                    for choice, more in enumerate(self._choices[text[k]][0])
                ]
                chosen = heapq.nsmallest(self._n, options, key=lambda option: option[0])
            total = float(scores[start:stop].sum())
            found = []
            for loss, changes in chosen:
                parts, at = [], start
                for k, choice in sorted(changes.items()):
                    parts += best[ends[at] : ends[start + k]], self._choices[text[k]][1][choice]
                    at = start + k + 1
                found.append((total - loss, np.concatenate([*parts, best[ends[at] : ends[stop]]])))
            yield found

    def decode(self, ids: Sequence[int]) -> str:
        """The document that ``ids`` spell, without the space that ``encode`` put before it."""
        return b"".join(map(self._spelled.__getitem__, map(int, ids))).decode()[1:]


@lru_cache(maxsize=1)
def _lattice(model: str, n: int = 1) -> PieceLattice:
    """One lattice for all tasks of a Python worker, with the words it has met."""
    return PieceLattice(model, n)


def _model_file(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(docs: DataFrame, model: str | None = None, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``segmentations``, an array of ``score`` and
    ``ids``, best first. Whole texts are encoded, white space included, and
    ``decode_documents`` gives them back as they were. An empty text is a
    single space; a null text has null segmentations. Repeated rows and null
    ids are encoded like others. ``model`` is a file that every executor can
    read; without it, each takes its own from ``TOKENIZER_DIR``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(_model_file(model), n)
        for part in (batch.slice(k, SLICE) for batch in batches for k in range(0, batch.num_rows, SLICE)):
            scores, ids, ends, counts = [], [], [0], []
            for found in lattice.encode(part["text"].to_pylist()):
                counts.append(len(found))
                for score, own in found:
                    scores.append(score)
                    ids.append(own)
                    ends.append(ends[-1] + len(own))
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            each = pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["score", "ids"]
            )
            starts = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(starts, each)], ["doc_id", "segmentations"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id long, segmentations array<struct<score:double,ids:array<int>>>")
    return encoded.withColumn("segmentations", F.when(F.size("segmentations") > 0, F.col("segmentations")))


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from rows of ``doc_id`` and ``ids``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(_model_file(model))
        for batch in batches:
            texts = [None if ids.as_py() is None else lattice.decode(ids.as_py()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document."""
    return encode_documents(read_input(spark, data_dir, "documents"))
