"""Token ids of texts by a byte-level BPE vocabulary, with repeated words encoded once."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken

#: How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
_SPACE_AFTER_SPACE = re.compile(r"\s ")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes texts as arrays of unsigned 32-bit ids.

    A word with the space before it never merges with what surrounds it, so
    the ids of recent words are kept, and most of a text is a lookup. New words
    are encoded together, as one text. Texts in which a space follows other
    white space are encoded whole: there the split depends on what follows.
    """

    def __init__(self, vocabulary: str, max_words: int = 200_000) -> None:
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self._after_space = np.zeros(len(ranks) + 1, bool)
        self._after_space[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._ids = {"": self._whole(" ").tobytes()}

    def _whole(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def _learn(self, words: set[str]) -> None:
        """Encode ``words`` as one text; its ids part where a token begins with a space."""
        if len(self._ids) > self._max_words:
            self._forget()
        if new := list(words - self._ids.keys()):
            ids = self._whole(" " + " ".join(new))
            starts = np.flatnonzero(self._after_space[ids]) * 4
            data = ids.tobytes()
            self._ids.update(zip(new, map(data.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), None]))))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for null."""
        for k in range(0, len(texts), 128):
            parts = [(text or "").split(" ") for text in texts[k : k + 128]]
            whole = [bool(text and _SPACE_AFTER_SPACE.search(text)) for text in texts[k : k + 128]]
            self._learn({word for part, odd in zip(parts, whole) if not odd for word in part[1:]})
            for text, part, odd in zip(texts[k : k + 128], parts, whole):
                if odd:
                    yield self._whole(text)
                else:
                    words = map(self._ids.__getitem__, part[1:])
                    yield np.frombuffer(b"".join([self._whole(part[0]).tobytes(), *words]), np.uint32)
