"""Token counts of whole texts under a word-level BPE vocabulary.

The tokenizer drops white space, and none of its rules looks across it: the
normalizer, the split pattern and the merges all act within a run of other
characters.  As a transducer it therefore returns to its start state at each
white-space byte.  The transducer is compiled as texts need it: a transition
reads one word and carries the number of tokens it emits.

A piece of text is then summed up by a small state map: the open word at its
head, the tokens emitted between, and the open word at its tail.  Maps of
adjoining pieces compose, in any grouping, so a very long text is counted in
pieces of bounded size.
"""

from __future__ import annotations

import functools
import os
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from regionlens.llm.batches import add_text_columns

PIECE_BYTES = 1 << 20
# Compiled transitions held by one worker before it starts anew.
MAX_TRANSITIONS = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class Span(NamedTuple):
    """What a piece of text does to the count, whatever stands around it."""

    head: bytes  # up to the first white space; the whole piece if it has none
    tokens: int  # emitted by the words between head and tail
    tail: bytes | None  # after the last white space; None if it has none


class Transducer(dict):
    """Tokens emitted per word, compiled from the vocabulary on first use."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__({b"": 0})
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_TRANSITIONS:
            self.clear()
            self[b""] = 0
        emitted = len(self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        self[word] = emitted
        return emitted

    def span(self, piece: bytes) -> Span:
        words = _SPACE.sub(b" ", piece).split(b" ")
        if len(words) == 1:
            return Span(piece, 0, None)
        return Span(words[0], sum(map(self.__getitem__, words[1:-1])), words[-1])

    def compose(self, left: Span, right: Span) -> Span:
        if left.tail is None:
            return Span(left.head + right.head, right.tokens, right.tail)
        joined = left.tail + right.head
        if right.tail is None:
            return Span(left.head, left.tokens, joined)
        return Span(left.head, left.tokens + self[joined] + right.tokens, right.tail)

    def count(self, text: bytes, piece_bytes: int = PIECE_BYTES) -> int:
        if len(text) <= piece_bytes:
            return sum(map(self.__getitem__, text.split()))
        spans = [self.span(text[i : i + piece_bytes]) for i in range(0, len(text), piece_bytes)]
        while len(spans) > 1:  # neighbours in pairs, as a prefix scan's upward pass
            pairs = [self.compose(a, b) for a, b in zip(spans[::2], spans[1::2])]
            spans = pairs + spans[len(pairs) * 2 :]
        whole = spans[0]
        return self[whole.head] + whole.tokens + self[whole.tail or b""]


@functools.lru_cache(maxsize=2)
def transducer(vocabulary: str) -> Transducer:
    """One transducer per worker process and vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Transducer(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row.

    ``vocabulary`` is the path of a tokenizer file that every worker can
    read.  No begin, end or other special tokens are added; special strings
    inside a text count as the tokenizer treats them by default.  A null or
    empty text has no bytes and no tokens.  The text column is dropped; other
    columns pass through.
    """

    def count(found: list[bytes]) -> dict:
        tokens = list(map(transducer(vocabulary).count, found))
        return {"n_bytes": list(map(len, found)), "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}

    return add_text_columns(docs, count, "n_bytes bigint, n_tokens bigint, over_limit boolean", text)
