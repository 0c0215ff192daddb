"""Quality rules over whole texts, with repetition read from a suffix array.

Words are runs of characters other than ASCII white space.  The suffixes of
each text, word by word, are sorted by prefix doubling; only suffixes whose
start repeats are sorted on.  The common prefix with a neighbour in that order
is the longest repeat that starts at a word, so the neighbours' prefixes give
every maximal repeated passage, its span and the share of the text covered.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.batches import add_text_columns

_SYMBOLS = b"#*$%&|<>"
_NOT_CHARACTERS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict.

    A text fails with fewer than ``min_words`` words, with more than
    ``max_repeat_words`` of its words in repeated three-word windows, with
    more than ``max_covered`` of its words inside passages of
    ``min_passage`` words or more that repeat, or with one repeated passage
    longer than ``max_passage`` words.  The last two lie just above the most
    found in documents labelled good: 0.28 of the words and 13 words.
    ``max_symbols``, if given, is the most symbols for each character in words.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    min_passage: int = 8
    max_covered: float = 0.3
    max_passage: int = 20
    max_symbols: float | None = None


COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_words bigint, longest_repeat bigint"
)


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest repeat starting there.

    ``words`` holds the word numbers of several texts end to end, no number
    used in two texts; ``ends`` gives the end of each position's text.
    """
    n = len(words)
    repeats = np.zeros(n, np.int64)
    if not n:
        return repeats
    _, group, size = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]
    open_ = np.flatnonzero(size[group] > 1)
    open_ = open_[np.argsort(rank[open_], kind="stable")]
    levels, order, depth = [rank.copy()], open_, 1
    at = rank[open_] + _within(rank[open_])
    slot = np.empty(n, np.int64)
    slot[:] = -1
    slot[at] = open_
    while len(order):
        after = order + depth
        follow = np.where(after < ends[order], rank[np.minimum(after, n - 1)], -1)
        key = rank[order] * (n + 1) + follow + 1
        sorted_ = np.argsort(key, kind="stable")
        order, key = order[sorted_], key[sorted_]
        old = rank[order]
        place = old + _within(old)
        slot[place] = order
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[new, len(key)])
        rank[order] = np.repeat(place[new], sizes)
        levels.append(rank.copy())
        order = order[np.repeat(sizes > 1, sizes)]
        depth *= 2
    left = np.flatnonzero((slot[:-1] >= 0) & (slot[1:] >= 0))
    common = _common_prefix(levels, ends, slot[left], slot[left + 1])
    np.maximum.at(repeats, slot[left], common)
    np.maximum.at(repeats, slot[left + 1], common)
    return repeats


def _within(groups: np.ndarray) -> np.ndarray:
    """Position of each element within its run of equal values."""
    if not len(groups):
        return groups
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def _common_prefix(levels: list[np.ndarray], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words shared from ``a`` and from ``b`` on; equal ranks of level k share 2**k."""
    n, common = len(ends), np.zeros(len(a), np.int64)
    end_a, end_b = ends[a], ends[b]
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < end_a) & (y < end_b)
        same &= levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]
        common += same * (1 << k)
    return common


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a span; spans must not pass ``n``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def measure(found: list[bytes], min_passage: int) -> dict:
    """The measures of ``COLUMNS`` for each text."""
    split = [text.split() for text in found]
    sizes = np.array([len(words) for words in split], np.int64)
    numbers: list[int] = []
    fresh = count()
    for words in split:
        known: dict[bytes, int] = {}
        numbers.extend(known[w] if w in known else known.setdefault(w, next(fresh)) for w in words)
    ends = np.repeat(np.cumsum(sizes), sizes)
    repeats = longest_repeats(np.array(numbers, np.int64), ends)
    windows = np.flatnonzero(repeats >= 3)
    passages = np.flatnonzero(repeats >= min_passage)
    in_window = covered(windows, np.full(len(windows), 3), len(repeats))
    in_passage = covered(passages, repeats[passages], len(repeats))
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in found]
    return {
        "n_words": sizes,
        "word_chars": [len(text.translate(None, _NOT_CHARACTERS)) for text in found],
        "n_symbols": [len(text) - len(text.translate(None, _SYMBOLS)) for text in found],
        "n_dup_lines": [len(own) - len(set(own)) for own in lines],
        "n_repeat_words": _per_text(np.add, in_window, sizes),
        "covered_words": _per_text(np.add, in_passage, sizes),
        "longest_repeat": _per_text(np.maximum, repeats, sizes),
    }


def _per_text(reduce: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out, full = np.zeros(len(sizes), np.int64), sizes > 0
    if full.any():
        out[full] = reduce.reduceat(values.astype(np.int64), (np.cumsum(sizes) - sizes)[full])
    return out


def judge(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """Add the measures of ``COLUMNS``, ``base_failed`` and ``kept`` to each row.

    A null or empty text has no words and fails.  Rows are judged one by one,
    so repeated rows get equal verdicts.  The text column is dropped; input
    columns named like a result are replaced.
    """
    docs = docs.drop(*(name for name in docs.columns if name.lower() in ("base_failed", "kept")))
    passage = rules.min_passage
    measured = add_text_columns(docs, lambda found: measure(found, passage), COLUMNS, text)
    words = F.col("n_words")
    failed = (words < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_words * words)
    repetitive = (F.col("covered_words") > rules.max_covered * words) | (
        F.col("longest_repeat") > rules.max_passage
    )
    noisy = F.lit(False) if rules.max_symbols is None else F.col("n_symbols") > rules.max_symbols * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive & ~noisy)


def keep_good(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    boxed = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), docs[f"`{text}`"].alias("text"))
    return judge(boxed, rules).where("kept").select("row.*")
