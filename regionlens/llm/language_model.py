"""Texts scored by an interpolated modified Kneser-Ney model of three words.

Words are counted first, by hash, and numbered in order of their hashes.  Then
triples of word numbers are counted in the tasks that read the texts, and dealt
by their middle word into shards of bounded size.  So a shard has all that
follows its pairs of first words, and all that stands before its pairs of last
words.  What follows a word, or a pair of words, is one sorted run of word
numbers in an array, beside the counts.  The arrays lie in a folder that all
workers mount.  Workers map them into memory and look up the distinct triples of
a few texts at a time.
"""

from __future__ import annotations

import functools
import os
import shutil
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.context import ensure_checkpoint_dir, fresh_location
from regionlens.llm.batches import add_text_columns, slices, texts, whole_groups

# Text behind one shard of the model.
SHARD_BYTES = 8 << 20
# Distinct triples that a counting task holds before it passes them on.
HELD_TRIPLES = 1 << 20
# Runs longer than this have their sums stored; shorter ones are summed when needed.
LONG_RUN = 32
# No word holds a space, so these stand apart from all words.
_START, _END = b" start", b" end"


def tokens(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, each token's word, and each text's number of tokens.

    A text's tokens are its words, A-Z in lower case, and an end.
    """
    from xxhash import xxh64_intdigest

    known: defaultdict[bytes, int] = defaultdict(None, {_START: 0, _END: 1})
    known.default_factory = known.__len__  # a new word gets the next number
    own, sizes = array("q"), []
    for text in found:
        words = text.lower().split()
        own.extend(map(known.__getitem__, words))
        own.append(1)
        sizes.append(len(words) + 1)
    return np.fromiter(map(xxh64_intdigest, known), np.uint64, len(known)), np.frombuffer(own, np.int64), np.array(sizes, np.int64)


def in_order(number: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Word numbers ascending, each token's place among them, and that of the start.

    What is then looked up in order of its words is also in the order in which it is stored.
    """
    order = np.argsort(number, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return order, place[own], int(place[0])


def triples(own: np.ndarray, sizes: np.ndarray, words: int, start: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs and triples of tokens, sorted by middle, first and last word.  Two starts stand before each text.

    Returns the pairs' first and second words; then for each triple the pair it begins with, its last
    word, the pair it ends with, and how often it stands; and each token's triple.
    """
    opens = np.cumsum(sizes) - sizes
    before = np.r_[start, own[:-1]][: len(own)]
    before[opens] = start
    pair, of_pair = np.unique(np.r_[own * words + before, start * words + start], return_inverse=True)
    context = np.r_[0, of_pair[:-2]][: len(own)]
    context[opens] = of_pair[-1]
    triple, at, back, n = np.unique(context * words + own, return_index=True, return_inverse=True, return_counts=True)
    return pair % words, pair // words, triple // words, triple % words, of_pair[at], n, back


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Values summed by distinct key, in order of the keys."""
    # As many keys as fit are joined to one number, which sorts faster.
    bits = max(int(key.max(initial=1)).bit_length() for key in keys)
    joined: list[np.ndarray] = []
    for place, key in enumerate(key.astype(np.uint64) for key in keys):
        if place % (64 // bits):
            joined[-1] = joined[-1] << np.uint64(bits) | key
        else:
            joined.append(key)
    order = np.lexsort(joined[::-1]) if len(joined) > 1 else np.argsort(joined[0], kind="stable")
    joined = [key[order] for key in joined]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in joined])
    first = np.flatnonzero(new)
    return [key[order[first]] for key in keys], [np.add.reduceat(v[order], first) if len(first) else v for v in values]


def _store(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it whole."""
    part = f"{folder}/{name}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


@functools.lru_cache(maxsize=1 << 14)
def _mapped(folder: str, name: str) -> np.ndarray:
    try:
        return np.asarray(np.load(f"{folder}/{name}.npy", mmap_mode="r"))
    except FileNotFoundError:
        os.stat(folder)  # fails where the folder is not mounted
        return np.zeros(0, np.int64)  # nothing of that kind was stored


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places that ask for it."""
    order = np.argsort(shard, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else ():
        yield shard[rows[0]], rows


def _words(folder: str, shards: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of each word.  The start has the number after the last word's, an unknown word the next."""
    firsts = _mapped(folder, "firsts")
    number, count = np.full(len(hashes), firsts[-1] + 1), np.zeros(len(hashes), np.int64)
    for shard, rows in _by_shard(shard_of(hashes, shards)):
        keys = _mapped(folder, f"word-{shard}")
        if len(keys):
            at = np.minimum(np.searchsorted(keys, hashes[rows]), len(keys) - 1)
            hit = keys[at] == hashes[rows]
            number[rows[hit]] = firsts[shard] + at[hit]
            count[rows[hit]] = _mapped(folder, f"word-n-{shard}")[at[hit]]
    number[0] = firsts[-1]
    return number, count


def _small(values: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _store_runs(folder: str, name: str, starts: np.ndarray, words: np.ndarray, n: np.ndarray | None = None) -> None:
    """Store sorted runs of word numbers, and where each starts; with counts, most of them in one byte."""
    parts = {"at": starts.astype(np.uint32), "words": words.astype(np.uint32)}
    if n is not None:
        many, long = np.flatnonzero(n > 254), np.flatnonzero(np.diff(starts) > LONG_RUN)

        def over_long(kind: np.ndarray) -> np.ndarray:
            upto = np.r_[0, np.cumsum(kind)]
            return upto[starts[long + 1]] - upto[starts[long]]

        parts |= {"n": np.minimum(n, 255).astype(np.uint8), "many": many, "many-n": n[many], "long": long}
        parts["long-sums"] = np.stack([over_long(kind) for kind in _kinds(n)], axis=1)
    for part, values in parts.items():
        if len(values):
            _store(folder, f"{name}-{part}", values)


def _find(folder: str, name: str, run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Where each word stands in a run, or -1; all searches halve what is left of their runs together.  No run is -1."""
    starts, words = _mapped(folder, f"{name}-at"), _mapped(folder, f"{name}-words")
    if not len(words):
        return np.full(len(run), -1)
    found = starts[run].astype(np.int64)
    size = np.where(run < 0, 0, starts[run + 1] - found)
    left = np.flatnonzero(size > 1)
    low, rest, wanted = found[left], size[left], word[left]
    while len(left):
        half = rest >> 1
        low = np.where(words[low + half] <= wanted, low + half, low)
        rest -= half
        if not (more := rest > 1).all():
            found[left] = low
            left, low, rest, wanted = (part[more] for part in (left, low, rest, wanted))
    return np.where((size > 0) & (words[np.minimum(found, len(words) - 1)] == word), found, -1)


def _counts(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    """Stored counts; zero at -1."""
    if not len(at) or not len(stored := _mapped(folder, f"{name}-n")):
        return np.zeros(len(at), np.int64)
    n = np.where(at < 0, 0, stored[at]).astype(np.int64)
    many = np.flatnonzero(n == 255)
    n[many] = _mapped(folder, f"{name}-many-n")[np.searchsorted(_mapped(folder, f"{name}-many"), at[many])] if len(many) else 0
    return n


def _run_sums(folder: str, name: str, run: np.ndarray) -> np.ndarray:
    """Each run's total, and how many of its counts are 1, 2 and more; zero for run -1."""
    sums = np.zeros((len(run), 4), np.int64)
    starts = _mapped(folder, f"{name}-at")
    if not len(starts):
        return sums
    size = np.where(run < 0, 0, starts[run + 1].astype(np.int64) - starts[run])
    if len(long := np.flatnonzero(size > LONG_RUN)):
        sums[long] = _mapped(folder, f"{name}-long-sums")[np.searchsorted(_mapped(folder, f"{name}-long"), run[long])]
    short = np.flatnonzero((size > 0) & (size <= LONG_RUN))
    own = np.repeat(np.arange(len(short)), size[short])
    place = np.arange(len(own)) - np.repeat(np.cumsum(size[short]) - size[short], size[short])
    n = _counts(folder, name, starts[run[short]].astype(np.int64)[own] + place)
    for column, kind in enumerate(_kinds(n)):
        sums[short, column] = np.bincount(own, kind, len(short))
    return sums


def _kinds(n: np.ndarray) -> list[np.ndarray]:
    """To be summed: counts, and which are 1, 2 and more."""
    return [n, n == 1, n == 2, n > 2]


def _by_count(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(by_count: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    n1, n2, n3, n4 = by_count
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def train(docs: DataFrame, folder: str, text: str = "text") -> dict[str, int]:
    """Count the texts' words and triples of words into ``folder``; returns the model's totals."""
    size = docs.agg(F.sum(F.octet_length(docs[f"`{text}`"]))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    chosen = docs.select(docs[f"`{text}`"].alias(text))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for whole in batches:
            for batch in slices(whole, text):
                yield tokens(texts(batch, text))

    def held_back(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Keys with their counts, summed over as many parts as a task may hold."""
        held: list[tuple[np.ndarray, ...]] = []
        for part in parts:
            held.append(part)
            if sum(len(keys[0]) for keys in held) > HELD_TRIPLES:
                yield _together(held)
                held = []
        if held:
            yield _together(held)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = ((hashes[1:], np.bincount(own, minlength=len(hashes))[1:]) for hashes, own, _ in chunks(batches))
        for (words,), n in held_back(counted):
            rows = [(shard, words[at].tobytes(), _packed(n[at])) for shard, at in _by_shard(shard_of(words, shards))]
            yield _batch(rows, ["shard", "word", "n"])

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, parts in _shards(batches):
            words = np.concatenate([np.frombuffer(part["word"], np.uint64) for part in parts])
            (words,), (n,) = _summed([words], [np.concatenate([_unpacked(part["n"]) for part in parts]).astype(np.int64)])
            _store(folder, f"word-{shard}", words)
            _store(folder, f"word-n-{shard}", _small(n))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "words": [len(words)], "tokens": [int(n.sum())]})

    by_shard = lambda rows: rows.repartition("shard").sortWithinPartitions("shard")
    counted = chosen.mapInArrow(count_words, "shard int, word binary, n binary")
    # One row for each shard, to number the words across them.
    found = by_shard(counted).mapInArrow(merge_words, "shard bigint, words bigint, tokens bigint").collect()
    firsts = np.zeros(shards + 1, np.int64)
    for row in found:
        firsts[row["shard"] + 1] = row["words"]
    firsts = np.cumsum(firsts)
    numbers = int(firsts[-1]) + 1
    if numbers >= 1 << 32:
        raise ValueError("more distinct words than four bytes can number")
    _store(folder, "firsts", firsts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbered() -> Iterator[tuple[np.ndarray, ...]]:
            for hashes, own, sizes in chunks(batches):
                number = _words(folder, shards, hashes)[0].astype(np.uint32)
                order, own, start = in_order(number, own)
                first, middle, context, last, _, n, _ = triples(own, sizes, len(hashes), start)
                number = number[order]
                yield number[middle[context]], number[first[context]], number[last], n

        for (middle, first, last), n in held_back(numbered()):
            rows = [
                (shard, *[_packed(values[at], True) for values in (middle, first)], _packed(last[at]), _packed(n[at]))
                for shard, at in _by_shard(middle.astype(np.int64) * shards // numbers)
            ]
            yield _batch(rows, ["shard", "middle", "first", "last", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, parts in _shards(batches):
            middle, first = (np.concatenate([_unpacked(part[name], True) for part in parts]) for name in ("middle", "first"))
            last, n = (np.concatenate([_unpacked(part[name]) for part in parts]) for name in ("last", "n"))
            del parts
            (middle, first, last), (n,) = _summed([middle, first, last], [n.astype(np.int64)])
            own = np.arange(_first_of(shard, shards, numbers), _first_of(shard + 1, shards, numbers) + 1)
            heads = np.flatnonzero(np.r_[True, (np.diff(middle) != 0) | (np.diff(first) != 0)])
            _store_runs(folder, f"context-{shard}", np.searchsorted(middle[heads], own), first[heads])
            _store_runs(folder, f"triple-{shard}", np.r_[heads, len(middle)], last, n)
            # From here on, a pair counts by the number of words before it.
            (middle, last), (before,) = _summed([middle, last], [np.ones(len(n), np.int64)])
            _store_runs(folder, f"pair-{shard}", np.searchsorted(middle, own), last, before)
            words, after = np.unique(last, return_counts=True)
            # Numbers of counts 1 to 4 travel as a shard of their own.
            columns = [np.r_[np.searchsorted(firsts, words, "right") - 1, [-1] * 8], np.r_[words, np.arange(8)]]
            columns.append(np.r_[after, _by_count(n), _by_count(before)])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["shard", "word", "n"])

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, lambda batch: batch.column(0).to_numpy()):
            shard, words, n = (column.to_numpy() for column in table.columns)
            for number in np.unique(shard):
                (own,), (before,) = _summed([words[shard == number]], [n[shard == number]])
                if number < 0:
                    found = {f"{kind}_{i + 1}": before[4 * row + i] for row, kind in enumerate(("triples", "pairs")) for i in range(4)}
                else:
                    every = np.zeros(firsts[number + 1] - firsts[number], np.int64)
                    every[own - firsts[number]] = before
                    _store(folder, f"word-before-{number}", _small(every))
                    found = {"pairs": before.sum()} | {f"words_{i + 1}": value for i, value in enumerate(_by_count(before))}
                yield pa.RecordBatch.from_pydict({"name": list(found), "value": [int(v) for v in found.values()]})

    counted = chosen.mapInArrow(count, "shard int, middle binary, first binary, last binary, n binary")
    before = by_shard(counted).mapInArrow(merge, "shard bigint, word bigint, n bigint")
    totals = by_shard(before).mapInArrow(store_words, "name string, value bigint").groupBy("name").agg(F.sum("value").alias("value"))
    sums = {row["name"]: row["value"] for row in totals.collect()}
    names = ["pairs", *(f"{kind}_{i}" for kind in ("triples", "pairs", "words") for i in range(1, 5))]
    return {name: sums.get(name, 0) for name in names} | {
        "shards": shards, "words": numbers - 1, "tokens": sum(row["tokens"] for row in found)
    }


def _first_of(shard: int, shards: int, numbers: int) -> int:
    """The first word number whose triples are in a shard."""
    return -(-int(shard) * numbers // shards)


def _together(held: list[tuple[np.ndarray, ...]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Counts, which come last, summed by all keys before them."""
    *keys, n = (np.concatenate(part) for part in zip(*held))
    keys, (n,) = _summed(keys, [n])
    return keys, n


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Each shard with its rows."""
    for table in whole_groups(batches, lambda batch: batch.column(0).to_numpy()):
        shard = table.column(0).to_numpy()
        for number in np.unique(shard):
            start, end = np.searchsorted(shard, [number, number + 1])
            yield int(number), table.slice(start, end - start).to_pylist()


def _packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Four-byte numbers, compressed; of mostly ascending ones, the steps between them."""
    values = values.astype(np.uint32)
    if ascending:
        values = np.diff(values, prepend=np.uint32(0))
    # High bytes are mostly zero and pack well when they stand together.
    planes = values.view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True) + np.int64(len(values)).tobytes()


def _unpacked(packed: bytes, ascending: bool = False) -> np.ndarray:
    size = int(np.frombuffer(packed[-8:], np.int64)[0])
    planes = np.frombuffer(pa.decompress(packed[:-8], 4 * size, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32)[:, 0]
    return np.cumsum(values, dtype=np.uint32) if ascending else values


def _interpolated(n: np.ndarray, sums: np.ndarray, take: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chances by counts after a context; what is taken off them goes by the ``lower`` chances."""
    total, *kinds = sums.T
    seen = np.maximum(total, 1)
    left = np.where(total > 0, take[1:] @ np.stack(kinds) / seen, 1.0)
    return np.maximum(n - take[np.minimum(n, 3)], 0) / seen + left * lower


def score(found: list[bytes], folder: str, totals: dict[str, int]) -> dict:
    """Number of tokens, known tokens, and both models' log10 probability of each text."""
    hashes, own, sizes = tokens(found)
    shards, choices = totals["shards"], totals["words"] + 1
    number, count = _words(folder, shards, hashes)
    order, own, start = in_order(number, own)
    number, count = number[order], count[order]
    of_triples, of_pairs, of_words = (discounts([totals[f"{kind}_{i}"] for i in range(1, 5)]) for kind in ("triples", "pairs", "words"))
    # Every word's share by the number of words it follows; what is taken off goes to all words alike.
    before = np.zeros(len(hashes), np.int64)
    firsts = _mapped(folder, "firsts")
    known = np.flatnonzero(number < totals["words"])
    for shard, rows in _by_shard(np.searchsorted(firsts, number[known], "right") - 1):
        before[known[rows]] = _mapped(folder, f"word-before-{shard}")[number[known[rows]] - firsts[shard]]
    once, twice = totals["words_1"], totals["words_2"]
    spare = of_words[1:] @ [once, twice, totals["words"] - once - twice] / totals["pairs"] if totals["pairs"] else 1.0
    alone = np.maximum(before - of_words[np.minimum(before, 3)], 0) / max(totals["pairs"], 1) + spare / choices

    first, second, context, last, ends, _, back = triples(own, sizes, len(hashes), start)
    # Known words and the start have runs; a word's runs are all in one shard.
    shard_of_word = np.where(number <= totals["words"], number * shards // choices, -1)
    after_word, after_pair = np.zeros((len(hashes), 4), np.int64), np.zeros((len(first), 4), np.int64)
    n_pair, n_triple = np.zeros(len(first), np.int64), np.zeros(len(context), np.int64)
    by_first = np.argsort(first, kind="stable")
    groups = [_by_shard(shard_of_word[words]) for words in (np.arange(len(hashes)), first[by_first], second)]
    starts_with = {int(shard): rows for shard, rows in groups[1]}
    opens = {int(shard): rows for shard, rows in groups[2]}
    for shard, words in groups[0]:
        if shard < 0:
            continue
        own_first = _first_of(shard, shards, choices)
        after_word[words] = _run_sums(folder, f"pair-{shard}", number[words] - own_first)
        if shard in starts_with:
            rows = by_first[starts_with[shard]]
            at = _find(folder, f"pair-{shard}", number[first[rows]] - own_first, number[second[rows]])
            n_pair[rows] = _counts(folder, f"pair-{shard}", at)
        if shard in opens:  # these pairs, and so the triples that begin with them, stand together
            rows = opens[shard]
            run = _find(folder, f"context-{shard}", number[second[rows]] - own_first, number[first[rows]])
            after_pair[rows] = _run_sums(folder, f"triple-{shard}", run)
            some = slice(*np.searchsorted(context, [rows[0], rows[-1] + 1]))
            at = _find(folder, f"triple-{shard}", run[context[some] - rows[0]], number[last[some]])
            n_triple[some] = _counts(folder, f"triple-{shard}", at)
    chance = _interpolated(n_pair, after_word[first], of_pairs, alone[second])
    chance = _interpolated(n_triple, after_pair[context], of_triples, chance[ends])
    plain = np.log10((count + 1) / (totals["tokens"] + choices))
    text = np.repeat(np.arange(len(found)), sizes)
    return {
        "n_tokens": sizes,
        "n_known": np.bincount(text, count[own] > 0, len(found)).astype(np.int64),
        "base_score": np.bincount(text, plain[own], len(found)),
        "score": np.bincount(text, np.log10(chance)[back], len(found)),
    }


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows not ``held_out`` and score all of them.

    Returns one row per row of ``docs``: the key, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    single words, one added to each count) and ``score``, both as log10 of the
    text's probability.  A null or empty text has one token, its end.  A null
    ``held_out`` counts as false.  Without training rows every token has
    probability one.

    The model lies in the folder that ``spark.checkpoint.dir`` names while this
    runs; every worker must have it mounted.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    place = urlparse(fresh_location(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files in {place.scheme}: name a mounted folder in spark.checkpoint.dir")
    folder = place.path
    rows = docs.select(docs[f"`{key}`"].alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), docs[f"`{text}`"].alias("text"))
    os.makedirs(folder)
    try:
        totals = train(rows.where("not held_out"), folder)
        scored = add_text_columns(
            rows, lambda found: score(found, folder, totals), "n_tokens bigint, n_known bigint, base_score double, score double"
        ).checkpoint()
    finally:
        shutil.rmtree(folder)
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
