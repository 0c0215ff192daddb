"""SentencePiece encoding and decoding of whole texts.

The model merges byte pairs, so the best path is the one its merges take, not
the one with the highest sum of scores.  That path has a forward form: the
encoding of a prefix ends in one piece, and a piece may follow another only if
merging both together leaves them apart.  Distinct marked words are sorted,
which lays out their trie, and walked depth first: a word starts from the
forward states that it shares with the word before.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regionlens.llm.batches import add_text_columns

SPACE = "▁"  # marks a space, and thereby the start of a word
# Words and pairs remembered by one worker before it starts anew.
MAX_WORDS = 1 << 19
_NEVER = float("-inf")


class Pieces:
    """The pieces of one model, with words encoded so far."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=model)
        numbers = range(source.get_piece_size())
        special = {i for i in numbers if source.is_control(i) or source.is_unknown(i)}
        bytes_ = {int(source.id_to_piece(i)[3:5], 16): i for i in numbers if source.is_byte(i)}
        self.number = {source.id_to_piece(i): i for i in numbers if i not in special and not source.is_byte(i)}
        self._names = {i: piece for piece, i in self.number.items()}
        self._score = {piece: source.get_score(i) for piece, i in self.number.items()}
        self._byte = [bytes_[b] for b in range(256)]
        lengths: dict[str, set[int]] = {}
        for piece in self.number:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        # Lengths of the pieces that end in two given characters, the longest first.
        self._lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items() if len(tail) == 2}
        self.surface = [b""] * len(numbers)
        for piece, i in self.number.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in bytes_.items():
            self.surface[i] = bytes([value])
        # A line break that no piece holds ends a word as well.
        breaks = "" if any("\n" in piece for piece in self.number) else "\n"
        self._word = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")
        self._packed = {piece: np.int32(i).tobytes() for piece, i in self.number.items()}
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def encode(self, found: list[bytes]) -> list[bytes]:
        """Each text's piece numbers, packed as 32-bit integers."""
        words = [self._word.findall((" " + text.decode("utf-8", "replace")).replace(" ", SPACE)) if text else [] for text in found]
        fresh = {word for own in words for word in own if word not in self._known}
        if len(self._known) + len(fresh) > MAX_WORDS:
            self._known.clear()
            fresh = {word for own in words for word in own}
        if len(self._apart) > MAX_WORDS:
            self._apart.clear()
        self._learn(sorted(fresh))
        return [b"".join(map(self._known.__getitem__, own)) for own in words]

    def decode(self, numbers: np.ndarray) -> bytes:
        """The text of piece numbers, without the space put before it."""
        return b"".join(map(self.surface.__getitem__, numbers.tolist()))[1:]

    def _learn(self, words: list[str]) -> None:
        # For each length of prefix, the number of the piece that ends its encoding, and the encoding.
        before, last, encoded = "", [-1], [b""]
        number, lengths, packed = self.number, self._lengths, self._packed
        for word in words:
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :], encoded[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length > end:
                        continue
                    piece = word[end - length : end]
                    own = number.get(piece)
                    if own is not None and self._stay_apart(last[end - length], own, piece):
                        break
                else:
                    piece = word[end - 1]
                    own, length = number.get(piece, -2), 1
                last.append(own)
                encoded.append(encoded[end - length] + (packed.get(piece) or self._as_bytes(piece)))
            self._known[word] = encoded[-1]
            before = word

    def _stay_apart(self, left: int, right: int, piece: str) -> bool:
        """Whether ``piece`` (number ``right``) may follow piece ``left``.

        A negative ``left`` is the start of the word, or a character that is
        no piece; trained models hold no piece with such a character.
        """
        key = (left + 1) << 32 | right
        known = self._apart.get(key)
        if known is None:
            before = self._names[left] if left >= 0 else ""
            known = self._apart[key] = self._merge(before + piece) == [part for part in (before, piece) if part]
        return known

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost first, until none is left."""
        parts, score = list(text), self._score
        scores = [score.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score.get(parts[at - 1] + parts[at], _NEVER)
            if at < len(scores):
                scores[at] = score.get(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _as_bytes(self, character: str) -> bytes:
        return np.array([self._byte[b] for b in character.encode()], np.int32).tobytes()


@functools.lru_cache(maxsize=2)
def pieces(model: str) -> Pieces:
    """One set of pieces per worker process and model."""
    return Pieces(model)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace the text by ``piece_ids`` (array), ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding gives the text back, byte for byte;
    a text that itself holds the space mark does not come back.  A null or
    empty text has no pieces.  Input columns named like a result are replaced.
    """

    def run(found: list[bytes]) -> dict:
        own = pieces(model)
        packed = own.encode(found)
        ends = np.cumsum([0] + [len(p) // 4 for p in packed])
        flat = np.frombuffer(b"".join(packed), np.int32)
        return {
            "piece_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            "n_pieces": np.diff(ends),
            "restored": [own.decode(flat[a:b]) == t for a, b, t in zip(ends, ends[1:], found)],
        }

    return add_text_columns(docs, run, "piece_ids array<int>, n_pieces bigint, restored boolean", text)


def decode(encoded: DataFrame, model: str, pieces_column: str = "piece_ids", text: str = "text") -> DataFrame:
    """Replace piece numbers by the text they stand for; null gives an empty text."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def restore(column):
        own = pieces(model)
        return column.map(lambda ids: own.decode(np.asarray(ids if ids is not None else [], np.int64)).decode("utf-8", "replace"))

    rest = [name for name in encoded.columns if name.lower() not in (pieces_column.lower(), text.lower())]
    return encoded.select(*[encoded[f"`{name}`"] for name in rest], restore(encoded[f"`{pieces_column}`"]).alias(text))
