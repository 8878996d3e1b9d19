"""Encoding of whole texts by way of their distinct split pieces.

Byte-level BPE never lets a token run across the border of two matches of the split
pattern.  Natural text repeats its pieces so often that only a small share of it is ever
encoded: the distinct pieces of a group of texts, less those remembered from earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

#: Published split pattern of the byte-level vocabularies: contractions, words,
#: numbers, other visible runs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


class Memory(dict):
    """Results by key, of which at most two generations of about ``size`` are kept.

    When one is full the older one is dropped, so keys in use stay and memory is bounded
    whatever the corpus holds; that changes only the speed.
    """

    def __init__(self, size: int):
        super().__init__()
        self._size = size
        self._older: dict = {}

    def missing(self, wanted: Iterable) -> list:
        """Those of ``wanted`` that must be added; the others are then sure to be there."""
        if len(self) > self._size:
            self._older = dict(self)
            self.clear()
        new = []
        for key in wanted:
            if key not in self:
                if (found := self._older.get(key)) is None:
                    new.append(key)
                else:
                    self[key] = found
        return new


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """One list of ids per id string."""
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    values = np.frombuffer(b"".join(encoded), "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


class PieceEncoder:
    """Encodes texts piece by piece and remembers about ``max_pieces`` encoded pieces a generation.

    ``encode_pieces`` turns a list of distinct matches of the split ``pattern`` into one
    little-endian unsigned 32-bit id string each.  ``max_chars`` bounds the text that is
    split at once.
    """

    def __init__(self, pattern: str, encode_pieces: Callable[[list[str]], Iterable[bytes]],
                 max_pieces: int = 150_000, max_chars: int = 2_000_000):
        self._encode_pieces = encode_pieces
        self._split = regex.compile(pattern).findall
        self._known = Memory(max_pieces)
        self._max_chars = max_chars

    def _encode_group(self, texts: list[str]) -> pa.ListArray:
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += self._split(text)
            ends.append(len(pieces))
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self._known.missing(distinct)
        self._known.update(zip(new, self._encode_pieces(new)))
        ids = id_lists([self._known[piece] for piece in distinct]).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def encode_groups(self, texts: Iterable[str | None]) -> Iterator[pa.ListArray]:
        """The ids of each whole text, in one array a group of texts; none for a missing text."""
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= self._max_chars:
                yield self._encode_group(group)
                group, chars = [], 0
        yield self._encode_group(group)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text; none for a missing text."""
        for found in self.encode_groups(texts):
            ids = found.values.to_numpy()
            yield from (ids[a:b] for a, b in pairwise(found.offsets.to_pylist()))
