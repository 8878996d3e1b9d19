"""Words of many texts as integer codes, so that tasks count and compare them as arrays.

A byte table folds each text: it lower-cases letters, turns separators into spaces and
separators that no phrase may cross into full stops.  Both are single bytes in UTF-8, so
all other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAK = b"."


def fold_table(spaces: Iterable[int], breaks: Iterable[int] = ()) -> bytes:
    """Byte table that lower-cases A-Z, and maps ``spaces`` to a space and ``breaks`` to a full stop."""
    table = bytearray(bytes(range(256)).lower())
    for byte in spaces:
        table[byte] = ord(" ")
    for byte in breaks:
        table[byte] = BREAK[0]
    return bytes(table)


class CodedWords(NamedTuple):
    """``words[codes[i]]`` is the i-th word; code ``end`` stands for each break and each text's end."""

    codes: np.ndarray
    words: pa.LargeStringArray
    end: int


def code_words(texts: Iterable[str | None], table: bytes) -> CodedWords:
    """The words of ``texts`` in order, with a break after each text; a missing text has none."""
    folded = [(text or "").encode("utf-8", "replace").translate(table) for text in texts]
    raw = (BREAK.join(folded) + BREAK).replace(BREAK, b" . ").strip()
    whole = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, len(raw)], np.int64)), pa.py_buffer(raw))
    coded = pc.ascii_split_whitespace(whole).values.dictionary_encode()
    end = pc.index(coded.dictionary, pa.scalar(BREAK.decode(), coded.dictionary.type)).as_py()
    return CodedWords(coded.indices.to_numpy(), coded.dictionary, end)


def text_groups(stream: Iterable[pa.RecordBatch], max_chars: int) -> Iterator[tuple[str, list[str]]]:
    """Texts of (key, text) batches by key, handed over whenever ``max_chars`` have been gathered."""
    waiting: dict[str, list[str]] = {}
    chars = 0
    for batch in stream:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                waiting.setdefault(key, []).append(text)
                chars += len(text)
            if chars >= max_chars:
                yield from waiting.items()
                waiting, chars = {}, 0
    yield from waiting.items()
