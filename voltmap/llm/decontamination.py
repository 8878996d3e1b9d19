"""Benchmark decontamination: find passages of benchmark items in documents.

A prefix-filtered set join over word shingles (two neighbouring words).  An item is cut into
windows of ten words.  A document contains a window only if it has all of the window's
shingles, so one of them is enough to look for: the rarest one over all documents.
Where that shingle occurs, its place in the window fixes where the window would start;
positions that leave the document are dropped, and the rest is compared word by word.

Windows are held against all documents in blocks of bounded size, which go to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import stored
from .word_codes import code_words, fold_table

#: Words hold digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TABLE = fold_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Document columns that the search adds.
RESULTS = ("n_words", "hits", "items")
_HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``size`` words (all words of a shorter item) with the items that hold them."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
    cut = F.expr(f"transform(sequence(1, greatest(size(words) - {size - 1}, 1)), i -> slice(words, i, {size}))")
    return (words.where(F.size("words") > 0).select("item_id", F.explode(cut).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


class _Index(NamedTuple):
    """A block of windows: one row of word numbers for each (-1 beyond its end), and their shingles.

    A shingle is the number ``first * len(vocabulary) + second``, or ``-1 - word`` for a window of one word.
    ``shingles`` are sorted; ``at[i]`` are the shingles of window i by position (-1 beyond its end).
    """

    vocabulary: pa.Array
    windows: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    at: np.ndarray
    item_lists: pa.Array

    @classmethod
    def of(cls, windows: pa.Table, size: int) -> _Index:
        lists = windows["words"].combine_chunks()
        coded = lists.flatten().cast(pa.large_string()).dictionary_encode()
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        rows = np.full((len(lengths), size), -1, np.int64)
        rows[np.arange(size) < lengths[:, None]] = coded.indices.to_numpy()
        first, second = rows, np.append(rows[:, 1:], np.full((len(rows), 1), -1), axis=1)
        keys = first * len(coded.dictionary) + second
        inside = second >= 0
        alone = lengths == 1
        keys[alone, 0], inside[alone, 0] = -1 - rows[alone, 0], True
        shingles = np.unique(keys[inside])
        return cls(coded.dictionary, rows, lengths, shingles,
                   np.where(inside, np.searchsorted(shingles, keys), -1), windows["items"].combine_chunks())

    def numbers(self, texts: list[str | None]) -> np.ndarray:
        """Word numbers of the texts one after another; -1 for other words, -2 after each text."""
        coded = code_words(texts, _TABLE)
        number = pc.index_in(coded.words, self.vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        number[coded.end] = -2
        return number[coded.codes]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a shingle of the block starts, and which one."""
        at = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
        keys = words[at] * len(self.vocabulary) + words[at + 1]
        if len(self.shingles) and self.shingles[0] < 0:
            single = np.flatnonzero(words >= 0)
            at, keys = np.append(at, single), np.append(keys, -1 - words[single])
        place = np.searchsorted(self.shingles, keys)
        known = place < len(self.shingles)
        known[known] = self.shingles[place[known]] == keys[known]
        return at[known], place[known]


def _groups(texts: list[str | None], max_chars: int) -> Iterator[slice]:
    start = chars = 0
    for i, text in enumerate(texts, start=1):
        chars += len(text or "")
        if chars >= max_chars or i == len(texts):
            yield slice(start, i)
            start, chars = i, 0


def _shingle_counts(docs: DataFrame, index: _Index, max_chars: int) -> np.ndarray:
    """How often each shingle of the block occurs in all documents."""
    def count(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.shingles), np.int64)
        for batch in stream:
            texts = batch.column(0).to_pylist()
            for group in _groups(texts, max_chars):
                total += np.bincount(index.occurrences(index.numbers(texts[group]))[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["shingle", "n"])

    counts = np.zeros(len(index.shingles), np.int64)
    for row in docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
            F.sum("n").alias("n")).collect():
        counts[row["shingle"]] = row["n"]
    return counts


class _Matcher:
    """Finds the windows of a block in texts by their rarest shingles."""

    def __init__(self, index: _Index, counts: np.ndarray):
        self._index = index
        rarity = np.where(index.at >= 0, np.append(counts, 0)[index.at], np.iinfo(np.int64).max)
        self._offset = rarity.argmin(axis=1) if len(rarity) else np.zeros(0, np.int64)
        prefix = index.at[np.arange(len(rarity)), self._offset]
        self._windows = np.argsort(prefix, kind="stable")
        self._edges = np.searchsorted(prefix[self._windows], np.arange(len(index.shingles) + 1))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of windows in the word numbers, and which windows."""
        at, shingle = self._index.occurrences(words)
        first, several = self._edges[shingle], np.diff(self._edges)[shingle]
        at, first = np.repeat(at, several), np.repeat(first, several)
        within = np.arange(len(at)) - np.repeat(np.cumsum(several) - several, several)
        window = self._windows[first + within]
        start = at - self._offset[window]
        length = self._index.lengths[window]
        fits = (start >= 0) & (start + length <= len(words))
        start, window, length = start[fits], window[fits], length[fits]
        for k in range(self._index.windows.shape[1]):
            same = (k >= length) | (words[np.minimum(start + k, len(words) - 1)] == self._index.windows[window, k])
            start, window, length = start[same], window[same], length[same]
        return start, window


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges that touch or overlap as one."""
    out: list[dict[str, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(stop, out[-1]["stop"])
        else:
            out.append({"start": start, "stop": stop})
    return out


def _with_matches(docs: DataFrame, matcher: _Matcher, index: _Index, max_chars: int) -> DataFrame:
    """``docs`` with the passages of one block added to those in its result columns."""
    text, results = docs.columns.index("text"), [docs.columns.index(c) for c in RESULTS]

    def match(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = batch.column(text).to_pylist()
            for group in _groups(texts, max_chars):
                part = batch.slice(group.start, group.stop - group.start)
                words = index.numbers(texts[group])
                ends = np.flatnonzero(words == -2)
                begins = np.append(0, ends[:-1] + 1)
                start, window = matcher.find(words)
                row = np.searchsorted(ends, start)
                hits, items = (part.column(i).to_pylist() for i in results[1:])
                order = np.argsort(row, kind="stable")
                rows, first = np.unique(row[order], return_index=True)
                for r, mine in zip(rows.tolist(), np.split(order, first[1:])):
                    spans = [(h["start"], h["stop"]) for h in hits[r]]
                    begin = start[mine] - begins[r]
                    spans += zip(begin.tolist(), (begin + index.lengths[window[mine]]).tolist())
                    hits[r] = _merged(spans)
                    found = index.item_lists.take(pa.array(np.unique(window[mine]))).flatten().to_pylist()
                    items[r] = sorted({*items[r], *found})
                columns = part.columns
                for i, values in zip(results, (ends - begins, hits, items)):
                    columns[i] = pa.array(values, columns[i].type)
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(match, docs.schema)


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, block_size: int = 100_000,
                  max_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with the passages of ``size`` words that they share with ``items`` (item_id, text).

    Adds ``n_words``; ``hits``, the ranges of words that lie in a shared passage; and
    ``items``, the sorted ids of the items that the passages come from.  Input columns of these
    names are replaced.  A-Z are lower-cased.  An item of fewer words is one passage.

    A missing or empty text has no words, and such an item none to look for.  Repeated
    documents are judged one by one, repeated items count as one, and an item without an id has
    its words marked but isn't listed.  ``block_size`` windows are searched for at a time;
    more of them take more passes.
    """
    windows = stored(item_windows(items, size), "windows")
    blocks = max(1, -(-windows.count() // block_size))
    id_type = items.schema["item_id"].dataType
    found = docs.select(*[docs[c] for c in docs.columns if c.lower() not in RESULTS]).withColumns({
        "n_words": F.lit(None).cast("long"), "hits": F.array().cast(_HITS),
        "items": F.array().cast(T.ArrayType(id_type))})
    for block in range(blocks):
        if block:
            found = stored(found, "passages")
        index = _Index.of(windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow(), size)
        found = _with_matches(found, _Matcher(index, _shingle_counts(docs, index, max_chars)), index, max_chars)
    return found
