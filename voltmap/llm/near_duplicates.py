"""Near-duplicate documents: SimHash fingerprints linked through the anchors of a covering code.

A fingerprint is cut into three blocks.  Two fingerprints that differ in up to four
bits differ in up to two bits over the best two of the three blocks, so each pair of
blocks is searched with a threshold of two.

The anchors are the words of the binary Golay code: every block value lies within
three bits (the covering radius) of one of them.  A fingerprint is copied to every
anchor within the covering radius plus the threshold.  Of two fingerprints within the
threshold, the first's nearest anchor is then also one of the second's, so both meet
there and are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import fresh_name, stored

_LENGTH, _RADIUS = 23, 3
#: Generator polynomial of the binary Golay code, x^11+x^9+x^7+x^6+x^5+x+1.
_GENERATOR = 0b101011100011
#: First bit and width of the three blocks of a fingerprint.
_BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Differing bits over the best two of three blocks, by differing bits over all three.
_MAX_BITS = 4
_BLOCK_BITS = 2 * _MAX_BITS // 3


@dataclass(frozen=True)
class Settings:
    """Words in a shingle, and the most bits in which linked fingerprints differ (up to 4)."""

    shingle: int = 4
    max_bits: int = 4
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.max_bits <= _MAX_BITS:
            raise ValueError(f"max_bits must lie between 0 and {_MAX_BITS}")


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str, shingle: int, seed: int) -> int:
    """Bits that are set in over half of the text's shingle hashes; zero for a text without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    data = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    begins = [0, *(ends[:n - 1] + 1).tolist()]
    until = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], seed) for a, b in zip(begins, until)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        ones += np.unpackbits(hashes[at:at + 8192, None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, settings: Settings = Settings()) -> Column:
    """The fingerprint of each whole text as a 64-bit integer (its highest bit is the sign)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(text or "", settings.shingle, settings.seed) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: zero for anchors only."""
    words = words.copy()
    for bit in range(_LENGTH - 1, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << bit - 11, 0)
    return words


@cache
def _patterns() -> list[tuple[np.ndarray, np.ndarray]]:
    """For 0, 1 and 2 bits beyond the radius: differences to anchors, grouped by syndrome, and group borders."""
    words = np.arange(1 << _LENGTH, dtype=np.int64)
    weight = np.bitwise_count(words)
    found = []
    for extra in range(_BLOCK_BITS + 1):
        near = words[weight <= _RADIUS] if not extra else words[weight == _RADIUS + extra]
        syndrome = _syndrome(near)
        order = np.argsort(syndrome, kind="stable")
        found.append((near[order], np.searchsorted(syndrome[order], np.arange(2049))))
    return found


def _near_anchors(block: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors at exactly ``extra`` bits beyond the radius (within it for 0)."""
    differences, borders = _patterns()[extra]
    syndrome = _syndrome(block)
    counts = borders[syndrome + 1] - borders[syndrome]
    row = np.repeat(np.arange(len(block)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, block[row] ^ differences[borders[syndrome][row] + within]


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchor numbers and fingerprints, one entry for every anchor a fingerprint is copied to."""
    blocks = [(prints >> first & (1 << width) - 1).astype(np.int64) for first, width in _BLOCKS]
    for number, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        for extra_i in range(_BLOCK_BITS + 1):
            row, left = _near_anchors(blocks[i], extra_i)
            for extra_j in range(_BLOCK_BITS + 1 - extra_i):
                at, right = _near_anchors(blocks[j][row], extra_j)
                yield number << 46 | left[at] << 23 | right, prints[row[at]]


def link_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one anchor which comparisons connect, a star a component.

    Grows one component at a time and compares its newest members with what is left
    over, so a large group of near copies is used up in a few steps.
    """
    left = prints
    while len(left) > 1:
        root, newest, left = left[:1], left[:1], left[1:]
        while len(newest) and len(left):
            now = max(1, 2_000_000 // len(left))
            near = (np.bitwise_count(newest[:now, None] ^ left) <= max_bits).any(0)
            if near.any():
                yield left[near], np.repeat(root, near.sum())
            newest, left = np.concatenate([newest[now:], left[near]]), left[~near]


def link_anchors(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints that share an anchor; rows sorted by anchor."""
    found = []
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begins, len(keys)))
    for size in range(2, 7):  # most groups are this small: compare all of one size together
        group = begins[sizes == size]
        for i in range(size - 1):
            for j in range(i + 1, size):
                a, b = prints[group + i], prints[group + j]
                near = np.bitwise_count(a ^ b) <= max_bits
                found.append((a[near], b[near]))
    for begin, size in zip(begins[sizes > 6].tolist(), sizes[sizes > 6].tolist()):
        found.extend(link_group(prints[begin:begin + size], max_bits))
    if not found:
        return np.zeros((0, 2), np.uint64)
    pairs = np.stack([np.concatenate(side) for side in zip(*found)], axis=1)
    return np.unique(pairs, axis=0)


def linked_prints(prints: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``print`` within ``max_bits``."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 5_000):
                for keys, found in anchors(values[at:at + 5_000]):
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found.view(np.int64))],
                                                     names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            found = link_anchors(keys[:upto], prints[:upto], settings.max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(keys) >= 300_000 and keys[0] != keys[-1]:  # the last anchor may go on in the next batch
                upto = int(np.searchsorted(keys, keys[-1]))
                yield links(upto)
                keys, prints = keys[upto:], prints[upto:]
        if len(keys):
            yield links(len(keys))

    copies = prints.select("print").mapInArrow(copy, "anchor long, print long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def _grouped(docs: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, print) of all documents, and (print, first_id, component, component_id) of all fingerprints."""
    found = stored(docs.select("doc_id", fingerprint(docs["text"], settings).alias("print")), "prints")
    distinct = stored(found.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    nodes = connected_components(linked_prints(distinct, settings))
    named = stored(distinct.join(nodes, distinct["print"] == nodes["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")), "components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found, named.join(smallest, "component").select("print", "first_id", "component", "component_id")


def group_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits.  Texts without words, missing ones included, have fingerprint zero
    and link like any other.  Rows with a missing doc_id take part in linking; the
    component_id is missing only if no row of the component has a doc_id.
    """
    found, groups = _grouped(docs, settings)
    return found.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest doc_id, with its own columns only.

    Of the group's rows that repeat this doc_id one stays; different texts that share a
    doc_id but not a group all stay.  A group in which no row has a doc_id keeps one of
    its rows.
    """
    found, groups = _grouped(docs, settings)
    lead, key = fresh_name(docs, "lead_id"), fresh_name(docs, "group_key")
    # One doc_id and fingerprint for each group.
    leads = stored(groups.where("first_id = component_id").groupBy("component", F.col("component_id").alias(lead))
                   .agg(F.min("print").alias(key))
                   .join(found.groupBy("doc_id").count(), F.col(lead) == F.col("doc_id"))
                   .select(lead, key, "count"), "leads")
    once, repeated = leads.where("count = 1").select(lead), leads.where("count > 1").select(lead, key)
    kept = docs.join(once, docs["doc_id"] == F.col(lead), "left_semi")
    if not repeated.isEmpty():
        rows = docs.join(repeated, docs["doc_id"] == F.col(lead), "left_semi")
        rows = rows.withColumn(key, fingerprint(rows["text"], settings))
        same = (rows["doc_id"] == repeated[lead]) & (rows[key] == repeated[key])
        kept = kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key))
    nameless = groups.where("component_id IS NULL").select(F.col("print").alias(lead), F.col("component").alias(key))
    if not nameless.isEmpty():
        rows = docs.where(docs["doc_id"].isNull())
        kept = kept.unionByName(rows.join(nameless, fingerprint(rows["text"], settings) == F.col(lead))
                                .dropDuplicates([key]).drop(lead, key))
    return kept
