"""Token ids in shard files, each a wavelet matrix that can be searched without unpacking.

A wavelet matrix keeps one bit of every token a level, highest bit first, and sorts the
tokens by that bit (order kept otherwise) before the next level.  With running counts of
set bits it finds the token at any position, counts a token in any range, and finds its
n-th occurrence, in one step a level.  A shard is one compressed Parquet file with a
single row: the bit planes, their running counts, and where each document ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .pieces import SPLIT_PATTERN, PieceEncoder

#: Bits between two running counts.
_BLOCK = 512
_SHARD = ("shard string, tokens long, levels int, zeros array<long>, planes binary, counts binary, "
          "doc_ids array<long>, ends array<long>")


class WaveletMatrix:
    """A sequence of ids below ``2 ** levels``."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, counts: np.ndarray):
        self.size, self.zeros, self.planes, self.counts = size, zeros, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        width = (len(ids) // _BLOCK + 1) * _BLOCK // 8
        planes = np.zeros((levels, width), np.uint8)
        zeros = np.zeros(levels, np.int64)
        size = len(ids)
        for level in range(levels):
            packed = np.packbits(ids & ids.dtype.type(1 << levels - 1 - level), bitorder="little")
            planes[level, :len(packed)] = packed
            low, high = (pa.array(ids).filter(pa.Array.from_buffers(pa.bool_(), size, [None, pa.py_buffer(mask)])).to_numpy()
                         for mask in (~packed, packed))
            zeros[level] = len(low)
            ids = np.concatenate([low, high])
        ones = np.bitwise_count(planes.view("<u8")).reshape(levels, -1, _BLOCK // 64).sum(2, np.int64)
        counts = (np.cumsum(ones, axis=1) - ones).astype("<u4")
        return cls(size, zeros, planes, counts)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at >> 3]) >> (at & 7) & 1

    def _ones(self, level: int, at: int) -> int:
        """Set bits before position ``at`` of a plane."""
        block = at // _BLOCK
        begin = block * _BLOCK // 8
        whole = self.planes[level, begin:at >> 3]
        rest = int(self.planes[level, at >> 3]) & (1 << (at & 7)) - 1 if at & 7 else 0
        return int(self.counts[level, block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def access(self, at: int) -> int:
        """The token at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level, zeros in enumerate(self.zeros.tolist()):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros.tolist()):
            first, last = self._ones(level, begin), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                begin, end = zeros + first, zeros + last
            else:
                begin, end = begin - first, end - last
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in positions ``begin`` to ``end`` (not included)."""
        if token >> len(self.zeros):
            return 0
        begin, end = self._range(token, begin, self.size if end is None else end)
        return end - begin

    def find(self, token: int, nth: int = 0) -> int | None:
        """The position of the ``nth`` occurrence of ``token``, counted from zero; None if there are fewer."""
        if nth >= self.count(token):
            return None
        at = self._range(token, 0, 0)[0] + nth
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            wanted = at - int(self.zeros[level]) if bit else at
            low, high = 0, self.size  # the smallest end with more than ``wanted`` such bits before it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1) if middle + 1 < self.size else self.size - int(self.zeros[level])
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            back = np.empty_like(ids)
            zeros = self.zeros[level]
            back[~bits] = ids[:zeros]
            back[bits] = ids[zeros:] | kind(1 << len(self.zeros) - 1 - level)
            ids = back
        return ids


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Bytes that print stand for themselves; the others get characters from 256 on.
    """
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


@cache
def _encoder(tokenizer_path: str) -> tuple[PieceEncoder, int]:
    """The piece encoder of one tokenizer file, and the bits its ids need; kept between tasks.

    The tokenizer's model encodes each distinct word once; names of special tokens in a
    text are ordinary text.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    tokenize, shown = tokenizer.model.tokenize, byte_characters()
    id_bytes = [number.to_bytes(4, "little") for number in range(tokenizer.get_vocab_size())]

    def word_ids(word: str) -> bytes:
        return b"".join([id_bytes[token.id] for token in tokenize(word.encode().decode("latin-1").translate(shown))])

    encoder = PieceEncoder(SPLIT_PATTERN, lambda words: map(word_ids, words), max_pieces=300_000, max_chars=4_000_000)
    return encoder, int(tokenizer.get_vocab_size() - 1).bit_length()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      shard_tokens: int = 4_000_000) -> None:
    """Write the token ids of ``docs`` (doc_id, text) in ascending order of doc_id, one file a shard.

    Every document, also one with a missing or empty text, ends with ``end_id``.  Rows without
    a doc_id come first.  A shard ends with the document that brings it to ``shard_tokens``.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, levels = _encoder(tokenizer_path)
        end = np.array([end_id], np.int32)
        ids, names, ends, total, number = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), levels)
            return pa.RecordBatch.from_pylist([{
                "shard": f"{TaskContext.get().partitionId():08d}-{number:06d}", "tokens": total, "levels": levels,
                "zeros": matrix.zeros.tolist(), "planes": matrix.planes.tobytes(), "counts": matrix.counts.tobytes(),
                "doc_ids": names, "ends": ends}], schema=schema)

        schema = pa.schema([("shard", pa.string()), ("tokens", pa.int64()), ("levels", pa.int32()),
                            ("zeros", pa.list_(pa.int64())), ("planes", pa.binary()), ("counts", pa.binary()),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += [encoded, end]
                total += len(encoded) + 1
                names.append(doc_id)
                ends.append(total)
                if total >= shard_tokens:
                    yield shard()
                    ids, names, ends, total, number = [], [], [], 0, number + 1
        if names:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SHARD).write.partitionBy("shard").option("compression", "zstd").parquet(path)


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard file."""
    levels = row["levels"]
    return WaveletMatrix(row["tokens"], np.array(row["zeros"]), np.frombuffer(row["planes"], np.uint8).reshape(levels, -1),
                         np.frombuffer(row["counts"], "<u4").reshape(levels, -1))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """From the shard files: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it; the checksum covers the document's
    ids, its end id included, as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens = open_shard(row).tokens().astype("<u4")
                begins = [0, *row["ends"][:-1]]
                sums = [crc32(tokens[a:b]) for a, b in zip(begins, row["ends"])]
                size = len(begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * size), pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()),
                     pa.array(np.diff([0, *row["ends"]]), pa.int64()), pa.array(sums, pa.int64())],
                    names=["shard", "doc_id", "begin", "n_tokens", "ids_crc32"])

    files = _files(spark, path)
    # One short row for each shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(F.col("shard").alias("of"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    found = files.mapInArrow(documents, "shard string, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), F.col("shard") == F.col("of")).select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
