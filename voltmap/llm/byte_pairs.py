"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

A rank file lists the byte strings a vocabulary knows, each with its rank (its id).
Every executor task opens an in-memory DuckDB database with the table of all
merges (two tokens that join into a third).  Distinct split pieces become rows; a
recursive query takes a row per token position, joins neighbouring tokens with the
merges, and contracts each piece's leftmost pair of lowest rank until no pair is
left.  Decoding joins token positions with the vocabulary and concatenates their
bytes in order.

Inside the query a sequence of tokens is a string with one character per token, so
a contraction is a plain `replace`.  All occurrences of the lowest pair are
replaced at once, left to right, which gives the same ids as one at a time
because a merged token only takes part in pairs of higher rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .frames import fresh_name
from .pieces import SPLIT_PATTERN, PieceEncoder

#: Contract pieces(w, s) until no neighbouring tokens of any piece can be merged.
#: A merge's code orders by rank; its low halves name the two characters that join.
ENCODE_SQL = """
WITH RECURSIVE contracted(w, s, ended) AS (
    SELECT w, s, false FROM pieces
    UNION ALL
    SELECT w,
           CASE WHEN lowest IS NULL THEN s
                ELSE replace(s, chr(((lowest >> 16) & 65535)::INT) || chr((lowest & 65535)::INT),
                             chr((lowest >> 32)::INT)) END,
           lowest IS NULL
    FROM (
        SELECT w, any_value(s) AS s, min(m.code) AS lowest
        FROM (
            SELECT w, s, unnest(tokens) || unnest(tokens[2:]) AS pair
            FROM (SELECT w, s, string_split(s, '') AS tokens FROM contracted WHERE NOT ended)
        ) AS positions
        LEFT JOIN merges AS m ON m.pair = positions.pair
        GROUP BY w)
)
SELECT w, s FROM contracted WHERE ended
"""

#: The bytes of the token at every position p, in order.
DECODE_SQL = """
SELECT v.piece
FROM positions JOIN vocabulary AS v ON v.id = positions.id
ORDER BY p
"""

#: Token ids are shifted by this much to become characters of a query string; the
#: highest character stays below the surrogates, which strings can't hold.
_FIRST_CHARACTER = 256
_MAX_RANK = 0xD800 - _FIRST_CHARACTER - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file (base64 piece, space, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank)
                for piece, rank in (line.split() for line in lines if line.strip())}


class ByteCodec:
    """Encodes and decodes text by one rank file, in an in-memory database of its own.

    ``batch`` bounds the pieces of one recursive query.
    """

    def __init__(self, rank_path: str, batch: int = 10_000):
        self._ranks = read_ranks(rank_path)
        if max(self._ranks.values()) > _MAX_RANK:
            raise ValueError(f"ranks above {_MAX_RANK} are not supported")
        self._batch = batch
        self._of_byte = [chr(self._ranks[bytes([b])] + _FIRST_CHARACTER) for b in range(256)]
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._load("merges", self._merges())
        self._load("vocabulary", pa.table({"id": pa.array(self._ranks.values(), pa.int32()),
                                           "piece": pa.array(self._ranks.keys(), pa.binary())}))
        self._encoder = PieceEncoder(SPLIT_PATTERN, self._encode_pieces)

    def _load(self, name: str, rows: pa.Table) -> None:
        self._db.register("rows_in", rows)
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
        self._db.unregister("rows_in")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self._db.register(name, rows)
        try:
            return self._db.sql(sql).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _merges(self) -> pa.Table:
        """Every pair of tokens that joins into a third, with the third's rank first in its code."""
        pairs, codes = [], []
        for piece, rank in self._ranks.items():
            for cut in range(1, len(piece)):
                left, right = self._ranks.get(piece[:cut]), self._ranks.get(piece[cut:])
                if left is not None and right is not None:
                    left, right = left + _FIRST_CHARACTER, right + _FIRST_CHARACTER
                    pairs.append(chr(left) + chr(right))
                    codes.append((rank + _FIRST_CHARACTER) << 32 | left << 16 | right)
        return pa.table({"pair": pairs, "code": pa.array(codes, pa.int64())})

    def _contract(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The split pieces, in any order, each with its ids."""
        found = self._query(ENCODE_SQL, "pieces", pa.table({
            "w": pa.array(range(len(words)), pa.int32()),
            "s": [word.encode().decode("latin-1").translate(self._of_byte) for word in words]}))
        tokens = found["s"].to_numpy().tolist()
        ids = np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4") - np.uint32(_FIRST_CHARACTER)
        ids = ids.astype("<u4").tobytes()
        at = 0
        for w, length in zip(found["w"].to_numpy().tolist(), map(len, tokens)):
            yield words[w], ids[at:at + 4 * length]
            at += 4 * length

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of split pieces; one that is a token of its own needs no merges."""
        for words in batched(pieces, self._batch):
            ranks = [self._ranks.get(word.encode()) for word in words]
            merged = dict(self._contract([word for word, rank in zip(words, ranks) if rank is None]))
            yield from (merged[word] if rank is None else rank.to_bytes(4, "little") for word, rank in zip(words, ranks))

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """The ids of each whole text; none for a missing text."""
        return pa.concat_arrays(list(self._encoder.encode_groups(texts)))

    def decode(self, lists: pa.ListArray, batch: int = 1_000_000) -> pa.BinaryArray:
        """The bytes of each list of ids; none for a missing list."""
        ids = lists.flatten()
        pieces = [pa.array([], pa.binary())]
        for at in range(0, len(ids), batch):
            part = ids[at:at + batch]
            found = self._query(DECODE_SQL, "positions", pa.table({"p": np.arange(len(part), dtype=np.int32), "id": part}))
            if len(found) < len(part):
                raise ValueError("an id is not in the vocabulary")
            pieces += found["piece"].chunks
        ends = np.cumsum(np.append(0, pc.list_value_length(lists).fill_null(0).to_numpy()), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(pieces)), b"")


@cache
def codec(rank_path: str) -> ByteCodec:
    """One codec a Python worker, kept between its tasks."""
    return ByteCodec(rank_path)


def _parts(batch: pa.RecordBatch, at: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts that hold about ``size`` bytes or list entries in column ``at``, so that few are worked on at once."""
    column = batch.column(at)
    lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    group = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    yield from (batch.slice(a, b - a) for a, b in pairwise(edges) if a < b)


def _with_columns(df: DataFrame, source: str, targets: dict[str, T.DataType], make) -> DataFrame:
    """``df`` with columns ``targets``, which ``make`` returns for a codec-ready array of column ``source``."""
    replaced = {target.lower() for target in targets}
    kept = [c for c in df.columns if c.lower() not in replaced]
    plain = fresh_name(df, "source_column")
    shown = df.select(*[df[c] for c in kept], df[source].alias(plain))

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(_parts(whole, len(kept)) for whole in stream):
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, *make(batch.column(len(kept)))], names=[*kept, *targets])

    schema = T.StructType([*[shown.schema[c] for c in kept], *[T.StructField(*target) for target in targets.items()]])
    return shown.mapInArrow(batches, schema)


def encode(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with a list column ``ids``: the token ids of each whole ``text``.

    No special tokens are added or recognised.  A missing or empty text has an empty
    list; a column already called ``ids`` is replaced; all rows and other columns
    stay as they are.  ``rank_path`` must be readable on every executor.
    """
    return _with_columns(df, text, {ids: T.ArrayType(T.IntegerType())}, lambda texts: [codec(rank_path).encode(texts.to_pylist())])


def decode(df: DataFrame, rank_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``df`` with a binary column ``data``: the bytes that each list of ``ids`` stands for.

    Ids of one text give exactly its UTF-8 bytes.  A missing or empty list gives no
    bytes; an id outside the vocabulary fails the job.
    """
    return _with_columns(df, ids, {data: T.BinaryType()}, lambda lists: [codec(rank_path).decode(lists)])


def round_trip(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids", data: str = "decoded") -> DataFrame:
    """:func:`encode`, then :func:`decode`, in one pass: to verify a corpus with one codec a task."""
    def make(texts: pa.Array) -> list[pa.Array]:
        encoded = codec(rank_path).encode(texts.to_pylist())
        return [encoded, codec(rank_path).decode(encoded)]

    return _with_columns(df, text, {ids: T.ArrayType(T.IntegerType()), data: T.BinaryType()}, make)
