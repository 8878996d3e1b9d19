"""Placement of rows on shards through a lookup table that the shards fill in turns.

The table has a prime number of slots.  Every shard has its own order of preference over
all slots; the shards take turns claiming their next free slot until none is left, so
each gets an equal part.  A key's hash names a slot and the slot names the shard.  When a
shard is added or removed, few keys move besides its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import fresh_name

#: A prime, well over a hundred times the number of shards in use.
SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    seeds = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(seed[:8]) % slots for seed in seeds]
    step = [int.from_bytes(seed[8:]) % (slots - 1) + 1 for seed in seeds]
    table, left = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                return table


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (name), replacing columns of these names.

    Equal keys share a shard.  Missing keys hash like any other value.  The table that is
    broadcast has ``slots`` short rows whatever the input's size.
    """
    at = fresh_name(rows, "table_slot")
    name = fresh_name(rows, "table_shard")
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, slots))], f"{at} long, {name} string")
    slot = F.pmod(F.xxhash64(*[rows[k] for k in keys]), F.lit(slots))
    found = rows.join(F.broadcast(table), slot == F.col(at))
    kept = [rows[c] for c in rows.columns if c.lower() not in ("slot", "shard")]
    return found.select(*kept, F.col(at).alias("slot"), F.col(name).alias("shard"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write placed rows to one folder a shard, a large shard as several files.

    Rows of a shard are brought together first, or every task would write a file for each shard.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
