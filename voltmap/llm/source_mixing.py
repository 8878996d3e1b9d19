"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a weight; together they share a word budget.  What a source can't give
within its limit of repeats goes to the others by weight.  A source whose target
exceeds its size is first taken whole, as often as it fits; the rest is a sample:
each document draws an exponential key scaled by its quality weight (Efraimidis and
Spirakis), and documents are taken in order of their keys until the words add up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import fresh_name, stored, uniform

_SPACES = b"\t\n\v\f\r "
#: ASCII without its letters; bytes beyond ASCII count as letters.
_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())


@dataclass(frozen=True)
class Mix:
    """``weights`` go round the sources in code point order, a missing source last.

    ``share`` of all words is taken in total, and of no source more than ``max_repeats``
    times its words.  ``slices`` cuts a source's key order into parts that are summed
    apart, so that no task holds a whole source.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_repeats: float = 2.0
    slices: int = 1024
    seed: int = 5


def share_out(sizes: Sequence[int], mix: Mix = Mix()) -> list[float]:
    """The target of each source: the budget by weight, the excess over any limit shared again."""
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    limits = [mix.max_repeats * size for size in sizes]
    targets = [0.0] * len(sizes)
    left, open_ = mix.share * sum(sizes), [i for i, limit in enumerate(limits) if limit > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= limits[i]]
        for i in full or open_:
            targets[i] = float(limits[i] if full else left * weights[i] / total)
        left -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def text_measures(text: Column) -> Column:
    """A struct for each whole text: its size in words, and its quality weight within its source.

    The weight is the share of letters among visible bytes, so text full of signs and
    digits is drawn later than prose.  A missing text has no words.
    """

    @F.pandas_udf("size long, weight double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in ((text or "").encode() for text in texts):
            visible, letters = len(data.translate(None, _SPACES)), len(data.translate(None, _NOT_LETTERS))
            rows.append((len(data.split()), max(letters / max(visible, 1), 0.01)))
        return pd.DataFrame(rows, columns=["size", "weight"])

    return measure(text)


def draw_key(doc_id: Column, size: Column, weight: Column, mix: Mix) -> Column:
    """The exponential key of each document; a heavier one tends to come earlier."""
    return -F.log(uniform(doc_id, size, seed=mix.seed)) / weight


def _slice(key: Column, mix: Mix) -> Column:
    return F.floor((F.lit(1.0) - F.exp(-key)) * mix.slices)


def plan_sources(sized: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """One row for each source of ``sized`` (source, size, key): how much of it to take.

    Columns of_source, source_size, target, rounds (times it is taken whole) and last_key
    (the sample takes documents up to this key).  The document on which the budget ends
    is taken if that brings the source nearer to its target.
    """
    spark = sized.sparkSession
    # A few rows for each source: sources are the named collections a corpus is put together from.
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    ordered = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    plans = []
    for row, target in zip(ordered, share_out([r["size"] for r in ordered], mix)):
        rounds = int(target // row["size"]) if row["size"] else 0
        plans.append((row["source"], row["size"], target, rounds, target - rounds * row["size"]))
    plan = spark.createDataFrame(
        plans, "of_source string, source_size long, target double, rounds long, budget double")
    same = F.col("source").eqNullSafe(F.col("of_source"))

    # Words before each slice of a source, from at most ``slices`` sums a source.
    sums = sized.groupBy("source", _slice(F.col("key"), mix).alias("slice")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (sums.withColumn("after", F.sum("words").over(upto)).join(F.broadcast(plan), same)
            .where("after - words <= budget").groupBy("of_source", "budget")
            .agg(F.max(F.struct("slice", (F.col("after") - F.col("words")).alias("before"))).alias("last")))
    # Only the slice in which a budget ends is put in order.
    inside = sized.join(F.broadcast(ends), same & (_slice(F.col("key"), mix) == F.col("last.slice")))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    last = (inside.select("of_source", "key", "budget", "size", (reached + F.col("last.before")).alias("reached"))
            .groupBy("of_source").agg(
                F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("budget"), F.col("key"))).alias("in_slice"),
                F.min("key").alias("first")))
    last = last.select(F.col("of_source").alias("name"),
                       F.coalesce("in_slice", F.col("first") - F.lit(1e-12)).alias("last_key"))
    return stored(plan.join(last, F.col("of_source").eqNullSafe(F.col("name")), "left").select(
        "of_source", "source_size", "target", "rounds",
        F.when(F.col("budget") > 0, F.coalesce("last_key", F.lit(-1.0))).otherwise(-1.0).alias("last_key")),
        "source-plan")


def measured(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """doc_id, source, size in words and draw key of every row, stored."""
    sized = docs.select("doc_id", "source", text_measures(F.col("text")).alias("found")).select("doc_id", "source", "found.*")
    return stored(sized.select("doc_id", "source", "size", draw_key(
        F.col("doc_id"), F.col("size"), F.col("weight"), mix).alias("key")), "sizes")


def copies_taken(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Columns doc_id, source, size, source_size, target and copies for every row of ``docs``.

    ``copies`` is how often the mix takes the document: once for each whole round of its
    source, once more if the sample reaches it.  A missing source is a source; a missing
    text has no words.  Rows that repeat a doc_id and size are taken together.
    """
    sized = measured(docs, mix)
    plan = plan_sources(sized, mix)
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("rounds") + (F.col("key") <= F.col("last_key")).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The rows of ``docs`` the mix takes, each as often as it is taken, with their own columns only."""
    plan = plan_sources(measured(docs, mix), mix)
    names = {c: fresh_name(docs, f"mix_{c}") for c in ("of_source", "rounds", "last_key")}
    plan = plan.select(*[F.col(c).alias(name) for c, name in names.items()])
    found = text_measures(docs["text"])
    sampled = draw_key(docs["doc_id"], found["size"], found["weight"], mix) <= F.col(names["last_key"])
    copies = (F.col(names["rounds"]) + sampled.cast("long")).cast("int")
    copy = fresh_name(docs, "mix_copy")
    return (docs.join(F.broadcast(plan), docs["source"].eqNullSafe(F.col(names["of_source"])))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*[docs[c] for c in docs.columns]))
