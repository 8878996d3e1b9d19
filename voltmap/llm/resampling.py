"""Importance resampling of raw text towards labelled good text.

Two generative models give every hashed word n-gram (single words and pairs) a
probability: one fitted on documents labelled good, one on the whole raw corpus.  A
document's importance weight is the ratio of the two; the documents to keep are drawn
without replacement in proportion to their weights by Gumbel top-k: add Gumbel noise
to each log weight and take the k largest sums.

The number drawn, k, is the number of documents whose own log weight passes the cut
that best separates labelled good from labelled bad documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import fresh_name, stored, uniform
from .selection import kth_largest

#: Words and runs of signs in lower-cased UTF-8; bytes beyond ASCII count as letters.
_TOKENS = re.compile(rb"[0-9a-z_\x80-\xff]+|[^\s0-9a-z_\x80-\xff]+")


@dataclass(frozen=True)
class Settings:
    """``max_labelled`` bounds the labelled documents that models are fitted on.

    ``buckets`` is the number of n-gram hashes.  Log weights are those of a passage of
    ``passage_ngrams`` n-grams like the document, so length alone doesn't decide.
    ``sample_size`` documents are drawn; by default, as many as resemble the good text.  A
    smaller sample is a random one, in which documents of higher weight are more frequent.
    """

    max_labelled: int = 20_000
    buckets: int = 10_000
    passage_ngrams: int = 100
    sample_size: int | None = None
    seed: int = 17


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """The hash buckets of a text's words and neighbouring word pairs, repeats included.

    All pairs of a word with itself share a bucket, so stuttering is one event to the
    models whatever the word.
    """
    tokens = _TOKENS.findall((text or "").lower().encode("utf-8", "replace"))
    single = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:] * np.uint64(0x85EBCA77) + np.uint64(1)
    pairs[single[:-1] == single[1:]] = 0
    return (np.concatenate([single, pairs ^ pairs >> np.uint64(29)]) % np.uint64(buckets)).astype(np.int64)


def _labelled(labels: DataFrame, settings: Settings) -> DataFrame:
    """At most ``max_labelled`` labelled documents: id, good, and whether held out of the fit."""
    each = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy(F.col("doc_id").alias("label_id"))
            .agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    order = F.xxhash64(F.lit(settings.seed), "label_id")
    return (each.select("label_id", ((F.col("quality") > 0) & (F.col("toxic") == 0)).alias("good"),
                        (F.col("quality") <= 0).alias("bad"), (F.pmod(order, F.lit(4)) == 0).alias("held_out"))
            .orderBy(order, "label_id").limit(settings.max_labelled))


def _count_ngrams(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of (text, target) rows: of all texts, and of those with ``target``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                found = np.bincount(ngram_buckets(text, buckets), minlength=buckets)
                totals[0] += found
                if target:
                    totals[1] += found
        bucket = np.arange(buckets)
        yield pd.DataFrame({"bucket": bucket, "raw": totals[0], "good": totals[1]})

    rows = (texts.mapInPandas(count, "bucket int, raw long, good long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas())
    raw, good = np.zeros(buckets), np.zeros(buckets)
    raw[rows["bucket"]], good[rows["bucket"]] = rows["raw"], rows["good"]
    return raw, good


def _best_cut(weights: pd.DataFrame) -> float | None:
    """The log weight that best tells good from bad; among equals the middle of the gap below the lowest good."""
    rows = weights.dropna(subset=["weight"]).sort_values("weight", ascending=False)
    good, bad = rows["good"].to_numpy(), rows["bad"].to_numpy()
    if not good.any() or not bad.any():
        return None
    value = rows["weight"].to_numpy()
    gain = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
    last = len(gain) - 1 - int(np.argmax(gain[::-1] >= gain.max() - 1e-12))
    return float(value[last] + value[last + 1]) / 2 if last + 1 < len(value) else float(value[last])


@dataclass(frozen=True)
class Resampler:
    """Fitted models: ``log_ratio`` by n-gram bucket, and the noisy log weight from which documents are kept."""

    log_ratio: np.ndarray
    settings: Settings
    threshold: float | None = None

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of each text; missing where a text has no words or signs."""
        ratio, settings = self.log_ratio, self.settings

        @F.pandas_udf("double")
        def weight(texts: pd.Series) -> pd.Series:
            found = (ngram_buckets(text, settings.buckets) for text in texts)
            return pd.Series([settings.passage_ngrams * ratio[b].mean() if len(b) else None for b in found],
                             dtype="float64")

        return weight(text)

    def noise(self, doc_id: Column) -> Column:
        return -F.log(-F.log(uniform(doc_id, seed=self.settings.seed)))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Resampler:
    """Fit both models over all of ``docs`` (doc_id, text) and draw the sample's threshold.

    ``labels`` has doc_id, quality (1 good, 0 bad) and toxic.  Without labelled good and
    bad documents there is nothing to separate and every text with words is kept.
    """
    labelled = stored(_labelled(labels, settings), "labelled")
    texts = docs.select("doc_id", "text")
    # At most max_labelled short rows.
    known = texts.join(F.broadcast(labelled), texts["doc_id"] == labelled["label_id"], "left")
    raw, good = _count_ngrams(
        known.select("text", (F.col("good") & ~F.col("held_out")).alias("target")), settings.buckets)
    ratio = np.log((good + 1) / (good + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())
    fitted = Resampler(ratio if good.any() else np.zeros(settings.buckets), settings)
    judged = texts.join(F.broadcast(labelled), texts["doc_id"] == labelled["label_id"]).where("held_out")
    cut = _best_cut(judged.select("good", "bad", fitted.log_weight(F.col("text")).alias("weight")).toPandas())
    if cut is None:
        return fitted
    weights = stored(texts.select("doc_id", fitted.log_weight(F.col("text")).alias("weight")), "weights")
    k = weights.where(F.col("weight") >= cut).count() if settings.sample_size is None else settings.sample_size
    noisy = weights.select((F.col("weight") + fitted.noise(F.col("doc_id"))).alias("noisy"))
    threshold = kth_largest(noisy, "noisy", k) if k else float("inf")
    return Resampler(ratio, settings, threshold)


def judge(docs: DataFrame, fitted: Resampler) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept`` (both replaced if already there).

    A text without words or signs has no weight and isn't kept.  Rows that repeat a
    doc_id and text share one weight and one draw, so they stay or go together.
    """
    weight, noise = F.col("log_weight"), fitted.noise(F.col("doc_id"))
    kept = (weight.isNotNull() if fitted.threshold is None
            else F.coalesce(weight + noise >= F.lit(fitted.threshold), F.lit(False)))
    return docs.withColumn("log_weight", fitted.log_weight(F.col("text"))).withColumn("kept", kept)


def resample(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` drawn towards the labelled good text, with their own columns only."""
    fitted = fit(docs, labels, settings)
    weight = fresh_name(docs, "importance_weight")
    noisy = F.col(weight) + fitted.noise(docs["doc_id"])
    rows = docs.withColumn(weight, fitted.log_weight(docs["text"])).where(F.col(weight).isNotNull())
    return (rows if fitted.threshold is None else rows.where(noisy >= F.lit(fitted.threshold))).drop(weight)
