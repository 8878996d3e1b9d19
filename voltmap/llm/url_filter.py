"""URL filters: allow and block rules, and boosted trees for URLs that no rule covers.

The trees judge lexical features of a URL: lengths, folder depth, share of digits,
entropy, number of parameters, and how often labelled URLs with the same host ending or
first folder were blocked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path, as in ``example.org/en/``."""

    prefix: str
    verdict: str


@dataclass(frozen=True)
class Settings:
    """``max_labelled`` bounds the labelled URLs that trees are trained on."""

    max_labelled: int = 20_000
    trees: int = 20
    depth: int = 4
    prior_urls: float = 5.0
    seed: int = 3


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits a host (or a parent domain) and path, as (prefix, verdict); else missing."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        domain, slash, folder = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + folder)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def endings(host: str, path: str) -> tuple[str, str, str]:
    """What suffix statistics are kept of: last host label, last two, and last label with first folder."""
    labels = host.split(".")
    return labels[-1], ".".join(labels[-2:]), f"{labels[-1]}/{path[1:].partition('/')[0]}/"


def lexical_features(url: str, host: str, path: str, blocked: dict[str, float], usual: float) -> list[float]:
    size = max(len(url), 1)
    entropy = -sum(n / size * log2(n / size) for n in Counter(url).values())
    query = url.partition("?")[2].partition("#")[0]
    return [len(url), len(host), len(path), path.count("/"), host.count("."), host.count("-"),
            sum(map(url.count, "0123456789")) / size, entropy, len([p for p in query.split("&") if p]),
            *(blocked.get(ending, usual) for ending in endings(host, path))]


def _features(blocked: dict[str, float], usual: float) -> Column:
    @F.pandas_udf("array<double>")
    def features(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([np.array(lexical_features(u or "", h, p, blocked, usual), float)
                          for u, h, p in zip(url, host, path)])

    return array_to_vector(features("url", "host", "path"))


class UrlModel:
    """Boosted trees with the suffix statistics they were trained on, or one verdict for all."""

    def __init__(self, labelled: DataFrame, settings: Settings = Settings()):
        """``labelled`` has url, host, path and verdict (allow or block); repeated rows count once.

        With labels of one kind only, that verdict holds for all URLs; without any, allow.
        """
        order = F.xxhash64(F.lit(settings.seed), "url")
        sample = stored(labelled.select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
                        .distinct().orderBy(order, "url").limit(settings.max_labelled), "labelled-urls")
        rows = sample.select("host", "path", "label").toPandas()  # at most max_labelled
        self.usual = float(rows["label"].mean()) if len(rows) else 0.0
        totals: dict[str, list[float]] = {}
        for host, path, label in rows.itertuples(index=False):
            for ending in endings(host, path):
                sums = totals.setdefault(ending, [0.0, 0.0])
                sums[0] += label
                sums[1] += 1
        self.blocked = {ending: (bad + settings.prior_urls * self.usual) / (n + settings.prior_urls)
                        for ending, (bad, n) in totals.items()}
        self.trees = None
        if 0 < self.usual < 1:
            trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=settings.seed)
            self.trees = trees.fit(sample.select("label", _features(self.blocked, self.usual).alias("features")))

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and more) with column ``verdict`` by the trees."""
        if self.trees is None:
            return urls.withColumn("verdict", F.lit("block" if self.usual else "allow"))
        judged = self.trees.transform(urls.withColumn("features", _features(self.blocked, self.usual)))
        return judged.select(*urls.columns, F.when(F.col("prediction") > 0, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], settings: Settings = Settings()) -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  URLs that rules decide are the labelled ones from
    which trees learn to judge the rest.  A missing url, or one without ``://``, has an
    empty host and path and is judged like any other.
    """
    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = UrlModel(ruled.where("rule IS NOT NULL").withColumn("verdict", F.col("rule.verdict")), settings)
    return model.judge(ruled).select(
        "page_id", "host", "path", F.col("rule.prefix").alias("rule"),
        F.coalesce("rule.verdict", "verdict").alias("verdict"))
