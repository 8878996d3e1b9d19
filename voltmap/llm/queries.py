"""The operators applied to whole tables of an input folder, one function per table job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_pairs, collocations, decontamination, line_labels, near_duplicates, resampling, shard_table,
               source_mixing, token_files, url_filter, whitening)
from .url_filter import Rule
from ..session import scratch_path
from ..sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both per document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.round_trip(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log importance weight and whether the sample keeps it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return resampling.judge(docs, resampling.fit(docs, _table(spark, folder, "labels"))).drop("text")


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, sign and repetition counts of every document, and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    field = line_labels.fit(docs, _table(spark, folder, "labels"))
    found = docs.select("doc_id", line_labels.verdict(F.col("text"), field).alias("found"))
    return found.select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's target, and the words of it that the mix takes."""
    found = source_mixing.copies_taken(_table(spark, folder, "documents"))
    return found.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


#: Hosts and folders that are allowed or blocked whatever the trees say.
URL_RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
             Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def shard_placement(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """Write all documents to shard folders; from the folders, each document's table slot and shard."""
    path = scratch_path(spark, "shards")
    placed = shard_table.place(_table(spark, folder, "documents"), ["doc_id"], [f"shard-{n:04d}" for n in range(shards)])
    shard_table.write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", "slot", "shard")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shard files; from the files, each document's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_index(spark, path)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most, over all documents."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many lie in passages of benchmark items, and a digest of those items."""
    found = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                          _table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's coordinates along the eight main components, each with variance 1."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
