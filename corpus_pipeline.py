"""A corpus prepared for training, from raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder), works on all that the stage before it kept,
and is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltmap.llm import byte_pairs, line_labels, near_duplicates, resampling, source_mixing
from voltmap.llm.frames import stored
from voltmap.llm.queries import tokenizer_file
from voltmap.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards labelled good text doesn't draw."""
    return resampling.resample(docs, spark.read.parquet(table_path(folder, "labels")))


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate lines.

    Boilerplate is learned from all raw documents, as few labelled bad ones are left in ``docs``.
    """
    return line_labels.keep_content(docs, spark.read.parquet(table_path(folder, "labels")),
                                    examples=spark.read.parquet(table_path(folder, "documents")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source as often as its weight asks for; a document can occur twice."""
    return source_mixing.mix_sources(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text."""
    return byte_pairs.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the last one's rows."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
