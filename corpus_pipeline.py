"""A corpus of documents made ready for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written as
Parquet and read again as the ``docs`` of the next one. All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import benchmark_overlap, language, mixing, near_copies, sharding
from crashlens.llm.storage import documents, stored

SHARDS = 256


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out texts whose language can't be told, such as those without any letter."""
    model = language.learn_languages(docs, language.vocabulary_path())
    return language.known_language(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that contain an item of the benchmark."""
    return benchmark_overlap.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return mixing.mixed_copies(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard that each document goes to."""
    return sharding.assign_shards(docs, sharding.shard_names(SHARDS))


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
