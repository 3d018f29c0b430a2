"""Intermediate tables, written to the shared scratch folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.workspace import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor can read, so a lost executor costs a
    task, not the steps before it, and nothing upstream runs twice.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")
