"""Running streaming queries to completion and storing running aggregates as changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from crashlens import schemas
from crashlens.sources.publish import path_exists, publish_once


def read_extract_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of one extract, read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> None:
    """Process everything that has arrived, in micro-batches, then stop.

    The same writer (same checkpoint folder) started again later picks up where this run ended.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def changelog_writer(target: str):
    """A ``foreachBatch`` function that stores the rows a micro-batch changed, under its batch id.

    Used with the ``update`` output mode: each micro-batch holds only the groups whose running
    value changed, with their new values, so the cost per batch follows the batch, not the whole
    state. The rows go to ``batch=<id>``, which appears only once complete (staged, then renamed);
    a batch replayed after a failure finds it there and stores nothing, so no copy is added. It is
    still computed, because the state of the running aggregate has to be committed.
    """
    root = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not publish_once(batch.sparkSession, f"{root}/batch={batch_id}", batch.write.parquet):
            batch.write.format("noop").mode("overwrite").save()

    return write


def latest_values(spark: SparkSession, target: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current value of every group: its row from the newest batch that changed it.

    One aggregation over the changelog, partitioned by the group keys. Before the first batch
    there are no groups, and the result is empty with the given ``schema``.
    """
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(target.rstrip("/"))
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def appended_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The table that a job appends to; it has no rows before the first file has arrived."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)
