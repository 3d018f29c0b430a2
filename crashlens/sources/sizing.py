"""Session settings sized from the input, for running the crash jobs at scale.

Spark's defaults (200 shuffle partitions, 128 MB file splits) suit neither a laptop nor a
thousand-executor cluster. ``recommended_settings`` derives the shuffle partition count from the
input size so that each partition of the largest shuffle stays near ``partition_bytes``, and
turns on adaptive execution so Spark coalesces small partitions and splits skewed ones at run
time. Apply the settings when building the session (the state-store provider must be set before
a streaming query first starts).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crashlens import schemas

DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the six extracts under ``folder``, from file metadata (no data read)."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in schemas.TABLE_NAMES]
    sizes = spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0]
    return int(sizes or 0)


# Upper bounds that keep shuffle bookkeeping tractable: every map task writes one block per
# reduce partition, so both counts must stay bounded however large the input grows.
MAX_SHUFFLE_PARTITIONS = 100_000
MAX_MAP_TASKS = 200_000


def recommended_settings(
    total_input_bytes: int, total_cores: int, partition_bytes: int = DEFAULT_PARTITION_BYTES
) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` task slots reading ``total_input_bytes``.

    Reduce partitions: about two per ``partition_bytes`` of input (Parquet expands when
    decompressed, while projections and map-side aggregation shrink what is shuffled), at least
    two waves of tasks, at most ``MAX_SHUFFLE_PARTITIONS``; adaptive execution coalesces the
    partitions a given job does not fill. File splits grow beyond ``partition_bytes`` when the
    input would otherwise need more than ``MAX_MAP_TASKS`` scan tasks.
    """
    wanted = math.ceil(2 * total_input_bytes / partition_bytes)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * total_cores, wanted))
    split = max(partition_bytes, math.ceil(total_input_bytes / MAX_MAP_TASKS))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
