"""Session sizing from the input size."""

from __future__ import annotations

import os

from crashlens import schemas
from crashlens.sources.sizing import input_bytes, recommended_settings


def test_input_bytes_is_the_sum_of_file_sizes(spark, sf0001):
    want = 0
    for name in schemas.TABLE_NAMES:
        path = f"{sf0001}/{name}.parquet"
        want += sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs) \
            if os.path.isdir(path) else os.path.getsize(path)
    assert input_bytes(spark, sf0001) == want


def test_partition_count_follows_input_and_cores():
    tb = 1024 ** 4
    big = recommended_settings(100 * tb, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert 100 * tb / int(big["spark.sql.files.maxPartitionBytes"]) <= 200_000
    mid = recommended_settings(tb, 2000)
    assert int(mid["spark.sql.shuffle.partitions"]) == 16_384
    small = recommended_settings(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert small["spark.sql.adaptive.enabled"] == "true"
