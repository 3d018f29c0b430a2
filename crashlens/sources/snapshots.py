"""Several tables that change together: every change is a new version of the whole set.

A version is a folder ``version-<number>`` that holds all tables, as ``<table>.parquet``. It is written
under ``_staging/`` and appears by one rename, so readers see either all tables of a change or none. A run
that stops half-way leaves only a staging folder, which nothing reads; running it again starts from the
same version as before. Nothing is deleted: old versions stay for the owner's own retention policy.

One writer at a time may change a set; readers may read it at any time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.publish import child_names, path_exists, rename
from crashlens.sources.tables import CrashTables

_VERSION = re.compile(r"version-([0-9]+)")


def latest_version(spark: SparkSession, root: str) -> int:
    """The number of the newest version under ``root``; 0 if there is none."""
    found = (_VERSION.fullmatch(name) for name in child_names(spark, root))
    return max((int(match[1]) for match in found if match), default=0)


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version:06d}"


def read_version(spark: SparkSession, root: str, version: int | None = None) -> CrashTables:
    """The tables of one version, by default the newest."""
    number = version or latest_version(spark, root)
    if not number:
        raise FileNotFoundError(f"no tables are stored under {root}")
    return CrashTables(spark, folder=version_folder(root, number))


def publish_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], after: int) -> int:
    """Store ``tables`` as the version that follows ``after``, all at once; returns its number.

    Fails without a change if another writer has published that version in the meantime.
    """
    staged = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{staged}/{name}.parquet")
    target = version_folder(root, after + 1)
    if path_exists(spark, target):
        raise FileExistsError(f"{target} was published by another run")
    rename(spark, staged, target)
    return after + 1
