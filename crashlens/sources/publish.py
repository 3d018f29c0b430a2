"""Publishing report folders atomically, with a manifest that says what produced them.

A report is first written to a staging folder of its own run. Publishing then moves the folder
the readers use out of the way (into ``_superseded/<run>``) and renames the staged folder into
its place. Renames are metadata operations on the cluster's file system, so a reader sees the
old complete folder, briefly no folder, or the new complete folder, never a mix of two runs.
Nothing is deleted: superseded folders stay for the operators' own retention policy.

Each published folder carries ``_manifest/``, a one-row JSON table with the report id, its row
count and the signature of the input it was computed from. Spark ignores ``_``-prefixed entries
when reading the folder as CSV, so the manifest never shows up as data.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.sources.tables import CrashTables

MANIFEST = "_manifest"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating the target's parent folder first."""
    fs, src = _hadoop_path(spark, source)
    _, dst = _hadoop_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def write_manifest(spark: SparkSession, folder: str, report_id: int, rows: int, signature: str, run_id: str) -> None:
    """Write the one-row manifest of a staged report folder."""
    record = spark.createDataFrame(
        [(int(report_id), int(rows), signature, run_id)],
        "report_id int, rows bigint, input_signature string, run_id string",
    )
    record.coalesce(1).write.json(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """The manifest of a published folder, or None when the folder or its manifest is missing."""
    if not path_exists(spark, f"{folder}/{MANIFEST}/_SUCCESS"):
        return None
    rows = spark.read.schema(
        "report_id int, rows bigint, input_signature string, run_id string"
    ).json(f"{folder}/{MANIFEST}").collect()
    return rows[0].asDict() if len(rows) == 1 else None


def publish(spark: SparkSession, staged: str, target: str, superseded: str) -> None:
    """Swap a staged folder into ``target``; an existing ``target`` moves to ``superseded``."""
    if path_exists(spark, target):
        rename(spark, target, superseded)
    rename(spark, staged, target)


def side_folder(target: str, kind: str, run_id: str) -> str:
    """``{parent}/{kind}/{run}/{name}`` beside ``target``: where its staged or superseded copies go."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/{kind}/{run_id}/{name}"


def replace_folder(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Replace the folder ``target`` with what ``write`` stores, atomically and deleting nothing.

    ``write`` receives a new staging folder; the old ``target`` (if any) is moved to
    ``_superseded/<run>/`` beside it and the staged folder takes its place.
    """
    run_id = uuid.uuid4().hex[:12]
    staged = side_folder(target, "_staging", run_id)
    write(staged)
    publish(spark, staged, target.rstrip("/"), side_folder(target, "_superseded", run_id))


def publish_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Create the folder ``target`` from what ``write`` stores, unless it already exists.

    Folders appear only by rename, so an existing one is complete: writing the same content again
    (a replayed streaming batch) is skipped, which makes the write idempotent. Returns whether
    ``write`` was called.
    """
    if path_exists(spark, target):
        return False
    staged = side_folder(target, "_staging", uuid.uuid4().hex[:12])
    write(staged)
    if not path_exists(spark, target):
        rename(spark, staged, target)
    return True


def _files_signature(spark: SparkSession, path: str) -> str:
    """The files under ``path`` by name, size and time of change; no data is read."""
    fs, hpath = _hadoop_path(spark, path)
    found = fs.listFiles(hpath, True)
    lines = []
    while found.hasNext():
        status = found.next()
        lines.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return f"files={len(lines)};list={hashlib.sha256(chr(10).join(sorted(lines)).encode()).hexdigest()}"


def _rows_signature(df: DataFrame) -> str:
    """The number of rows and a sum of their 64-bit hashes, whatever their order.

    The hash of a row passes over NULL, so each column also says whether it is NULL: a value that moves to
    an empty column next to it changes the row.
    """
    cells = [cell for name in df.columns for cell in (df[f"`{name}`"], df[f"`{name}`"].isNull())]
    rows, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells).cast("decimal(38,0)"))).first()
    return f"rows={rows};hash={total}"


def input_signature(tables: CrashTables) -> str:
    """A fingerprint of the input tables, to tell whether stored results are still current.

    Tables in a folder are known by their files. DataFrames that were given are known by their rows, since
    a filtered or doubled table may read the same files.
    """
    parts = []
    for name in schemas.TABLE_NAMES:
        path = tables.path(name)
        found = _files_signature(tables.spark, path) if path else _rows_signature(tables.table(name))
        parts.append(f"{name}:{found}")
    return " ".join(parts)
