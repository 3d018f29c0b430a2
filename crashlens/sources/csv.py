"""Headed CSV at the edges: reading extracts, and writing and reading report folders.

Extracts arrive as headed, comma-separated files. ``read_crash_csv`` binds columns by header name
(never by position), reads every field as text and converts only the declared numeric columns,
so sentinel text, zip codes with leading zeros, ages and times stay exactly as written and a bad
number becomes NULL instead of failing the load. ``read_csv_inferred`` offers the type-guessing
read as well, for exploring a file.

Reports are written as a folder of headed CSV part files. Quotes are doubled inside quoted
values (RFC 4180), so other tools read the files too.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.sources.publish import replace_folder

# Options shared by every CSV read and write: a header line, RFC 4180 quoting.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}
# Files whose first lines are fetched at the same time.
HEADER_READERS = 16


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder, guessing each column's type from its contents.

    Guessing costs an extra pass over the data and can turn zip codes into numbers (dropping
    leading zeros); use ``read_crash_csv`` to load extracts for analysis. ``multi_line`` is as in ``read_text_csv``.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
    return reader.option("multiLine", str(multi_line).lower()).csv(path)


def _first_line(spark: SparkSession, uri: str) -> str | None:
    """The first line of one file, decompressed if its name says so; None for an empty file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        content = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine()
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a CSV folder by their first line. Only the beginning of each file is read."""
    uris = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda uri: _first_line(spark, uri), uris))
    files: dict[str, list[str]] = {}
    for uri, header in zip(uris, headers):
        if header is not None:
            name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(uri))
            files.setdefault(header, []).append(name.toString())
    return files


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder with every column as text; an empty field is NULL.

    ``multi_line`` allows quoted values that span lines; set it to false for very large single
    files whose values never do, so Spark can split them across tasks. Files of a folder may order
    their columns differently: each is read by its own header.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    files = files_by_header(spark, path)
    if len(files) < 2:
        return reader.csv(path)
    parts = [reader.csv(files[header]) for header in sorted(files)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def type_by_header(df: DataFrame, table: str) -> DataFrame:
    """Bind a text-typed extract to its declared schema by column name.

    Declared columns come first, in declared order and converted to their types (text that is not
    an integer becomes NULL); columns the table does not declare follow as text, in file order.
    """
    present = set(df.columns)
    declared = [name for name, _ in schemas.COLUMNS[table] if name in present]
    extras = [c for c in df.columns if schemas.declared_type(table, c) is None]
    typed = []
    for name in declared:
        sql_type = schemas.declared_type(table, name)
        column = F.col(f"`{name}`")
        typed.append((column if sql_type == "string" else column.try_cast(sql_type)).alias(name))
    return df.select(*typed, *[F.col(f"`{c}`").alias(c) for c in extras])


def read_crash_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read one crash extract from headed CSV into its declared types (see ``type_by_header``)."""
    return type_by_header(read_text_csv(spark, path, multi_line), table)


def csv_crash_tables(spark: SparkSession, csv_paths: Mapping[str, str], multi_line: bool = True):
    """The crash extracts read straight from headed CSV, typed by header, as a ``CrashTables``.

    Nothing is read until an analysis runs; each analysis then parses the CSV again, so convert
    with ``load_crash_tables`` when the same extracts feed many analyses.
    """
    from crashlens.sources.tables import CrashTables

    return CrashTables(
        spark, frames={table: read_crash_csv(spark, path, table, multi_line) for table, path in csv_paths.items()}
    )


def load_crash_tables(
    spark: SparkSession, csv_paths: Mapping[str, str], output_root: str, multi_line: bool = True
) -> DataFrame:
    """Load the crash extracts from headed CSV and store each as a typed Parquet table.

    ``csv_paths`` maps table names to CSV files or folders. Each table is written to
    ``{output_root}/{table}.parquet``, the layout every analysis reads; a table already there is
    replaced atomically and moved aside, not deleted (see ``publish.replace_folder``). Returns the
    number of rows loaded per table, read back from the stored tables.
    """
    root = output_root.rstrip("/")
    counts = []
    for table, path in csv_paths.items():
        target = f"{root}/{table}.parquet"
        typed = read_crash_csv(spark, path, table, multi_line)
        replace_folder(spark, target, typed.write.parquet)
        counts.append(
            spark.read.parquet(target).agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of headed CSV files at ``path`` (which must not exist).

    Values containing commas, quotes or line breaks are quoted; leading and trailing blanks
    (spaces, tabs) are trimmed, as Spark's CSV writer does; NULL is an empty field. An empty
    table still gets a header-only file.
    """
    df.write.options(**CSV_OPTIONS).csv(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files at ``path``, replacing what the folder held.

    The new files are written beside the folder first and then swapped in; the earlier content
    is moved to ``_superseded/`` next to it, never mixed with the new files and never deleted.
    """
    replace_folder(df.sparkSession, path, lambda staged: write_csv_folder(df, staged))


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder back, every column as text. Empty text and NULL stay apart."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue="\u0001", emptyValue="").csv(path)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV report folder at ``path`` and return the folder read back."""
    write_csv_report(df, path)
    return read_csv_report(spark, path)
