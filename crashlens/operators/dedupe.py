"""Removing repeated rows of extracts whose key identifies the row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """One row per key, keeping ``columns`` alongside it.

    Valid where rows equal in the key are copies (the unit and person extracts promise this), so
    the distinct rows of the projection are one per key. Projecting first keeps the shuffle
    narrow. Rows are dealt out by their key before they are compared: nearly all of them differ, so a
    task that looked for copies in its part of the input would hold that whole part in memory and drop
    next to nothing. A plain ``distinct`` groups on the columns themselves and is planned as a hash
    aggregate; ``dropDuplicates(key)`` would instead carry the other columns through a ``first``
    aggregate, which Spark runs as a slower sort-based aggregate when they are text.
    """
    cols = list(dict.fromkeys([*key, *columns]))
    return df.select(*cols).repartition(*key).distinct()
