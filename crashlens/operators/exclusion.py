"""Leaving out the rows of a large table whose key is on a list, or has no partner in another table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A list of up to this many keys is sent to every task.
FEW_KEYS = 1_000_000
#: Longer lists are first looked up in bitmaps of 8 KB, at most this many.
MOST_BITMAPS = 1 << 13
_BITMAP_BITS = 1 << 15
#: Bits for each key, as long as there are enough bitmaps: one in so many other keys is then taken for a listed one.
_KEY_BITS = 32
#: Partners are looked up in bitmaps for this many keys, 16 MB in all. More keys fit, but more rows without a partner then stay.
PARTNER_KEYS = 1 << 21


def _may_be_listed(listed: DataFrame, keys: int) -> Callable[[DataFrame], DataFrame]:
    """A function that adds the column ``_listed``: false for rows that are surely not among ``listed``."""
    (key,) = listed.columns
    bitmaps = min(MOST_BITMAPS, -(-keys * _KEY_BITS // _BITMAP_BITS))
    number = F.pmod(F.xxhash64(key), F.lit(bitmaps)).alias("_number")
    place = F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(_BITMAP_BITS))
    marks = listed.select(number, place.alias("_place")).groupBy("_number").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    # As an array of 32-bit words, a bitmap is looked up where it is; binary values are copied for every row.
    places = F.sequence(F.lit(0), F.lit(_BITMAP_BITS // 32 - 1))
    words = marks.select(
        "_number",
        F.transform(places, lambda i: F.conv(F.hex(F.substring("_bits", i * 4 + 1, F.lit(4))), 16, 10).cast("bigint")).alias("_words"),
    )
    # The first byte of a word holds its highest bits.
    bit = (place % 32).cast("int").bitwiseXOR(F.lit(24))
    marked = F.coalesce(F.getbit(F.get("_words", F.shiftright(place, 5).cast("int")), bit) == 1, F.lit(False)).alias("_listed")
    return lambda df: df.withColumn("_number", number).join(F.broadcast(words), "_number", "left").select(*df.columns, marked)


def without_listed(listed: DataFrame, few: int = FEW_KEYS) -> Callable[[DataFrame], DataFrame]:
    """A function that leaves out the rows of a table whose key is among ``listed``.

    ``listed`` has the key as its only column and is read several times, so store it beforehand. Rows without
    a key stay, and repeated rows stay as often as they occur.

    Only rows that may be on the list are sent through a join. A bitmap over the hashes of the keys, of bounded
    size however long the list is, tells which rows are surely not on it; those stay where they are.
    """
    (key,) = listed.columns
    keys = listed.count()
    if keys <= few:
        return lambda df: df.join(F.broadcast(listed), key, "left_anti").select(*df.columns)
    mark = _may_be_listed(listed, keys)

    def left(df: DataFrame) -> DataFrame:
        looked_up = mark(df)
        maybe = looked_up.where("_listed").select(*df.columns)
        return looked_up.where("NOT _listed").select(*df.columns).union(maybe.join(listed, key, "left_anti").select(*df.columns))

    return left


def with_partners(df: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``partners``, and a few others.

    Put this before an inner join with ``partners`` that few rows of ``df`` survive: the others then never
    cross the network. The join's result is the same, as only rows that surely have no partner are left out.
    """
    listed = partners.select(key)
    if df.schema[key].dataType != listed.schema[key].dataType:
        # The same number has another hash in another type.
        return df
    return _may_be_listed(listed, PARTNER_KEYS)(df).where("_listed").select(*df.columns)
