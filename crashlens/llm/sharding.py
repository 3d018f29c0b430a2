"""Stable placement of documents on shards through a shared lookup table.

Every shard has its own preference order over the slots of a prime-sized table, a permutation
that follows from two hashes of its name. The shards take turns: each claims the next free slot
on its list until the table is full. All shards end up with the same number of slots, give or
take one, and when a shard comes or goes most slots keep their owner. A document's key hashes to
a slot, and the slot names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.storage import documents

TABLE_SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the index in ``shards`` of its owner."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, each once")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be a prime not below the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    # A step below the prime table size visits every slot once, so each order is a permutation.
    wanted = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owners = [-1] * slots
    free = slots
    while free:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot] = shard
            wanted[shard] = (slot + step) % slots
            free -= 1
            if not free:
                break
    return owners


def assign_shards(
    docs: DataFrame, shards: Sequence[str], key: str = "doc_id", text: str = "text", slots: int = TABLE_SLOTS
) -> DataFrame:
    """``docs`` with the columns ``slot`` (long) and ``shard`` (string) added.

    Rows with the same key go to the same shard. A row without a key is placed by its text, so
    such rows spread out; without both it goes to one fixed shard. Input columns named ``slot``
    or ``shard`` are replaced. An empty table gives an empty result.
    """
    owners = slot_owners(shards, slots)
    # One row per slot: its size is set by the ``slots`` argument, never by the data.
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot long, shard string"
    )
    kept = [c for c in docs.columns if c not in ("slot", "shard")]
    place = F.xxhash64(key)
    if text in docs.columns:
        place = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(place)
    placed = docs.withColumn("slot", F.pmod(place, F.lit(slots)))
    return placed.select(*kept, "slot").join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def sharded_documents(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``."""
    return assign_shards(documents(spark, folder), shard_names(shards)).select("doc_id", "slot", "shard")
