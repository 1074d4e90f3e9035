"""Sharding by a lookup table that the shards fill in turns.

Each shard has its own permutation of the slots of a prime-sized table and
claims its next free slot when its turn comes.  All shards get as many slots,
give or take one, and adding a shard moves few documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, so that every step walks through the whole table


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that owns it."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"between 1 and {slots} shards are needed")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    digest = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digest]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digest]
    owner, free = [-1] * slots, slots
    while free:
        for k in range(len(shards)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name of ``shards``) to every row.

    The place follows from the key alone: equal keys, repeated rows and null
    keys each share a shard.  The table has ``slots`` rows at any data size, so
    it is broadcast.  Existing columns of these names are replaced.
    """
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, slot_table(shards, slots)))), ",")
    table = (docs.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
             .select("_slot", F.get(names, F.col("_owner").cast("int")).alias("shard")))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).drop("_slot")
