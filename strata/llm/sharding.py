"""Placing documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming its best free slot, until the table is
full; a document goes to the shard that owns the slot its key hashes to. The
table is balanced to within one slot per shard, and adding or removing a shard
moves few documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column

TABLE_SIZE = 65537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that owns it.

    ``size`` must be prime, so that every stride visits all slots, and at least
    the number of shards, whose names must differ.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be prime")
    preference = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first = int.from_bytes(digest[:8], "big") % size
        stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        preference.append([first, stride])
    owner = [-1] * size
    free = size
    while free:
        for shard, turn in enumerate(preference):
            while owner[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % size
            owner[turn[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace any of these names.

    Equal keys share a shard. Rows without a key are dealt over all slots. The
    broadcast table has ``size`` rows, whatever the number of documents.
    """
    spark = docs.sparkSession
    owners = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
        "slot int, shard string")
    hashed = F.when(column(key).isNull(), F.monotonically_increasing_id()).otherwise(
        F.xxhash64(column(key)))
    slots = docs.select(*[column(c) for c in docs.columns if c.lower() not in ("slot", "shard")],
                        F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return slots.join(F.broadcast(owners), "slot").select(
        *[column(c) for c in slots.columns if c != "slot"], "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], key: str = "doc_id",
                 size: int = TABLE_SIZE, files_per_shard: int = 1) -> None:
    """Write ``docs`` as Parquet below ``path``, one folder per shard."""
    placed = assign_shards(docs, shards, key, size)
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    (placed.repartition(len(shards) * files_per_shard, "shard", part).drop("slot")
     .write.partitionBy("shard").parquet(path))
