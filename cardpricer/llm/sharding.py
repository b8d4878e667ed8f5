"""Place rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming its next free slot, until the
table is full. Every shard then owns nearly the same number of slots, and when
the number of shards changes, most slots keep their owner. A row's key hashes
to a slot; the broadcast table names the shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_table(shards: int, slots: int) -> list[int]:
    """The owner of each slot. ``slots`` must be prime, so that every order visits all slots."""
    if not 0 < shards <= slots or slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number, and at least as many as shards")
    at, step = [], []
    for shard in range(shards):
        drawn = int.from_bytes(blake2b(str(shard).encode(), digest_size=16).digest())
        at.append(drawn % slots)
        step.append(drawn // slots % (slots - 1) + 1)
    owners = [-1] * slots
    for turn in range(slots):
        shard = turn % shards
        while owners[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owners[at[shard]] = shard
    return owners


def place(df: DataFrame, *keys: str, shards: int = 256, slots: int = 65_537) -> DataFrame:
    """Add ``slot`` and ``shard``, chosen by the values of the key columns.

    Equal keys share a shard, null keys too; choose a key that is nearly
    unique, such as the row's id, for even shards. Columns already called
    ``slot`` or ``shard`` are replaced.
    """
    owners = " ".join(map(str, fill_table(shards, slots)))
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), " ")).alias("slot", "shard"))
    table = table.withColumn("shard", F.col("shard").cast("int"))
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*df.drop("slot", "shard").columns, "slot", "shard")
