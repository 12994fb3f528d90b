"""Sharding by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. When shards are
added, rows move only to the new shards, and only as many as are needed to keep the distribution even.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from quotemill.llm.frames import unwrap_doc
from quotemill.operators.ordering import with_group_row_number

# The multiplier of the paper's linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Keys jump forward until out of range, about ln(num_shards) times."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shard = (shard[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard[active_indices] = next_shard[in_range]
    return shard


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to a shard from 0 to ``num_shards - 1``. Null is a valid key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based row number within the shard when ordered by key.

    Slots come from a range-partitioned sort, so no task holds a whole shard. Rows with the same key, including null,
    go to the same shard and get consecutive slots in arbitrary order; nulls sort first. Text and other columns are
    preserved and do not affect the assignment. Empty input returns an empty DataFrame.
    """
    sharded = docs.select(
        shard_for_key(key, num_shards).alias("shard"),
        col(key).alias("key"),
        struct("*").alias("doc"),
    )
    return unwrap_doc(
        with_group_row_number(sharded, ["shard"], ["key"]),
        shard="shard",
        slot="place - 1",
    )


def find_shard_moves(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.filter("shard <> new_shard")


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write `assign_shards` output as Parquet, partitioned by ``shard``. ``output_dir`` must not already exist."""
    assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
