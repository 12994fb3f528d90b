from collections import Counter

import numpy as np
import pytest

from quotemill.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    with_clashing_columns,
)


def reference_shard_for_key(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    assert jump_hash(keys, shards).tolist() == [
        reference_shard_for_key(key % 2**64, shards) for key in keys.tolist()
    ]


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    move_counts = (
        find_shard_moves(spark.range(100_000).toDF("doc_id"), 40, 42)
        .groupBy("new_shard")
        .count()
    )
    assert dict(move_counts.collect()) == pytest.approx(
        {40: 100_000 / 42, 41: 100_000 / 42}, rel=0.08
    )


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_contiguous_in_id_order_and_shard_is_independent_of_other_rows(spark):
    docs = spark.range(3000).toDF("doc_id")
    assignments = by_id(assign_shards(docs, 3))
    shard_sizes = Counter()
    for row in assignments:
        assert row["slot"] == shard_sizes[row["shard"]]
        shard_sizes[row["shard"]] += 1
    assert [
        row["shard"] for row in by_id(assign_shards(docs.filter("doc_id < 50"), 3))
    ] == [row["shard"] for row in assignments[:50]]


def test_round_trip_handles_edge_case_texts_duplicate_keys_and_column_collisions(
    spark, tmp_path
):
    docs = with_clashing_columns(
        make_corpus_df(spark, EDGE_CASE_TEXTS * 2, ids=[None, 7] * len(EDGE_CASE_TEXTS))
    )
    write_shards(docs, str(tmp_path / "shards"), 1000)
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(output_df.drop("shard", "slot").collect()) == Counter(
        docs.drop("shard", "slot").collect()
    )
    assert output_df.select("doc_id", "shard").distinct().count() == 2
    assert sorted(row.slot for row in output_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS))] * 2
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_corpus_df(spark, []), 0)
