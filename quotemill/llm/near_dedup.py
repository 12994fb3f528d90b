"""Near-duplicate document detection using b-bit MinHash.

1. Sketch every text in one pass. Documents with identical shingle sets are linked to their first occurrence, and only
   that one continues to the search.
2. Sets that share an LSH bucket are *candidates*. Large buckets mostly hold pages from one template, so members with
   too many exclusive shingles to match any other member are pruned.
3. Connected components of candidates form *neighbourhoods*, computed from one edge per bucket member. They are
   partitioned into blocks of bounded size, keeping the members of a bucket adjacent.
4. Each task processes a *tile* of one or two blocks. It estimates each candidate pair's similarity from the packed
   signatures, verifies likely matches on the full sets, skips already connected pairs, and emits a spanning forest.

Candidate pairs are never materialized. A neighbourhood with many blocks is first processed as a chain of overlapping
tiles, which connects most of it in linear time. Only members still outside their bucket's largest component are then
compared with the rest of that bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, greatest

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.llm.batches import (
    matrix_to_list_column,
    list_column_to_matrix,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from quotemill.llm.components import EDGE_SCHEMA, components, resolve_duplicates
from quotemill.llm.frames import (
    bloom_filter_join,
    wrap_with_row_id,
    lookup_join,
    salted_lookup_join,
    with_running_total,
)
from quotemill.llm.sketches import MinHash, compute_shingle_sets
from quotemill.session import Materializer, materialize, working_tables

# Approximate load per block; a tile holds up to two blocks. A member's load is its shingle count plus a fixed overhead,
# which bounds both the shingles and the members in a block.
MAX_BLOCK_LOAD = 500_000
MEMBER_LOAD = 1_000

# At this bucket size and above, counting shingles is cheaper than comparing all pairs.
LARGE_BUCKET_SIZE = 16
SHINGLES_PER_TASK = 250_000

# Approximate maximum number of members of one bucket that a task assigns to tiles.
PARTY_SIZE = 10_000


@dataclass(frozen=True)
class _NearDuplicateMatcher:
    """Defines the similarity criterion and finds near duplicates within a tile."""

    shingle_words: int
    threshold: Fraction
    minhash: MinHash

    def is_similar[T: (int, np.ndarray, Column)](self, overlap: T, size_sum: T) -> T:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for texts in iter_text_chunks(tile["text"].chunks)
            for shingles in compute_shingle_sets(texts, self.shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # A shingle exclusive to one document counts towards its set size but cannot be in any intersection.
        shared_ids = [
            ids[doc_freqs[ids] > 1]
            for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]
        n_shared = np.array([len(ids) for ids in shared_ids])
        buckets = list_column_to_matrix(tile["buckets"])
        signatures = list_column_to_matrix(tile["signature"]).view(np.uint64)
        min_estimate = self.minhash.least_estimate(float(self.threshold))
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        shingle_mask = np.zeros(len(doc_freqs), bool)
        for member in range(1, len(shingle_sets)):
            max_overlap = np.minimum(n_shared[:member], n_shared[member])
            can_match = self.is_similar(max_overlap, sizes[:member] + sizes[member])
            candidates = np.flatnonzero(can_match & (labels[:member] != labels[member]))
            candidates = candidates[
                (buckets[candidates] == buckets[member]).any(axis=1)
            ]
            candidates = candidates[
                self.minhash.estimate(signatures[candidates], signatures[member])
                >= min_estimate
            ]
            shingle_mask[shared_ids[member]] = True
            for candidate in candidates.tolist():
                if labels[candidate] != labels[member] and self.is_similar(
                    np.count_nonzero(shingle_mask[shared_ids[candidate]]),
                    sizes[member] + sizes[candidate],
                ):
                    labels[labels == labels[member]] = labels[candidate]
            shingle_mask[shared_ids[member]] = False
        nodes, first_indices = np.unique(initial_labels, return_index=True)
        return pa.table({"node": nodes, "parent": labels[first_indices]}).filter(
            nodes != labels[first_indices]
        )


def _compute_sketches(df: DataFrame, matcher: _NearDuplicateMatcher) -> DataFrame:
    @arrow_udf(
        "n_shingles bigint, high bigint, low bigint, buckets array<bigint>, signature array<bigint>"
    )
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            shingle_sets = compute_shingle_sets(texts, matcher.shingle_words)
            fingerprints, buckets, signatures = (
                part.view(np.int64) for part in matcher.minhash.sketch(shingle_sets)
            )
            yield pa.StructArray.from_arrays(
                [
                    list(map(len, shingle_sets)),
                    *fingerprints.T,
                    matrix_to_list_column(buckets),
                    matrix_to_list_column(signatures),
                ],
                ["n_shingles", "high", "low", "buckets", "signature"],
            )

    return df.select(
        "row", "doc.doc_id", sketch_texts("doc.text").alias("sketch")
    ).select("row", "doc_id", "sketch.*")


def _find_edges_in_tiles(
    df: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    matcher: _NearDuplicateMatcher,
    store: Materializer,
) -> DataFrame:
    """Replicate each member and its text to its ``tiles``, and find the edges that connect different components."""
    member_sketches = sketches.select("row", "buckets", "signature").join(
        members.select("row", "component", "tiles"), "row"
    )
    texts = bloom_filter_join(
        df.select("row", "doc.text"), store(member_sketches), ["row"]
    )
    tile_members = texts.selectExpr(
        "explode(tiles) AS tile", "component", "buckets", "signature", "text"
    )
    return store(
        tile_members.groupBy("tile").applyInArrow(
            lambda tile: matcher.spanning_links(tile), EDGE_SCHEMA
        )
    )


def _link_to_first_row(
    df: DataFrame, keys: list[str], store: Materializer
) -> DataFrame:
    """Link each row to the first one with the same ``keys``."""
    first_rows = store(
        df.groupBy(*keys)
        .agg(*aliased_columns(parent="min(row)", times="count(*)"))
        .filter("times > 1")
    )
    return (
        salted_lookup_join(df, first_rows, keys, "times")
        .filter("row > parent")
        .selectExpr("row AS node", "parent")
    )


def _merge_shingle_counts(held: pa.Table) -> pa.Table:
    """Aggregate by ``shingle``, taking the minimum ``row`` and summing the document counts (``holders``)."""
    aggregated = held.group_by("shingle", use_threads=False).aggregate(
        [("row", "min"), ("holders", "sum")]
    )
    return aggregated.rename_columns(
        {"row_min": "row", "holders_sum": "holders"}
    ).select(held.column_names)


def _count_exclusive_shingles(
    df: DataFrame, total_shingles: int, matcher: _NearDuplicateMatcher
) -> DataFrame:
    """Count the shingles in each document that appear in no other document in ``df``.

    Each task pre-aggregates locally, which collapses most shared shingles, and shuffles the rest as arrays by shard.
    """
    n_shards = 1 + total_shingles // SHINGLES_PER_TASK

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingles
                for texts in iter_text_chunks([batch["text"]])
                for shingles in compute_shingle_sets(texts, matcher.shingle_words)
            ]
            row_ids = np.repeat(batch["row"].to_numpy(), list(map(len, shingle_sets)))
            occurrences = {
                "shingle": np.concatenate(shingle_sets).view(np.int64),
                "row": row_ids,
                "holders": np.ones_like(row_ids),
            }
            shingle_counts = _merge_shingle_counts(pa.table(occurrences))
            shard_ids = shingle_counts["shingle"].to_numpy() % n_shards
            shards, shard_sizes = np.unique(shard_ids, return_counts=True)
            sorted_counts = (
                shingle_counts.take(np.argsort(shard_ids))
                .to_struct_array()
                .combine_chunks()
            )
            yield pa.record_batch(
                {
                    "share": shards,
                    "held": pa.ListArray.from_arrays(
                        [0, *shard_sizes.cumsum()], sorted_counts
                    ),
                }
            )

    def count_exclusive_in_shard(shard: pa.Table) -> pa.Table:
        shingle_counts = _merge_shingle_counts(
            pa.Table.from_struct_array(pc.list_flatten(shard["held"]))
        )
        row_ids, counts = np.unique(
            shingle_counts.filter(pc.field("holders") == 1)["row"].to_numpy(),
            return_counts=True,
        )
        return pa.table({"row": row_ids, "n_own": counts})

    schema = "share bigint, held array<struct<shingle: bigint, row: bigint, holders: bigint>>"
    partial_counts = df.select("row", "doc.text").mapInArrow(pre_aggregate, schema)
    exclusive_counts = partial_counts.groupBy("share").applyInArrow(
        count_exclusive_in_shard, "row bigint, n_own bigint"
    )
    return exclusive_counts.groupBy("row").agg(*aliased_columns(n_own="sum(n_own)"))


def _find_candidate_buckets(
    df: DataFrame,
    sketches: DataFrame,
    matcher: _NearDuplicateMatcher,
    store: Materializer,
) -> DataFrame:
    """Return the (``row``, ``bucket``) pairs where the bucket may contain a near duplicate of the row.

    In a large bucket, a document can share at most its non-exclusive shingles with another, which is no smaller than
    the bucket's smallest set. The pair is pruned if this upper bound on similarity is below the threshold.
    """
    entries = sketches.selectExpr("row", "n_shingles", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        *aliased_columns(crowd="count(*)", smallest="min(n_shingles)")
    )
    candidates = store(
        salted_lookup_join(
            entries, store(bucket_stats.filter("crowd > 1")), ["bucket"], "crowd"
        )
    )
    large_bucket_rows = store(
        candidates.filter(f"crowd >= {LARGE_BUCKET_SIZE}")
        .select("row", "n_shingles")
        .distinct()
    )
    total_shingles = large_bucket_rows.selectExpr(
        "coalesce(sum(n_shingles), 0)"
    ).first()[0]
    exclusive_counts = store(
        _count_exclusive_shingles(
            bloom_filter_join(df, large_bucket_rows, ["row"]), total_shingles, matcher
        )
    )
    with_counts = lookup_join(candidates, exclusive_counts, "row", "left")
    max_overlap = expr("n_shingles - coalesce(n_own, 0)")
    can_match = matcher.is_similar(
        max_overlap, col("n_shingles") + greatest(max_overlap, "smallest")
    )
    return store(
        with_counts.filter((col("crowd") < LARGE_BUCKET_SIZE) | can_match).select(
            "row", "bucket"
        )
    )


def _neighbourhoods(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Return each candidate's ``neighbourhood`` and ``leader`` (the minimum row id across its buckets)."""
    edges = store(_link_to_first_row(candidates, ["bucket"], store))
    leaders = (
        edges.union(edges.select("parent", "parent"))
        .groupBy("node")
        .agg(*aliased_columns(leader="min(parent)"))
    )
    joined = leaders.join(components(edges), "node", "left")
    return store(
        joined.selectExpr(
            "node AS row", "coalesce(parent, node) AS neighbourhood", "leader"
        )
    )


def _assign_blocks(
    members: DataFrame, order_by: list[str], block_load: int, store: Materializer
) -> DataFrame:
    """Partition each neighbourhood, sorted by ``order_by``, into blocks numbered from 0."""
    with_cumulative_load = with_running_total(
        members, ["neighbourhood"], [*order_by, "row"], "load", "filled", store
    )
    return with_cumulative_load.selectExpr(
        *members.columns, f"(filled - load) DIV {block_load} AS block"
    )


def _build_remaining_tiles(
    candidates: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Build tiles that compare each member outside a bucket's largest component with the rest of that bucket.

    Expects ``members`` to be materialized.
    """
    member_blocks = members.selectExpr(
        "row", "component", "xxhash64(neighbourhood, block) AS block"
    )
    entries = lookup_join(candidates, member_blocks, "row")
    component_sizes = entries.groupBy("bucket", "component").count()
    bucket_aggs = aliased_columns(
        bulk="max(struct(count, component)).component",
        parts="count(*)",
        crowd="sum(count)",
    )
    unresolved_buckets = store(
        component_sizes.groupBy("bucket").agg(*bucket_aggs).filter("parts > 1")
    )
    unresolved_entries = salted_lookup_join(
        entries, unresolved_buckets, ["bucket"], "crowd"
    )
    blocks = unresolved_entries.groupBy(
        "bucket", "crowd", *aliased_columns(host="block")
    ).agg(*aliased_columns(has_outsider="any(component <> bulk)"))
    # Salt each bucket's members into groups of bounded size, and replicate its block list for every salt value.
    max_salt = f"crowd DIV {PARTY_SIZE}"
    join_keys = ["bucket", "party"]
    replicated_blocks = store(
        blocks.selectExpr(
            "bucket",
            "host",
            "has_outsider",
            f"explode(sequence(0, {max_salt})) AS party",
        )
    )
    salted_entries = with_columns(
        unresolved_entries, party=f"pmod(xxhash64(row), 1 + {max_salt})"
    )
    member_block_pairs = lookup_join(
        salted_entries, replicated_blocks.filter("has_outsider"), join_keys
    ).union(
        lookup_join(
            salted_entries.filter("component <> bulk"),
            replicated_blocks.filter("NOT has_outsider"),
            join_keys,
        )
    )
    tiles = member_block_pairs.groupBy("row").agg(
        *aliased_columns(
            tiles="collect_set(xxhash64(least(block, host), greatest(block, host)))"
        )
    )
    return members.join(tiles, "row")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and
    ``kept``, which is true for one row per group. Every match is verified on the full sets, and the threshold is
    inclusive. See `MinHash` for the false negative rate.

    Null, empty or blank text has no shingles, matches nothing and is kept. Among duplicate rows, one is kept. A row
    with a null id represents its group only if all ids in the group are null; ``component_id`` is then null. Other
    columns are ignored, and empty input produces empty output.
    """
    shingle_counts, duplicates = _find_duplicate_groups(
        wrap_with_row_id(docs),
        _NearDuplicateMatcher(shingle_words, Fraction(str(threshold)), minhash),
        block_load,
    )
    return shingle_counts.join(duplicates, "row", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(is_duplicate, component_id, doc_id) AS component_id",
        "is_duplicate IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    df = wrap_with_row_id(docs)
    _, duplicates = _find_duplicate_groups(
        df,
        _NearDuplicateMatcher(shingle_words, Fraction(str(threshold)), minhash),
        MAX_BLOCK_LOAD,
    )
    return lookup_join(df, duplicates.select("row"), "row", "left_anti").select("doc.*")


def _find_duplicate_groups(
    df: DataFrame, matcher: _NearDuplicateMatcher, block_load: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count, and the duplicate rows from `resolve_duplicates`."""
    limit_arrow_batch_size(df.sparkSession)
    with working_tables(df.sparkSession) as store:
        sketches = store(_compute_sketches(df, matcher))
        non_empty = sketches.filter("n_shingles > 0")
        exact_edges = store(_link_to_first_row(non_empty, ["high", "low"], store))
        distinct_sketches = lookup_join(
            non_empty, exact_edges.selectExpr("node AS row"), "row", "left_anti"
        )
        candidates = _find_candidate_buckets(df, distinct_sketches, matcher, store)
        loads = sketches.selectExpr("row", f"n_shingles + {MEMBER_LOAD} AS load")
        members = lookup_join(loads, _neighbourhoods(candidates, store), "row")

        overlapping_tiles_expr = "transform(sequence(greatest(block - 1, 0), block), tile -> xxhash64(neighbourhood, tile))"
        blocks = store(_assign_blocks(members, ["leader"], block_load, store))
        edges = _find_edges_in_tiles(
            df,
            sketches,
            with_columns(blocks, component="row", tiles=overlapping_tiles_expr),
            matcher,
            store,
        )
        large_neighbourhoods = store(
            blocks.filter("block > 1")
            .groupBy("neighbourhood")
            .agg(*aliased_columns(last_block="max(block)"))
        )
        if not large_neighbourhoods.isEmpty():
            second_pass_members = salted_lookup_join(
                members,
                large_neighbourhoods,
                ["neighbourhood"],
                "last_block",
                "left_semi",
            )
            joined = second_pass_members.join(
                components(edges).toDF("row", "parent"), "row", "left"
            )
            labelled = store(with_columns(joined, component="coalesce(parent, row)"))
            blocks = store(
                _assign_blocks(labelled, ["parent", "leader"], block_load, store)
            )
            edges = edges.union(
                _find_edges_in_tiles(
                    df,
                    sketches,
                    _build_remaining_tiles(candidates, blocks, store),
                    matcher,
                    store,
                )
            )
        duplicates = resolve_duplicates(
            edges.union(exact_edges), sketches.selectExpr("row", "doc_id AS id"), store
        )
        return materialize(sketches.select("row", "doc_id", "n_shingles")), duplicates
