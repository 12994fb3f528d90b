import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest

from quotemill.llm import near_dedup
from quotemill.llm.components import EDGE_SCHEMA, components
from quotemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from quotemill.llm.sketches import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    find_connected_components,
    generate_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(range(len(sets)), edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in component_ids.items()
    ]


def mutate_text(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", generate_text(rng, 1), generate_text(rng, 2)]
        )
    return " ".join(words)


def generate_near_duplicates(seed, cluster_sizes):
    """Generate clusters of texts that differ by a few word edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in cluster_sizes:
        cluster = [generate_text(rng, rng.randint(40, 150))]
        while len(cluster) < size:
            cluster.append(mutate_text(rng, rng.choice(cluster[:8]), rng.randint(0, 5)))
        texts += cluster
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_duplicate_groups_match_brute_force(spark, width, percent):
    long_text = generate_text(random.Random(0), 60_000)
    texts = [
        *generate_near_duplicates(width, [1, 2, 2, 3, 5, 8] * 8),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  WORDS",
        long_text,
        long_text + " x",
    ]
    result = find_near_duplicates(
        with_clashing_columns(make_corpus_df(spark, texts), "kept"),
        width,
        percent / 100,
    )
    assert by_id(result) == brute_force(texts, width, percent)


@pytest.mark.usefixtures("as_if_large")
@mock.patch.object(near_dedup, "PARTY_SIZE", 20)
def test_tiling_large_candidate_group_preserves_all_edges(spark):
    texts = generate_near_duplicates(1, [250, 40, 2]) + ["the same text again"] * 100
    assert by_id(
        find_near_duplicates(make_corpus_df(spark, texts), 3, 0.85, block_load=12_000)
    ) == brute_force(texts, 3, 85)


def test_prunes_templated_pages_from_hot_buckets_without_missing_duplicates(spark):
    rng = random.Random(2)
    candidate_counts = []
    original_neighbourhoods = near_dedup._neighbourhoods
    template = generate_text(rng, 150)
    pages = [f"{template} {generate_text(rng, 25)}" for _ in range(600)]
    texts = [*pages, f"{pages[7]} and more"]

    def neighbourhoods_spy(candidates, store):
        candidate_counts.append(candidates.count())
        return original_neighbourhoods(candidates, store)

    with mock.patch.object(near_dedup, "_neighbourhoods", neighbourhoods_spy):
        assert by_id(
            find_near_duplicates(make_corpus_df(spark, texts), 3, 0.85)
        ) == brute_force(texts, 3, 85)
    # Before pruning, each page shares about 12 LSH buckets with the template.
    assert candidate_counts[0] < 2 * len(pages)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    assert [
        row["component_id"]
        for row in by_id(find_near_duplicates(make_corpus_df(spark, texts), 3, 0.85))
    ] == [0, 0, 2, 3]


def test_deduplication_preserves_columns_and_prefers_non_null_id(spark):
    docs = with_clashing_columns(
        make_corpus_df(
            spark, ["same", "same", "same", "alone", None], ids=[None, 4, 4, None, 5]
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in by_id(deduped_df)] == [
        (4, "same"),
        (5, None),
        (None, "alone"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 100, 170])
def test_minhash_estimates_are_unbiased_and_above_lower_bound(bits, common):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    num_exclusive = (200 - common) // 2
    unions = rng.integers(0, 2**64, (400, 200), np.uint64)
    left, right = (
        minhash.sketch(list(subset))
        for subset in (unions[:, num_exclusive:], unions[:, : 200 - num_exclusive])
    )
    estimates = minhash.estimate(left.signatures, right.signatures)
    assert estimates.mean() == pytest.approx(common / 200, abs=0.012)
    assert estimates.min() > minhash.least_estimate(common / 200)
    assert (left.buckets == right.buckets).mean() == pytest.approx(
        (common / 200) ** minhash.rows, abs=0.02
    )


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    result = components(spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=20)
    assert dict(result.collect()) == {
        node: root
        for node, root in find_connected_components(range(400), edges).items()
        if node != root
    }
