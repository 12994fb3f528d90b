import itertools
import random
from collections import Counter

import pytest

from quotemill.llm.mixing import assign_round_robin_weights, mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    with_clashing_columns,
    split_words,
)


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight double")


def make_corpus_with_sources(spark, word_counts, sources):
    return make_corpus_df(
        spark, ["w " * word_count for word_count in word_counts], source=sources
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus_with_sources(
        spark, [1] * 7, [None, "b", "😀", "￮", "B", "", "b"]
    )
    assert dict(assign_round_robin_weights(docs, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￮": 1,
        "😀": 2,
        None: 3,
    }


@pytest.mark.usefixtures("without_python")
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-word budget, "tiny" is capped at 30. Redistributing its excess pushes "small" from 250 past its
    # cap of 300, so the other two sources split the remaining 670.
    sources = ["tiny"] + ["small"] * 10 + ["large"] * 59 + [None] * 30
    equal_weights = weights(spark, *((source, 1.0) for source in set(sources)))
    ledger = by_id(
        mix_sources(
            make_corpus_with_sources(spark, [10] * 100, sources), equal_weights
        ).ledger()
    )
    assert {row["source"]: (row["source_size"], row["target"]) for row in ledger} == {
        "tiny": (10, 30),
        "small": (100, 300),
        "large": (590, 335),
        None: (300, 335),
    }
    assert {
        source: {row["copies"] for row in ledger if row["source"] == source}
        for source in sources
    } == {
        "tiny": {3},
        "small": {3},
        "large": {0, 1},
        None: {1, 2},
    }
    assert sum(row["taken"] for row in ledger) == 1000


@pytest.mark.usefixtures("as_if_large")
def test_every_prefix_matches_weights_and_order_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    source_weights = {"hot": 0.2, "warm": 0.3, "cold": 0.5}
    sources = rng.choices(list(source_weights), [6, 2, 2], k=1500)
    docs = make_corpus_with_sources(
        spark, [rng.randint(1, 20) for _ in sources], sources
    )
    mix, repartitioned_mix = (
        mix_sources(df, weights(spark, *source_weights.items()), 12_000)
        for df in (docs, docs.repartition(5))
    )
    order = by_id(mix.order(), "position")
    assert order == by_id(repartitioned_mix.order(), "position")
    assert [row["position"] for row in order] == [
        0,
        *itertools.accumulate(row["size"] for row in order[:-1]),
    ]
    word_counts = Counter()
    for row in order:
        word_counts[sources[row["doc_id"]]] += row["size"]
        assert all(
            abs(word_counts[source] - weight * word_counts.total()) <= 20
            for source, weight in source_weights.items()
        )
    assert 12_000 - 20 < word_counts.total() <= 12_000
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(
        row["doc_id"] for row in order
    )


def test_edge_case_texts_duplicate_rows_null_weights_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 300_000,
        "twice over",
        "twice over",
        "no id",
        "unweighed",
    ]
    ids = [*range(len(texts) - 4), 50, 50, None, 60]
    sources = [*["a"] * (len(texts) - 1), "b"]
    docs = with_clashing_columns(
        make_corpus_df(spark, texts, ids, source=sources), "copies", "queue", "weight"
    )
    mix = mix_sources(
        docs, weights(spark, ("a", 1.0), ("a", 1.0), ("b", None)), max_epochs=1
    )
    assert sorted(row.size for row in mix.ledger().collect()) == sorted(
        len(split_words(text)) for text in texts
    )
    assert Counter(mix.documents().collect()) == Counter(
        row for row in docs.collect()[:-1] if split_words(row.text)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_empty_texts(spark, texts):
    docs = make_corpus_df(spark, texts, source=[None] * len(texts))
    ledger = mix_sources(docs, assign_round_robin_weights(docs, (1, 2, 3))).ledger()
    assert ledger.select("size", "target", "taken").collect() == [(0, 0.0, 0)] * len(
        texts
    )
