import random
import re
from collections import Counter

from quotemill.llm import quality, queries
from quotemill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def distinct_words(count):
    return " ".join(f"word{i}" for i in range(count))


def test_metrics_match_brute_force_with_edge_case_texts_duplicate_rows_and_column_collisions(
    spark,
):
    rng = random.Random(0)
    fragments = ["a", "a ", "B ", "é#", "|", " ", "\n", "\r\n", "\t", "7 "]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500_000),
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(600)),
    ]
    docs = with_clashing_columns(
        make_corpus_df(spark, texts, ids=[None] * len(texts)), "n_words", "failure_bits"
    )
    metrics_df = quality.with_quality_metrics(docs).select(*quality.METRIC_COLUMNS)
    assert [row.asDict() for row in metrics_df.collect()] == [
        brute_force(text) for text in texts
    ]


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    phrase = "uno dos tres cuatro cinco seis siete ocho nueve diez once doce trece "
    cases = {
        distinct_words(50): [],
        distinct_words(49): ["too_short"],
        None: ["too_short"],
        phrase * 2 + distinct_words(26): [],
        phrase * 2 + distinct_words(25): ["repeated_phrases"],
        distinct_words(50) + "#" * 5: [],
        distinct_words(50) + "#" * 6: ["many_symbols"],
        distinct_words(50).upper(): ["shouting"],
        distinct_words(50).replace("word", "1000"): ["few_letters"],
        distinct_words(50).replace("word", "word" * 3): ["odd_word_length"],
        distinct_words(50).replace(" ", " spam "): ["one_word_dominates"],
        distinct_words(50) + "\nend\nend": ["repeated_lines"],
        distinct_words(100_001): ["too_long"],
    }
    metric_rows = by_id(quality.with_quality_metrics(make_corpus_df(spark, cases)))
    failed_rules = [
        [
            rule
            for bit, rule in enumerate(quality.RULES)
            if row["failure_bits"] >> bit & 1
        ]
        for row in metric_rows
    ]
    assert failed_rules == list(cases.values())


def test_ablations_from_stored_metrics_match_toggling_each_rule(spark, given, tmp_path):
    quality.with_quality_metrics(read_table(spark, given, "documents")).drop(
        "text"
    ).write.parquet(str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    ablations = quality.compute_rule_ablations(
        metrics_df, [quality.STANDARD_POLICY]
    ).collect()
    assert {row.rule for row in ablations if row.enforced} == set(
        quality.STANDARD_POLICY.rules
    )
    for row in ablations:
        toggled_df = quality.apply_policy(
            metrics_df,
            quality.QualityPolicy(
                "trial", set(quality.STANDARD_POLICY.rules) ^ {row.rule}
            ),
        )
        expected = (
            toggled_df.filter("kept").selectExpr("count(*)", "sum(n_words)").first()
        )
        assert (row.documents_kept_if_switched, row.words_kept_if_switched) == expected


def test_standard_policy_keeps_exactly_high_quality_documents_passing_base_rules(
    spark, given
):
    labeled_df = queries.quality_rules(spark, given).join(
        read_table(spark, given, "labels"), "doc_id"
    )
    assert labeled_df.filter("kept <> (quality = 1 AND NOT base_failed)").isEmpty()


def test_metrics_are_computed_once_without_shuffle(spark, given):
    plan = (
        queries.quality_rules(spark, given)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("measure(") == 1 and "Exchange" not in plan


def test_handles_empty_input(spark):
    metrics_df = quality.with_quality_metrics(make_corpus_df(spark, []))
    assert metrics_df.collect() == []
    assert [
        row.documents_kept
        for row in quality.compute_rule_ablations(metrics_df).collect()
    ] == [0] * 3 * len(quality.RULES)
