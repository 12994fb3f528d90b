import random
from unittest import mock

import pytest

from quotemill.llm import line_dedup
from quotemill.llm.edit_distance import (
    char_histogram,
    edit_distance,
    passes_histogram_filter,
)
from quotemill.llm.line_dedup import dedup_lines
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    apply_random_edits,
    levenshtein,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import settings

LINE = "The quick brown fox jumps over the lazy dog"


def brute_force(texts, max_edits, min_length):
    seen_lines, deduplicated_texts = [], []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            candidates = (
                other
                for other in seen_lines
                if min(len(line), len(other)) >= min_length
                and abs(len(line) - len(other)) <= max_edits
            )
            if not split_words(line) or not (
                line in seen_lines
                or any(
                    levenshtein(line, candidate) <= max_edits
                    for candidate in candidates
                )
            ):
                output_lines.append(line)
            seen_lines += [line] if split_words(line) else []
        deduplicated_texts.append("\n".join(output_lines))
    return deduplicated_texts


@pytest.mark.parametrize("max_edits", [0, 1, 3, 6])
def test_banded_distance_matches_levenshtein_and_histogram_filter_has_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    originals = [
        "".join(
            rng.choices("abé 😀"[: rng.randint(1, 5)], k=rng.choice([0, 1, 3, 9, 70]))
        )
        for _ in range(1500)
    ]
    pairs = [
        (original, apply_random_edits(rng, original, rng.randint(0, 2 * max_edits + 2)))
        for original in originals
    ]
    filter_expr = passes_histogram_filter(
        char_histogram("a"),
        char_histogram("b"),
        "abs(length(a) - length(b))",
        max_edits,
    )
    result = spark.createDataFrame(pairs, "a string, b string").selectExpr(
        "*", edit_distance("a", "b", max_edits), filter_expr
    )
    for original, edited, distance, passes_filter in result.collect():
        assert distance == min(levenshtein(original, edited), max_edits + 1), (
            original,
            edited,
        )
        assert passes_filter or distance > max_edits


@pytest.mark.usefixtures("without_python")
@pytest.mark.parametrize(
    ("max_edits", "min_length", "tile_lines"), [(3, 30, 512), (2, 1, 1)]
)
def test_dedup_matches_brute_force(spark, max_edits, min_length, tile_lines):
    rng = random.Random(tile_lines)
    base_lines = [
        generate_text(rng, 30)[:length]
        for length in (2, 5, 29, 31, 47, 48, 62, 63, 64, 65, 79, 80, 81)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 6))
            for _ in range(5)
        )
        for _ in range(60)
    ]
    result = by_id(
        dedup_lines(make_corpus_df(spark, texts), max_edits, min_length, tile_lines)
    )
    assert [row["text"] for row in result] == brute_force(texts, max_edits, min_length)
    assert sum(row["n_similar_lines"] for row in result) > 50


def test_keeps_first_occurrence_and_removes_lines_within_three_edits(spark):
    texts = [f"{LINE}\n\nyes\n{LINE}", f"no\n\n{LINE}!!!\nyes\nyet", f"????{LINE}"]
    result = by_id(dedup_lines(make_corpus_df(spark, texts)))
    assert [row["text"] for row in result] == [f"{LINE}\n\nyes", "no\n\nyet", texts[2]]
    assert [
        (row["n_lines"], row["n_copied_lines"], row["n_similar_lines"])
        for row in result
    ] == [
        (4, 1, 0),
        (5, 1, 1),
        (1, 0, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_clusters_of_exact_and_near_duplicates_keep_one_line_each(spark):
    texts = [f"{LINE} on page {page:03d}\n{LINE[::-1]}" for page in range(1000)]
    result = by_id(dedup_lines(make_corpus_df(spark, texts), tile_lines=16))
    assert [row["text"] for row in result] == [texts[0], *[""] * 999]


@pytest.mark.usefixtures("without_python")
@pytest.mark.parametrize(
    "template",
    ["This page was last changed by {}", "{} is listed under the heading {}"],
)
def test_templated_lines_are_repartitioned_without_losing_matches(
    spark, written_plans, template
):
    rng = random.Random(5)
    max_bucket_sizes = []
    original_search = line_dedup._near_repeats
    lines = [
        template.format(*(f"{rng.getrandbits(64):016x}" for _ in range(2)))
        for _ in range(120)
    ]
    lines += [apply_random_edits(rng, line, rng.randint(1, 4)) for line in lines[:6]]

    def record_bucket_size_and_search(entries, *args):
        max_bucket_sizes.append(entries.selectExpr("max(crowd)").first()[0])
        return original_search(entries, *args)

    with (
        mock.patch.object(line_dedup, "_near_repeats", record_bucket_size_and_search),
        settings(spark, {"spark.sql.codegen.fallback": "false"}),
    ):
        result = by_id(dedup_lines(make_corpus_df(spark, lines), tile_lines=4))
    assert [row["text"] for row in result] == brute_force(lines, 3, 30)
    assert max_bucket_sizes[0] <= 32
    predicate_nodes = [
        node
        for plan in written_plans
        for node in plan.split("\n")
        if "Filter " in node or "Join " in node
    ]
    assert not any("array_distinct" in node for node in predicate_nodes)


def test_edge_case_texts_long_texts_and_column_name_collisions(spark):
    long_line = generate_text(random.Random(1), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_line,
        f"x{long_line}y",
        "\n".join(["again"] * 50_000),
    ]
    result = by_id(
        dedup_lines(
            with_clashing_columns(
                make_corpus_df(spark, texts), "lines", "copied", "n_lines"
            )
        )
    )
    expected = [
        text.replace("line\r\n", "", 1) if text else text for text in EDGE_CASE_TEXTS
    ]
    assert [row["text"] for row in result] == [*expected, long_line, "", "again"]
    assert [row["n_lines"] for row in result[:2]] == [0, 1]
    assert {
        row[name] for row in result for name in (*CLASHING_COLUMNS, "lines", "copied")
    } == {"given"}


def test_only_one_duplicate_row_keeps_its_lines_and_null_ids_sort_last(spark):
    result = (
        dedup_lines(make_corpus_df(spark, [LINE] * 3, ids=[None, 7, 7]))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(result, key=str) == sorted(
        make_corpus_df(spark, ["", "", LINE], ids=[None, 7, 7]).collect(), key=str
    )


def test_empty_input(spark):
    assert dedup_lines(make_corpus_df(spark, [])).collect() == []
