import random
from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from quotemill.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_near_dedup import brute_force
from tests.support import get_test_data_path


def test_stages_consume_upstream_output_and_rerun_skips_completed_stages(
    spark, given, tmp_path
):
    packed_df = corpus_pipeline.run(spark, given, str(tmp_path))
    documents = read_table(spark, given, "documents")
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_outputs)
    non_toxic, line_deduped, near_deduped, mixed = map(by_id, stage_outputs)

    labels = dict(
        read_table(spark, given, "labels")
        .filter("quality = 1")
        .select("doc_id", "toxic")
        .collect()
    )
    retained_counts = Counter(labels.get(row["doc_id"]) for row in non_toxic)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[0] >= 0.99 * label_counts[0]
        and retained_counts[1] <= 0.15 * label_counts[1]
    )

    lines = [
        line
        for row in line_deduped
        for line in row["text"].split("\n")
        if split_words(line)
    ]
    assert len(lines) == len(set(lines)) and all(
        row["n_chars"] == len(row["text"]) for row in line_deduped
    )
    assert len(line_deduped) < len(non_toxic)
    reference_rows = brute_force(
        [row["text"] for row in line_deduped], width=5, percent=80
    )
    assert near_deduped == [
        row for row, reference in zip(line_deduped, reference_rows) if reference["kept"]
    ]
    assert all(row in near_deduped for row in mixed)
    assert {1, 2} <= set(Counter(row["doc_id"] for row in mixed).values()) <= {1, 2, 3}
    assert [row["doc_id"] for row in by_id(packed_df.filter("piece = 0"))] == [
        row["doc_id"] for row in mixed
    ]

    with mock.patch.object(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    ):
        assert (
            corpus_pipeline.run(spark, given, str(tmp_path)).count()
            == packed_df.count()
        )


def test_resumes_after_failed_write_and_rejects_different_input(spark, given, tmp_path):
    def make_filter_stage(condition):
        return lambda spark, docs, input_dir: docs.filter(condition)

    def run_pipeline(input_dir, first_stage, second_stage):
        with mock.patch.object(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        ):
            return corpus_pipeline.run(spark, input_dir, str(tmp_path))

    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline(
            given,
            make_filter_stage("n_chars > 500"),
            make_filter_stage(
                "assert_true(n_chars < 0, 'stopped for the test') IS NULL"
            ),
        )
    resumed_df = run_pipeline(given, None, make_filter_stage("n_chars < 900"))
    assert by_id(resumed_df) == by_id(
        read_table(spark, given, "documents").filter("n_chars BETWEEN 501 AND 899")
    )
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "first",
        "second",
        "second.2",
    ]
    assert run_pipeline(given, None, None).inputFiles() == resumed_df.inputFiles()
    with pytest.raises(ValueError, match="other documents"):
        run_pipeline(get_test_data_path("sf0.001"), None, None)


def test_line_dedup_drops_emptied_documents_but_keeps_already_empty_ones(spark, given):
    docs = make_corpus_df(
        spark, ["first\nsecond", "second\n\nfirst", "first\nthird", None, ""]
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, given)
    assert [row["text"] for row in by_id(deduped_df)] == [
        "first\nsecond",
        "third",
        None,
        "",
    ]


def test_removes_near_duplicate_missed_by_line_dedup(spark, given):
    text = generate_text(random.Random(0), 200)
    docs = corpus_pipeline.remove_repeated_lines(
        spark, make_corpus_df(spark, [text, f"{text} and some more"]), given
    )
    assert docs.count() == 2
    assert corpus_pipeline.remove_near_duplicates(spark, docs, given).collect() == [
        (0, text)
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, given, name):
    texts = EDGE_CASE_TEXTS * 2
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_corpus_df(
        spark,
        texts,
        [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2,
        source=[None] * len(texts),
    )
    docs = with_clashing_columns(
        docs.selectExpr("*", "bigint(NULL) AS n_chars"), "kept", "n_lines", "predicted"
    )
    result = stage(spark, docs, given)
    assert result.count() > 0
    assert name == "packing" or result.dtypes == docs.dtypes
    assert (
        stage(spark, spark.createDataFrame([], SCHEMAS["documents"]), given).collect()
        == []
    )
