"""Check that built-in queries have the expected schema and return the same rows after executors lose shuffle files."""

import pytest

from quotemill.llm import queries
from tests.support import get_test_data_path

LEADING_COLUMNS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.embedding_dedup: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.sequence_packing: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
    queries.minhash_dedup: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.line_dedup: "doc_id bigint, text string, n_lines bigint",
    queries.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint",
}


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_results_are_unchanged_after_shuffle_file_loss(spark, request, query):
    baseline_df = query(spark, get_test_data_path("sf0.001"))
    assert ", ".join(map(" ".join, baseline_df.dtypes)).startswith(
        LEADING_COLUMNS[query]
    )
    expected = sorted(baseline_df.collect())
    request.getfixturevalue("vanishing_shuffles")
    assert (
        expected
        and sorted(query(spark, get_test_data_path("sf0.001")).collect()) == expected
    )
