"""Check that corpus queries expressible in SQL return the same rows as their DuckDB reference queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.llm import queries, statements
from tests.llm.test_embedding_dedup import generate_clusters
from tests.support import assert_same_rows, write_landing_files


def run_reference_sql(sql, input_dir, table_name):
    with duckdb.connect() as connection:
        expected = (
            connection.register(
                table_name, pq.read_table(f"{input_dir}/{table_name}.parquet")
            )
            .sql(sql)
            .to_arrow_table()
        )
    assert set(expected["kept"].to_pylist()) == {True, False}
    return expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, statements.QUALITY_RULES_SQL),
        (queries.minhash_dedup, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality_rules", "minhash_dedup"],
)
def test_document_queries_match_reference_sql(spark, given, query, sql):
    assert_same_rows(query(spark, given), run_reference_sql(sql, given, "documents"))


def test_embedding_dedup_matches_reference_sql(spark, tmp_path):
    vectors = pa.array(
        [*generate_clusters(3, 200, 16).tolist(), None, [0] * 16, [1] * 15 + [None]],
        pa.list_(pa.float32()),
    )
    input_dir = write_landing_files(
        tmp_path,
        embeddings=pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
    )
    assert_same_rows(
        queries.embedding_dedup(spark, input_dir),
        run_reference_sql(statements.EMBEDDING_GROUPS_SQL, input_dir, "embeddings"),
    )
