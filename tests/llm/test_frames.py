"""Test that joins for tables too large to broadcast match plain joins while mitigating skew or pre-filtering rows."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.llm import frames
from quotemill.session import materialize
from tests.support import assert_same_rows, column, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on one hot key, with AQE disabled so Spark does not handle the skew."""
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        yield spark.range(8000, numPartitions=2).selectExpr(
            "id AS row", "if(id % 2 = 0, 0, id % 1000) AS key"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(600).selectExpr(
        "id AS row", "if(id % 2 = 0, id % 4, nullif(id % 50, 7)) AS key"
    )
    key_counts = materialize(df.filter("key < 30").groupBy("key").count())
    assert_same_rows(
        frames.salted_lookup_join(df, key_counts, ["key"], "count", how),
        df.join(key_counts, "key", how),
    )


def test_salted_join_distributes_hot_key_without_aqe(skewed):
    joined = frames.salted_lookup_join(
        skewed, materialize(skewed.groupBy("key").count()), ["key"], "count"
    )
    partition_sizes = column(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 6


def test_salted_join_with_empty_lookup(spark):
    df = spark.range(5).selectExpr("id AS row", "id AS key")
    assert frames.salted_lookup_join(
        df, materialize(df.limit(0).groupBy("key").count()), ["key"], "count"
    ).isEmpty()


@pytest.mark.parametrize("filter_words", [1, frames.FILTER_WORDS])
def test_bloom_filter_join_is_exact_regardless_of_saturation(spark, filter_words):
    lines = spark.range(5000).selectExpr(
        "id DIV 10 AS row", "int(id % 10) AS line_no", "string(id) AS line"
    )
    lookup_keys = materialize(lines.filter("line LIKE '%7'").select("row", "line_no"))
    with mock.patch.object(frames, "FILTER_WORDS", filter_words):
        assert_same_rows(
            frames.bloom_filter_join(lines, lookup_keys, ["row", "line_no"]),
            lines.filter("line LIKE '%7'"),
        )
