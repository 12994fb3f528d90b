"""Tests for physical plan properties that affect performance at scale."""

import itertools
import re
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql.functions import (
    desc_nulls_first,
    row_number,
    spark_partition_id,
    trunc,
)

from quotemill.jobs import marts, reporting
from quotemill.operators import feed, pages, quality, runs
from quotemill.operators.ordering import with_global_row_number, with_group_row_number
from quotemill.operators.performance import fct_daily_performance
from quotemill.operators.pieces import MonthPartitioner
from quotemill.operators.skew import join_summary
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from quotemill.session import SMALL_INPUT_SETTING, materialize
from quotemill.sources.payloads import validate_payloads
from quotemill.sources.schemas import PRICE_COLUMNS
from quotemill.sources.warehouse import METADATA, PERFORMANCE, PRICES
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    column,
    make_df,
    make_price_history,
    write_landing_files,
    make_response,
    settings,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "wanted"),
    {
        **dict.fromkeys(["staged_prices", "rejected_bars"], 0),
        **dict.fromkeys(
            [
                "custom_window_indicators",
                "period_metrics",
                "gain_loss",
                "indicator_history",
            ],
            1,
        ),
        **dict.fromkeys(
            ["exponential_macd", "smoothed_rsi_atr", "window_sweep", "trend_trades"], 1
        ),
        **dict.fromkeys(
            [
                "peak_drawdowns",
                "value_at_risk",
                "benchmark_beta",
                "asof_returns",
                "latest_prices",
            ],
            1,
        ),
    }.items(),
)
def test_queries_use_minimum_number_of_shuffles(spark, given, name, wanted):
    plan = get_physical_plan(QUERIES[name](spark, given))
    assert count_shuffles(plan) == wanted
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)


def test_marts_reuse_sorts_and_use_hash_aggregation(spark, given):
    plan = get_physical_plan(inputs.build_indicators(spark, given, RUN_DATE))
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 2)
    assert "SortAggregate" not in get_physical_plan(
        inputs.build_ticker_metrics(spark, given, RUN_DATE)
    )
    assert "SortAggregate" not in get_physical_plan(
        QUERIES["recommendation_transitions"](spark, given)
    )


@pytest.mark.parametrize("small_bytes", ["0", "1000000000"])
def test_daily_ranks_use_one_sort_and_bounded_job_count_at_any_size(
    spark, given, small_bytes
):
    indicators = materialize(inputs.build_indicators(spark, given, RUN_DATE))
    sc = spark.sparkContext
    df_class = type(indicators)
    with (
        settings(spark, {SMALL_INPUT_SETTING: small_bytes}),
        mock.patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as checkpoint,
    ):
        sc.setLocalProperty("spark.jobGroup.id", f"ranks-{small_bytes}")
        mart = fct_daily_performance(
            indicators, inputs.read_active_instruments(spark, given)
        )
        mart.write.format("noop").mode("overwrite").save()
        sc.setLocalProperty("spark.jobGroup.id", None)
    checkpointed_dfs = [call.args[0] for call in checkpoint.call_args_list]
    assert (
        len(checkpointed_dfs) <= 2
        and max(len(df.columns) for df in checkpointed_dfs) <= 6
    )
    assert (
        sum(
            "rangepartitioning" in get_physical_plan(df)
            for df in [*checkpointed_dfs, mart]
        )
        == 1
    )
    assert len(sc.statusTracker().getJobIdsForGroup(f"ranks-{small_bytes}")) <= 16


def count_shuffles_with_column(df, column_name):
    """Count the shuffles in the DataFrame's plan whose input includes the given column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        f"{column_name}#" in input_cols
        for input_cols in re.findall(r"\) Exchange\nInput (.*)", plan)
    )


@pytest.mark.usefixtures("as_if_large")
def test_daily_mart_shuffles_wide_rows_once_from_scan_to_write(warehouse, given):
    warehouse.adopt(given, PRICES, METADATA)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write:
        daily = marts.build_marts(warehouse, RUN_DATE)[PERFORMANCE]
    [writer] = (
        call.args[0] for call in write.call_args_list if PERFORMANCE in call.args[1]
    )
    assert count_shuffles_with_column(writer._df, "sma_20") == 1
    assert (
        len(daily.inputFiles())
        == daily.select(trunc("date", "month")).distinct().count()
    )


@pytest.mark.parametrize("tickers", [10_000, 40_000])
def test_skewed_month_is_split_into_partitions_of_bounded_size(spark, tickers):
    date_expr = (
        "if(id % 2 = 0, DATE '2024-06-03', date_sub(DATE '2024-06-03', int(id % 100)))"
    )
    df = spark.range(tickers).selectExpr("string(id) AS ticker", f"{date_expr} AS date")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000k"}):
        repartitioned_df = MonthPartitioner(df, row_bytes=1024).deal(df)
    partitions = (
        repartitioned_df.groupBy(
            spark_partition_id().alias("task"), trunc("date", "month")
        )
        .count()
        .collect()
    )
    assert len({row.task for row in partitions}) == len(partitions)
    assert sum(row["count"] for row in partitions) == tickers
    assert max(row["count"] for row in partitions) < 1200


def test_last_sessions_report_prunes_old_months_before_shuffle(spark, warehouse):
    bars = make_price_history("LONG", [1] * 200) + make_price_history(
        "GONE", [1] * 60, date(2023, 2, 10)
    )
    warehouse.materialize(make_df(spark, PRICES, bars), PERFORMANCE)
    with mock.patch.object(
        pages, "last_sessions", side_effect=pages.last_sessions
    ) as last_sessions:
        assert (
            reporting.serve_report(
                warehouse, "last_sessions", RUN_DATE, lookback=5
            ).count()
            == 10
        )
    pruned_df = last_sessions.call_args.args[0]
    assert count_shuffles_with_column(pruned_df, "close") == 0
    assert dict(pruned_df.groupBy("ticker").count().collect()) == {
        "LONG": 19,
        "GONE": 8,
    }


def test_latest_prices_plan_has_no_sort(spark, given):
    assert "Sort" not in get_physical_plan(QUERIES["latest_prices"](spark, given))


def test_response_body_is_not_a_shuffle_key(spark, given):
    keys = re.findall(
        r"partitioning\(([^)]*)\)",
        get_physical_plan(QUERIES["parse_payloads"](spark, given)),
    )
    assert keys and not any("body" in key for key in keys)


def test_responses_are_not_shuffled_with_one_file_per_core(spark, tmp_path):
    """All responses, including the malformed ones, are synthetic."""
    cores = spark.sparkContext.defaultParallelism
    batch = [
        *[make_response(1, "A", {RUN_DATE: 1})] * 2,
        make_response(2, "B", None),
        make_response(3, None, ""),
    ]
    write_landing_files(tmp_path / "one", quote_payloads=batch * cores)
    for _ in range(cores):
        write_landing_files(tmp_path / "many", quote_payloads=batch)
    single_file_df, multi_file_df = (
        validate_payloads(inputs.read_quote_payloads(spark, str(tmp_path / name)))
        for name in ("one", "many")
    )
    assert (
        count_shuffles(get_physical_plan(single_file_df)),
        count_shuffles(get_physical_plan(multi_file_df)),
    ) == (cores > 1, 0)
    assert sorted(multi_file_df.collect()) == sorted(single_file_df.collect())
    assert dict(multi_file_df.groupBy("status").count().collect()) == {
        "ok": 2 * cores,
        "invalid_json": 2 * cores,
    }


def test_scans_use_predicate_pushdown_and_column_pruning(spark, given):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        quality_gate_plan = get_physical_plan(QUERIES["quality_gate"](spark, given))
        history_plan = get_physical_plan(
            QUERIES["indicator_history"](spark, given, ticker="ONE")
        )
    assert "GreaterThanOrEqual(date,2024-06-20)" in quality_gate_plan
    assert (
        "ReadSchema: struct<ticker:string,date:date,close:decimal(12,4),volume:bigint>"
        in quality_gate_plan
    )
    assert history_plan.count("EqualTo(ticker,ONE)") == 2


def test_responses_are_parsed_once_despite_downstream_filters(spark, given):
    assert (
        get_physical_plan(QUERIES["combine_batches"](spark, given)).count(
            "jsonObjectKeys"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "custom_window_indicators",
        "indicator_history",
        "last_sessions",
        "window_sweep",
        "period_metrics",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, given, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, given).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on one hot key, with AQE partition coalescing disabled."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(20_000).selectExpr(
            "if(id % 2 = 0, 0, id % 50) AS key", "id", "nullif(id % 3, 0) AS value"
        )


def largest_partition_share(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_matches_window_function_without_partition_skew(skewed):
    order = [desc_nulls_first("value"), "id"]
    global_df, row_count = with_global_row_number(skewed, order)
    per_key_df = with_group_row_number(skewed, ["key"], order)
    assert row_count == 20_000
    for df, window in (
        (global_df, Window.orderBy(*order)),
        (per_key_df, Window.partitionBy("key").orderBy(*order)),
    ):
        assert_same_rows(
            df, skewed.withColumn("place", row_number().over(window).cast("bigint"))
        )
    assert (
        max(largest_partition_share(global_df), largest_partition_share(per_key_df))
        < 0.4
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("small_bytes", "strategy"), [("0", "_salt"), ("20000", "BroadcastHashJoin")]
)
def test_join_summary_broadcasts_when_small_and_salts_otherwise(
    spark, skewed, how, small_bytes, strategy
):
    summary = skewed.filter("key < 40").groupBy("key").count()
    with settings(spark, {SMALL_INPUT_SETTING: small_bytes}):
        joined = join_summary(skewed, summary, ["key"], "id", how)
    assert strategy in get_physical_plan(joined)
    assert_same_rows(joined, skewed.join(summary, "key", how))
    assert largest_partition_share(joined) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_run_durations_avoid_skew_with_identical_timestamps(skewed):
    events = skewed.selectExpr(
        "string(id) AS id",
        "'load' AS job_name",
        "DATE '2024-06-27' AS execution_date",
        "CASE WHEN id % 10 > 0 THEN 'RUNNING' WHEN id = 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status",
        "TIMESTAMP_NTZ '2024-06-27 18:00:00' AS created_at",
    )
    durations = runs.run_durations(events)
    assert durations.groupBy("outcome", "duration_seconds").count().collect() == [
        ("FAILED", 0, 18_000)
    ]
    assert largest_partition_share(durations) < 0.55


@pytest.mark.parametrize("run_length", [1, 7, 6000])
def test_hot_key_price_revisions_are_merged_across_partitions(skewed, run_length):
    extracts = skewed.selectExpr(
        "id AS extract_id",
        "TIMESTAMP_NTZ '2024-06-27' + id * INTERVAL '1' SECOND AS fetched_at",
        "'A' AS ticker",
        "DATE '2024-06-26' AS date",
        *(
            f"double(id div {run_length} % 2) AS {price_col}"
            for price_col in PRICE_COLUMNS
        ),
        "1L AS volume",
    )
    starts = range(0, 20_000, run_length)
    times = [datetime(2024, 6, 27) + timedelta(seconds=start) for start in starts]
    versions = feed.price_revisions(extracts).select(
        "version_number", "valid_from", "valid_to", "deliveries"
    )
    deliveries = (min(run_length, 20_000 - start) for start in starts)
    assert sorted(versions.collect()) == list(
        zip(itertools.count(1), times, [*times[1:], None], deliveries)
    )


def test_run_durations_are_independent_of_session_time_zone(spark):
    """02:30 on 2024-03-10 falls in New York's daylight saving time gap."""
    run = {"job_name": "load", "execution_date": date(2024, 3, 8)}
    log = [
        {**run, "status": "RUNNING", "created_at": datetime(2024, 3, 10, 2, 30)},
        {**run, "status": "SUCCESS", "created_at": datetime(2024, 3, 10, 3, 10)},
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert column(
            runs.run_durations(runs.timed_events(make_df(spark, "run_logs", log))),
            "duration_seconds",
        ) == [2400]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


ID_CHECKS = [check for check in quality.DECLARED_CHECKS if check.column == "id"]


def test_unique_check_shuffles_full_ids_only_for_duplicate_hashes(spark):
    ids = spark.range(5000, numPartitions=2).selectExpr("md5(string(id % 4997)) AS id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report = quality.quality_report({PRICES: ids}, ID_CHECKS)
        assert {row.check_name: row.failures for row in report.collect()} == {
            "not_null": 0,
            "unique": 3,
        }
    assert count_shuffled_rows(report._jdf.queryExecution().executedPlan()) < 50


@pytest.mark.parametrize(
    ("ids", "nulls", "repeated"),
    [
        ([], 0, 0),
        ([None, None, "a", "A", "a "], 2, 0),
        ([None, "", "", "a", "a", "a", "b"], 1, 2),
        (["once", *(str(n // 2) for n in range(3000))], 0, 1500),
    ],
)
def test_null_empty_and_duplicate_ids_are_counted_exactly(spark, ids, nulls, repeated):
    df = make_df(spark, PRICES, [{"id": value} for value in ids])
    report = quality.quality_report({PRICES: df}, ID_CHECKS)
    assert {row.check_name: row.failures for row in report.collect()} == {
        "not_null": nulls,
        "unique": repeated,
    }


def test_quality_report_shared_scans_match_individual_checks(spark, awkward):
    relations = quality.checked_relations(
        inputs.read_raw_prices(spark, awkward), inputs.read_metadata(spark, awkward)
    )
    checks = [
        *quality.DECLARED_CHECKS,
        quality.Check("raw_stock_prices", "ticker", "unique"),
    ]
    report = {
        row[:3]: row.failures
        for row in quality.quality_report(relations, checks).collect()
    }
    assert report == {
        (check.table, check.column, check.name): check.violations(relations).count()
        for check in checks
    }
    assert (
        quality.check_not_null(relations["raw_stock_prices"], "close").count()
        == report["raw_stock_prices", "close", "not_null"]
    )
    assert (
        quality.check_range(relations["stg_stock_prices"], "volume", 0).count()
        == report["stg_stock_prices", "volume", "accepted_range"]
    )
