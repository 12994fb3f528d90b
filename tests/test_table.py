from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from quotemill.jobs.loads import upsert_extracts
from quotemill.jobs.marts import build_indicators
from quotemill.session import scratch_folder, shared_folder
from quotemill.sources.storage import Storage
from quotemill.sources.table import ConcurrentCommitError
from quotemill.sources.warehouse import INDICATORS, PRICES
from tests.support import (
    RUN_DATE,
    bar,
    column,
    make_extract,
    make_df,
    write_landing_files,
    collect_rows,
)

APRIL = "2024-04-01"
MAY = "2024-05-01"
JUNE = "2024-06-01"


def rows(spark, **days):
    values = ", ".join(
        f"('{ticker}', DATE '2024-{day}')" for ticker, day in days.items()
    )
    return spark.sql(f"VALUES {values} AS t(ticker, date)")


def tickers(df):
    return "".join(column(df, "ticker", "ticker"))


def test_partitions_are_overwritten_appended_and_cleared_independently(
    spark, warehouse
):
    table = warehouse.table(INDICATORS)
    table.replace(rows(spark, A="04-30", B="05-01", C="05-31", D="06-01"))
    table.replace_periods(rows(spark, E="05-15"), [MAY])
    table.append(rows(spark, F="05-16", G="06-02"), [MAY, JUNE])
    assert tickers(warehouse.read(INDICATORS)) == "ADEFG"
    assert tickers(table.read([APRIL, JUNE])) == "ADG"
    assert tickers(table.read_since(date(2024, 5, 16))) == "DFG"

    table.replace_periods(rows(spark, X="06-09").limit(0), [JUNE])
    assert tickers(warehouse.read(INDICATORS)) == "AEF"
    assert tickers(warehouse.table(INDICATORS, commit=1).read()) == "ABCD"
    assert table.periods_changed_since(warehouse.table(INDICATORS, commit=1)) == {
        MAY,
        JUNE,
    }
    assert table.periods_changed_since(warehouse.table(INDICATORS, commit=3)) == {JUNE}

    table.compact()
    assert tickers(warehouse.read(INDICATORS)) == "AEF"
    assert len(table.unused_folders()) == 4


def test_reading_one_month_prunes_other_partitions(spark, warehouse):
    table = warehouse.table(INDICATORS)
    table.replace(rows(spark, A="04-30", B="05-01", D="06-01"))
    assert [Path(file).parent.name for file in table.read([MAY]).inputFiles()] == [
        f"month={MAY}"
    ]
    assert [
        Path(file).parent.name
        for file in table.read_since(date(2024, 6, 1)).inputFiles()
    ] == [f"month={JUNE}"]


def test_failed_write_preserves_existing_data(spark, warehouse):
    warehouse.table(INDICATORS).replace(rows(spark, A="04-30"))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('lost'), 'B') AS ticker", "DATE '2024-04-30' AS date"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table(INDICATORS).replace(failing_df)
    assert tickers(warehouse.read(INDICATORS)) == "A"


def test_concurrent_commit_is_rejected(spark, warehouse):
    first_writer = warehouse.table(INDICATORS)
    second_writer = warehouse.table(INDICATORS)
    first_writer.replace(rows(spark, A="04-30"))
    with pytest.raises(ConcurrentCommitError):
        second_writer.replace(rows(spark, B="04-30"))
    assert tickers(warehouse.read(INDICATORS)) == "A"


def test_adopted_source_files_are_not_copied_or_modified(warehouse, tmp_path):
    source = write_landing_files(
        tmp_path / "in",
        raw_stock_prices=[bar("A", date(2024, 5, 2), 1), bar("B", date(2024, 6, 3), 2)],
    )
    original_contents = {
        file: file.read_bytes() for file in Path(source).rglob("0*.parquet")
    }
    warehouse.adopt(source, PRICES)
    assert not list(Path(warehouse.folder).rglob("*.parquet"))

    prices = warehouse.table(PRICES)
    prices.replace_periods(prices.read([JUNE]).replace("B", "C"), [JUNE])
    warehouse.adopt(source, PRICES)
    assert tickers(warehouse.read(PRICES)) == "AC"
    assert {
        file: file.read_bytes() for file in Path(source).rglob("0*.parquet")
    } == original_contents


def test_rewrites_preserve_null_date_rows_for_quality_checks(warehouse, tmp_path):
    bars = [bar("A", None, 1), bar("B", date(2024, 6, 3), 2)]
    warehouse.adopt(write_landing_files(tmp_path / "in", raw_stock_prices=bars), PRICES)
    prices = warehouse.table(PRICES)
    prices.replace_periods(prices.read([JUNE]), [JUNE])
    prices.compact()
    assert (tickers(prices.read()), tickers(prices.read_since(date(2024, 1, 1)))) == (
        "AB",
        "B",
    )


def test_adopt_raises_for_missing_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(str(tmp_path / "nowhere"), PRICES)
    assert not warehouse.table(PRICES).exists


def test_unwritten_base_table_reads_empty_but_unbuilt_mart_raises(warehouse):
    assert collect_rows(warehouse.read(PRICES)) == []
    with pytest.raises(FileNotFoundError):
        warehouse.read(INDICATORS)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "trial")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


@pytest.mark.parametrize("name", ["diary", INDICATORS])
def test_appends_trigger_tiered_compaction(spark, warehouse, monkeypatch, name):
    monkeypatch.setattr("quotemill.sources.table.COMPACT_EVERY", 3)
    folder_counts = []
    for ticker in "ABCDEFGHI":
        warehouse.table(name).append(rows(spark, **{ticker: "05-01"}))
        folder_counts.append(
            len({Path(file).parent for file in warehouse.read(name).inputFiles()})
        )
    assert tickers(warehouse.read(name)) == "ABCDEFGHI"
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]


def test_latest_commit_lookup_uses_few_existence_checks_and_no_listing(warehouse):
    warehouse.table(PRICES).create()
    [first_commit_file] = Path(warehouse.folder).glob("*/commit-*.json")
    for commit in range(2, 8641):
        first_commit_file.with_name(f"commit-{commit:08d}.json").write_text(
            first_commit_file.read_text()
        )
    with (
        mock.patch.object(
            Storage, "exists", autospec=True, side_effect=Storage.exists
        ) as mock_exists,
        mock.patch.object(Storage, "names", side_effect=AssertionError),
    ):
        assert warehouse.table(PRICES).commit == 8640
    assert mock_exists.call_count < 30


def test_unused_folders_excludes_snapshots_referenced_by_marts(spark, warehouse):
    upsert_extracts(
        warehouse,
        make_df(spark, "price_extracts", [make_extract(1, "A", RUN_DATE, 1.0)]),
    )
    build_indicators(warehouse, RUN_DATE)
    warehouse.table(PRICES).compact()
    assert warehouse.unused_folders(PRICES) == []
    build_indicators(warehouse, RUN_DATE)
    assert len(warehouse.unused_folders(PRICES)) == 1
