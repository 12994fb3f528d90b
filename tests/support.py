"""Test data builders and assertion helpers. All tickers, companies and prices in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from quotemill.plans.statements import statement
from quotemill.sources.schemas import PRICE_TYPE, SCHEMAS, to_ddl
from quotemill.sources.storage import Storage

RUN_DATE = date(2024, 6, 27)
NOW = datetime(2024, 6, 28)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(12, 4),
}


def get_test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def weekdays(count: int, last: date = RUN_DATE) -> list[date]:
    """Return the latest ``count`` weekdays on or before ``last``, in ascending order."""
    days = (last - timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def bar(
    ticker: str | None, day: date | None, close: float | None, **others: object
) -> dict:
    """Build a price bar with open equal to close and no high or low, unless overridden by ``others``."""
    return {
        "ticker": ticker,
        "date": day,
        "open": close,
        "close": close,
        "adj_close": close,
        "volume": 1000,
        **others,
    }


def make_price_history(
    ticker: str, closes: Sequence[float | None], last: date = RUN_DATE
) -> list[dict]:
    return [
        bar(ticker, day, close)
        for day, close in zip(weekdays(len(closes), last), closes)
    ]


def instrument(ticker: str, **others: object) -> dict:
    return {
        "ticker": ticker,
        "company_name": f"{ticker} Works",
        "sector": "Tools",
        "is_active": True,
        **others,
    }


def make_extract(
    record_id: int,
    ticker: str | None,
    day: date | None,
    close: float | None,
    hour: int = 18,
    **others: object,
) -> dict:
    metadata = {
        "extract_id": record_id,
        "batch_id": 1,
        "fetched_at": datetime(2024, 6, 27, hour),
    }
    return {**metadata, **bar(ticker, day, close, **others)}


def make_quote(close: object, volume: object = "1000") -> dict:
    return {
        "1. open": close,
        "2. high": close,
        "3. low": close,
        "4. close": close,
        "5. volume": volume,
    }


def make_response(
    record_id: int,
    ticker: str,
    closes: Mapping[date, float] | str | None,
    fetched_at: datetime | None = None,
) -> dict:
    """Build a raw API response record from closing prices by date, or from a literal response body."""
    body = closes
    if isinstance(closes, Mapping):
        body = json.dumps(
            {
                "Time Series (Daily)": {
                    str(day): make_quote(str(close)) for day, close in closes.items()
                }
            }
        )
    return {
        "payload_id": record_id,
        "ticker": ticker,
        "fetched_at": fetched_at or datetime(2024, 6, 27, 18),
        "body": body,
    }


def make_corporate_action(
    record_id: int, ticker: str | None, ex_date: date | None, **terms: object
) -> dict:
    """Build a corporate action notice: a dividend if ``terms`` includes ``cash_amount``, otherwise a split."""
    action = {
        "ticker": ticker,
        "ex_date": ex_date,
        "action_type": "dividend" if "cash_amount" in terms else "split",
    }
    return {
        "notice_id": record_id,
        "announced_at": datetime(2024, 1, 1),
        **action,
        **terms,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing values are null, except ``id``, which gets a UUID."""
    schema = SCHEMAS[table_name]

    def get_value(row: Mapping, column: str) -> object:
        value = row.get(column, str(uuid.uuid4()) if column == "id" else None)
        return (
            Decimal(str(value))
            if schema[column] == PRICE_TYPE and value is not None
            else value
        )

    arrow_schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [{column: get_value(row, column) for column in schema} for row in rows],
        arrow_schema,
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(SCHEMAS[table_name])
    )


def write_landing_files(
    input_dir: Path | str, **tables: Iterable[Mapping] | pa.Table
) -> str:
    """Atomically add one Parquet file to each given table, so a running stream never reads a partial file."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        temp_file = table_dir / "_draft"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            temp_file,
        )
        temp_file.rename(table_dir / f"{file_index:03d}.parquet")
    return str(input_dir)


def create_input_folder(input_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Create a directory containing all input tables. Those omitted from ``tables`` are empty."""
    return write_landing_files(input_dir, **{**dict.fromkeys(SCHEMAS, ()), **tables})


def run_duckdb(input_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``input_dir``, substituting any passed in ``overrides``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else pq.read_table(f"{input_dir}/{name}.parquet")
                ),
            )
        return connection.sql(sql).to_arrow_table()


def compute_expected(
    input_dir: str, query_name: str, **overrides: pa.Table
) -> pa.Table:
    return run_duckdb(input_dir, statement(query_name), **overrides)


def collect_rows(result: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def column(result: DataFrame, name: str, *sort_columns: str) -> list:
    return [row[name] for row in collect_rows(result, *sort_columns)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        collect_rows(actual, *sort_columns), collect_rows(expected, *sort_columns)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


@contextmanager
def stopped_before_commit(commit_number: int) -> Iterator[None]:
    """Simulate a crash at commit ``commit_number`` (1-based), after its data is written but before it is committed.

    All later commits also fail, as if the process had been killed.
    """
    original_publish = Storage.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(storage: Storage, path: str, text: str) -> None:
        if next(commit_counter) >= commit_number:
            raise OSError("stopped for the test")
        original_publish(storage, path, text)

    with mock.patch.object(Storage, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def opened_periods() -> Iterator[set[str]]:
    """Record the month and day partitions whose paths are read inside the ``with`` block."""
    partitions = set()
    original_read = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *paths: str) -> DataFrame:
        partitions.update(re.findall(r"/(?:month|day)=([\d-]+)", " ".join(paths)))
        return original_read(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", parquet_spy):
        yield partitions


def to_price_table(load_result: pa.Table) -> pa.Table:
    """Convert a load query's result to the ``raw_stock_prices`` schema for use in downstream reference queries."""
    return make_arrow_table("raw_stock_prices", load_result.to_pylist())
