"""A folder-backed warehouse of base tables, quarantine tables, marts and streaming outputs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import table_path
from quotemill.sources.schemas import WAREHOUSE_SCHEMAS
from quotemill.sources.table import BY_MONTH, Partitioning, Table

PRICES = "raw_stock_prices"
METADATA = "stock_metadata"
INDICES = "market_indices"
RUN_LOG = "run_logs"
BASE_TABLES = (PRICES, METADATA, INDICES, RUN_LOG)

STAGED_PRICES = "stg_stock_prices"
STAGED_METADATA = "stg_stock_metadata"
LATEST_PRICES = "vw_latest_prices"

INDICATORS = "fct_technical_indicators"
PERFORMANCE = "fct_daily_performance"
PORTFOLIO = "fct_portfolio_analytics"
MARTS = (INDICATORS, PERFORMANCE, PORTFOLIO)

REJECTED_PAYLOADS = "rejected_payloads"
REJECTED_EXTRACTS = "rejected_extracts"
REJECTED_REQUESTS = "rejected_requests"

LATEST_BARS = "latest_bars"
CURRENT_INDICATORS = "current_indicators"
SEEN_EXTRACTS = "seen_extracts"
FEED_QUALITY = "feed_quality"
SEEN_RUN_EVENTS = "seen_run_events"
RUN_DURATIONS = "run_durations"
FIRST_RATINGS = "first_ratings"
RATING_CHANGES = "rating_changes"

_PARTITIONINGS = {
    **dict.fromkeys((PRICES, INDICATORS, PERFORMANCE), BY_MONTH),
    **dict.fromkeys(
        (SEEN_RUN_EVENTS, RUN_DURATIONS), Partitioning("execution_date", "day")
    ),
    SEEN_EXTRACTS: Partitioning("fetch_date", "day"),
}


def quarantine_table_name(base_table: str) -> str:
    """Return the name of the quarantine table for rows rejected while adopting ``base_table``."""
    return f"rejected_{base_table}"


class Warehouse:
    """The tables stored under ``folder``. Each table supports one writer at a time, with snapshot isolation for readers.

    ``pinned_commits`` maps table names to the commit at which they are opened by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pinned_commits: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._pinned = pinned_commits or {}

    def table(self, name: str, commit: int | None = None) -> Table:
        """Open a table at ``commit``, defaulting to its pinned commit or, if unpinned, the latest."""
        commit = self._pinned.get(name) if commit is None else commit
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            WAREHOUSE_SCHEMAS.get(name),
            _PARTITIONINGS.get(name),
            commit,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create_missing_tables(self) -> None:
        for name in BASE_TABLES:
            self.table(name).create()

    def adopt(self, source_folder: str, *names: str) -> None:
        """Create the named base tables, if missing, from the Parquet data in ``source_folder`` without validation."""
        for name in names:
            self.table(name).create(adopt=table_path(source_folder, name))

    def materialize(
        self,
        df: DataFrame,
        name: str,
        materialization: Literal["table", "view"] = "table",
        rebalance: bool = True,
        **notes: object,
    ) -> DataFrame:
        """Publish ``df`` as a table or view that SQL can query by ``name``, and return the published DataFrame.

        A table is fully overwritten and committed with ``notes``; a view only registers the query plan.
        See `Table.replace` for when ``rebalance`` is unnecessary.
        """
        if materialization == "table":
            table = self.table(name)
            table.notes = notes
            table.replace(df, rebalance)
            df = table.read()
        df.createOrReplaceTempView(name)
        return df

    def unused_folders(self, name: str) -> list[str]:
        """List a base table's removable folders, excluding those of the snapshot that the marts were built from."""
        mart_source_commit = (
            self.table(INDICATORS).notes.get("prices") if name == PRICES else None
        )
        return self.table(name).unused_folders(self.table(name, mart_source_commit))

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because neither is usable alone."""
        return f"{self.folder}/checkpoints/{stream_name}"
