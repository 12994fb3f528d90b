"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails mid-write. Instead, each change is written to a new folder,
followed by a small commit file listing the folders that make up the table. Readers use the latest commit file and never
see uncommitted output. Nothing is deleted; `Table.unused_folders` lists the folders that a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import literal
from quotemill.sources.files import empty_dataframe
from quotemill.sources.schemas import Schema, to_ddl
from quotemill.sources.storage import Storage

FIRST_COMMIT = 1
# Tiered compaction: a partition's segments are merged once this many accumulate at the same level. Each row is
# rewritten only a few times, and log and quarantine tables keep a low segment count at any size.
COMPACT_EVERY = 16
# Writes to at most this many partitions, such as daily loads, skip the shuffle: each task may write one file to each.
FEW_PERIODS = 3


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since the table was opened. The job is safe to retry."""


class Partitioning(NamedTuple):
    """Monthly or daily partitioning on a date column.

    Each partition (period) is identified by its start date, such as ``2024-06-01``.
    """

    column: str
    unit: Literal["month", "day"] = "month"

    @property
    def period(self) -> str:
        return f"trunc({self.column}, 'month')" if self.unit == "month" else self.column

    def period_of(self, day: date) -> str:
        return str(day.replace(day=1) if self.unit == "month" else day)

    def within(self, periods: Iterable[str]) -> str:
        """Build a SQL predicate for rows in ``periods``. Its range bounds allow Parquet predicate pushdown."""
        date_literals = [f"DATE '{period}'" for period in sorted(periods)]
        return f"{self.column} BETWEEN {date_literals[0]} AND last_day({date_literals[-1]}) AND {self.period} IN ({', '.join(date_literals)})"

    def count(self, df: DataFrame) -> dict[str, int]:
        """Return the row count per partition. The collected result is bounded by the number of calendar periods."""
        return dict(
            df.selectExpr(f"string({self.period}) AS period")
            .groupBy("period")
            .count()
            .collect()
        )


BY_MONTH = Partitioning("date")


@dataclass(frozen=True)
class Segment:
    """A set of Parquet files in a table, with its partitions (``periods``, if known) and compaction level (``merges``)."""

    path: str
    periods: list[str] | None = None
    superseded: list[str] = field(default_factory=list)
    merges: int = 0

    @property
    def is_adopted(self) -> bool:
        return not self.path.startswith("data/")

    def may_hold(self, periods: Collection[str]) -> bool:
        candidate_periods = set(periods).difference(self.superseded)
        return bool(
            candidate_periods
            if self.periods is None
            else candidate_periods.intersection(self.periods)
        )

    def without(self, periods: Collection[str]) -> Segment | None:
        """Return the segment with ``periods`` marked as superseded, or ``None`` if no live partitions remain."""
        if not self.may_hold(periods):
            return self
        remaining = replace(self, superseded=sorted({*self.superseded, *periods}))
        return (
            remaining
            if self.periods is None or remaining.may_hold(self.periods)
            else None
        )


class Table:
    """A table snapshot at the given ``commit``, or at the latest commit when opened.

    With a ``partitioning``, each partition has its own folder and can be read and overwritten independently.
    Job metadata in ``notes`` is persisted with the next commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema | None = None,
        partitioning: Partitioning | None = None,
        commit: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partitioning = partitioning
        self._storage = Storage(spark, folder)
        self._segments: list[Segment] = []
        self.notes: dict = {}
        self.commit = self._newest_commit() if commit is None else commit
        if self.commit:
            manifest = json.loads(
                self._storage.read_text(self._commit_path(self.commit))
            )
            self.schema = manifest["schema"]
            self.notes = manifest["notes"]
            self._segments = [
                Segment(*segment.values()) for segment in manifest["segments"]
            ]

    @property
    def exists(self) -> bool:
        return self.commit >= FIRST_COMMIT

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Non-matching folders are pruned before file listing."""
        df = self._read(
            segment
            for segment in self._segments
            if periods is None or segment.may_hold(periods)
        )
        return df.filter(self.partitioning.within(periods)) if periods else df

    def read_since(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the rows in an inclusive date range. Non-matching folders are pruned before file listing."""
        start_period = self.partitioning.period_of(start_date)
        overlapping = (
            segment
            for segment in self._segments
            if segment.periods is None
            or any(
                start_period <= period <= str(end_date) for period in segment.periods
            )
        )
        return self._read(overlapping).filter(
            f"{self.partitioning.column} BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )

    def periods_changed_since(self, earlier_snapshot: Table) -> set[str] | None:
        """Return the partitions that may have changed since ``earlier_snapshot``, or ``None`` if any could have."""
        old_segments, new_segments = (
            {segment.path: segment for segment in table._segments}
            for table in (earlier_snapshot, self)
        )
        changed_periods: set[str] = set()
        for path, segment in {**old_segments, **new_segments}.items():
            if path in old_segments and path in new_segments:
                changed_periods.update(
                    set(segment.superseded).difference(old_segments[path].superseded)
                )
            elif segment.periods is None:
                return None
            else:
                changed_periods.update(
                    set(segment.periods).difference(segment.superseded)
                )
        return changed_periods

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist, either empty or backed by the external Parquet data at ``adopt``.

        Adopted data is read in place. It is not copied or modified, and must remain at that path.
        """
        if not self.exists:
            self._publish([self._adopted(adopt)] if adopt else [])

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table's data and schema with ``df``.

        ``rebalance`` is unnecessary if each Spark partition of ``df`` holds rows for only one table partition.
        """
        self.schema = dict(df.dtypes)
        self._publish(self._write(df, rebalance=rebalance))

    def append(self, df: DataFrame, periods: Collection[str] | None = None) -> None:
        """Append ``df``. Passing its target partitions as ``periods`` can avoid a shuffle."""
        self._publish(self._merged(self._segments + self._write(df, periods)))

    def replace_periods(self, df: DataFrame, periods: Collection[str]) -> None:
        """Overwrite only the partitions in ``periods``. Every row of ``df`` must belong to one of them."""
        if periods:
            retained_segments = [
                remaining
                for segment in self._segments
                if (remaining := segment.without(periods))
            ]
            self._publish(retained_segments + self._write(df, periods))

    def compact(self) -> None:
        """Rewrite the table into one folder, merging small appends and removing any dependency on adopted data."""
        self.replace(self.read())

    def unused_folders(self, *retained_snapshots: Table) -> list[str]:
        """List the data folders not referenced by this commit or by ``retained_snapshots``.

        The result includes the uncommitted folders of jobs that are still running.
        """
        segments = (
            segment
            for table in (self, *retained_snapshots)
            for segment in table._segments
        )
        referenced = {
            segment.path.split("/")[1] for segment in segments if not segment.is_adopted
        }
        return [
            f"{self.folder}/data/{name}"
            for name in self._storage.names(f"{self.folder}/data")
            if name not in referenced
        ]

    def _adopted(self, path: str) -> Segment:
        source_storage = Storage(self.spark, path)
        if not source_storage.exists(path):
            raise FileNotFoundError(f"there is nothing to adopt at {path}")
        return Segment(source_storage.absolute(path))

    def _read(self, segments: Iterable[Segment]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.folder}")
        path_groups: dict[tuple[str, ...], list[str]] = {}
        for segment in segments:
            location = (
                segment.path if segment.is_adopted else f"{self.folder}/{segment.path}"
            )
            path_groups.setdefault(tuple(segment.superseded), []).append(location)
        scans = [
            self._scan(paths, superseded) for superseded, paths in path_groups.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema)
        )

    def _scan(self, paths: list[str], superseded: Collection[str]) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
        return (
            df.filter(f"({self.partitioning.within(superseded)}) IS NOT TRUE")
            if superseded
            else df
        )

    def _write(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> list[Segment]:
        self.schema = self.schema or dict(df.dtypes)
        columns = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.schema.items()
        ]
        relative_path = f"data/{self.commit + 1:08d}-{uuid.uuid4().hex}"
        target_path = f"{self.folder}/{relative_path}"
        if self.partitioning is None:
            df.selectExpr(*columns).write.parquet(target_path)
            return [Segment(relative_path)]

        date_column, unit = self.partitioning
        output_df = df.selectExpr(*columns, f"{self.partitioning.period} AS {unit}")
        if rebalance and (periods is None or len(periods) > FEW_PERIODS):
            # Rebalancing splits large partitions across tasks and produces files of the advisory size.
            output_df = output_df.hint("rebalance", unit)
        sort_columns = [
            column for column in ("ticker", date_column) if column in self.schema
        ]
        output_df.sortWithinPartitions(unit, *sort_columns).write.partitionBy(
            unit
        ).parquet(target_path)
        partition_folders = [
            name
            for name in self._storage.names(target_path)
            if name.startswith(f"{unit}=")
        ]
        return [
            Segment(f"{relative_path}/{name}", re.findall(r"\d{4}-\d\d-\d\d", name))
            for name in partition_folders
        ]

    def _merged(self, segments: list[Segment]) -> list[Segment]:
        """Recursively compact each group of at least `COMPACT_EVERY` segments with the same level and partitions."""
        segment_groups: dict[tuple, list[Segment]] = {}
        for segment in segments:
            if not segment.is_adopted:
                segment_groups.setdefault(
                    (segment.merges, *(segment.periods or ())), []
                ).append(segment)
        for (level, *periods), group in segment_groups.items():
            if len(group) >= COMPACT_EVERY:
                compacted = [
                    replace(new_segment, merges=level + 1)
                    for new_segment in self._write(self._read(group), periods)
                ]
                return self._merged(
                    [segment for segment in segments if segment not in group]
                    + compacted
                )
        return segments

    def _publish(self, segments: list[Segment]) -> None:
        manifest = {
            "schema": dict(self.schema),
            "notes": self.notes,
            "segments": list(map(asdict, segments)),
        }
        try:
            self._storage.publish_text(
                self._commit_path(self.commit + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.folder} was changed after commit {self.commit}"
            ) from error
        self.commit += 1
        self._segments = segments

    def _commit_path(self, commit: int) -> str:
        return f"{self.folder}/commit-{commit:08d}.json"

    def _newest_commit(self) -> int:
        """Return the latest commit number, or 0 if there is none.

        Commit numbers are contiguous, so exponential search needs only a few existence checks and no file listing.
        """

        def is_missing(commit: int) -> bool:
            return not self._storage.exists(self._commit_path(commit))

        upper_bound = FIRST_COMMIT
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
