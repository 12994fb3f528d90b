from __future__ import annotations

from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.fixture
def without_python(written_plans: list[str]) -> Iterator[None]:
    """Fail the test if a captured plan contains a Python UDF, Cartesian product or nested loop join."""
    yield
    assert written_plans
    for node in ("EvalPython", "InPandas", "InArrow", "CartesianProduct", "NestedLoop"):
        assert not any(node in plan for plan in written_plans)
