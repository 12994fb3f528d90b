from __future__ import annotations

import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quotemill.session import SMALL_INPUT_SETTING, build_session
from quotemill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_test_data_path, create_input_folder, instrument, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans on small data: disable broadcast joins and salt joins to summaries."""
    overrides = {SMALL_INPUT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, overrides):
        yield


@pytest.fixture
def vanishing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(40):
            if not stop_event.wait(0.15):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def given() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return create_input_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def barren(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input folder with one active instrument and no other data."""
    return create_input_folder(
        tmp_path_factory.mktemp("barren"), stock_metadata=[instrument("ONLY")]
    )


@pytest.fixture(params=["given", "awkward", "barren"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three input datasets."""
    return request.getfixturevalue(request.param)
