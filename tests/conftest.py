import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from boardpulse.session import build_session
from tests.comparing import physical_plan
from tests.datasets import make_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual time zone so that every test also checks that results don't depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The same queries run on several datasets; a larger codegen cache avoids recompiling them.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of all checkpointed or written DataFrames, which the final plan no longer shows."""
    plans = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or write(df)),
    )
    return plans
