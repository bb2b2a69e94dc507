import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_edge_case_warehouse
from tests.support import customer, make_table_df, order


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one far from UTC with daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd() -> dict:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, odd: dict
) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, odd: dict
) -> str:
    """Create a warehouse with configuration tables but no customers, orders or feeds."""
    config_tables = (
        "territories",
        "report_recipients",
        "run_requests",
        "risk_policies",
    )
    return write_edge_case_warehouse(
        tmp_path_factory.mktemp("empty"), {name: odd[name] for name in config_tables}
    )


@pytest.fixture(scope="session")
def boundary(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return customers and orders with one case on each side of every rule boundary."""
    segments = ["AUTOMOBILE"] * 3 + ["BUILDING"] * 3 + ["FURNITURE"] * 3
    segments += ["MACHINERY", "HOUSEHOLD", None, "HOUSEHOLD"]
    order_specs = [
        (1, 300, "2000000.00"),
        (2, 301, "1000000.00"),
        (3, 301, "1000000.01"),
        (4, 400, "2000000.00"),
        (5, 401, "1500000.00"),
        (6, 900, "1500000.00"),
        (6, 401, "0.01"),
        (8, 364, "100.00"),
        (9, 365, "100.00"),
        (10, 600, None),
        (11, None, "50.00"),
        (12, 511, "500.00"),
        (13, 700, "10.00"),
        (13, -32, "10.00"),
        (99, 700, "10.00"),
    ]
    customers = [
        customer(key, segment) for key, segment in enumerate(segments, start=1)
    ]
    orders = [order(key, *spec) for key, spec in enumerate(order_specs)]
    return make_table_df(spark, "dw_customers", customers), make_table_df(
        spark, "dw_orders", orders
    )
