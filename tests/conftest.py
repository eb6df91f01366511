import os
from pathlib import Path
from unittest.mock import patch

import pytest

from orderloom.operators.cleaning import Cleaning
from orderloom.scaling.limits import broadcast_threshold_bytes, task_rows
from orderloom.session import local_session
from tests.odd_shop import generate_edge_case_tables, write_shop
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving, which must not affect ``timestamp_ntz`` values."""
    session = local_session(
        cores=8,
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_plans(spark):
    """Force small inputs to use the large-data query plans."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request, spark):
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param.startswith("large") else {}
    ):
        yield


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd-shop"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty-shop"), {})


@pytest.fixture(scope="session")
def shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def cleaning_runs() -> dict:
    return {}


@pytest.fixture(scope="module")
def shared_cleaning(spark, cleaning_runs):
    """Reuse one cleaning run across queries with the same input files and scaling limits."""

    def get_or_create_cleaning(raw_orders):
        cache_key = (
            *raw_orders.inputFiles(),
            task_rows(spark),
            broadcast_threshold_bytes(spark),
        )
        if cache_key not in cleaning_runs:
            cleaning_runs[cache_key] = Cleaning(raw_orders)
        return cleaning_runs[cache_key]

    with patch("orderloom.queries.inputs.Cleaning", get_or_create_cleaning):
        yield
