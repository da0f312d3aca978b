import os
from pathlib import Path

import pytest

from pulselake.operators.blocks import MAX_BLOCK_ROWS_CONF_KEY
from pulselake.operators.keyed import BROADCAST_ROWS_SETTING
from pulselake.session import build_session
from pulselake.sources.store import Store
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.create(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths on small inputs: series splitting, bin refinement and shuffle joins."""
    conf_overrides = {
        MAX_BLOCK_ROWS_CONF_KEY: "24",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    """Run a test twice: with the default configuration and with the `as_if_huge` overrides."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
