import os
from pathlib import Path

import pytest

from flightlens.session import (
    BROADCAST_BYTES_KEY,
    GROUP_ROWS_KEY,
    build_session,
    overridden,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(request, spark):
    """Run a test twice: with the default config, then with thresholds that disable broadcasts and split groups."""
    large_data_conf = {
        BROADCAST_BYTES_KEY: "0",
        GROUP_ROWS_KEY: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(
        spark, large_data_conf if request.param == "large-data plan" else {}
    ):
        yield
