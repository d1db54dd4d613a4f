from __future__ import annotations

import os
from pathlib import Path

import pytest

from churnline.session import build_session
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir}/derby.log"
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test with both the default settings and the large-data settings of `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
