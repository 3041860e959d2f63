"""Shared fixtures: a local Spark session and directories of edge-case and empty input tables."""

import pytest

from barcast.session import get_session
from barcast.sources.tables import SCHEMAS
from tests import odd_rows
from tests.support import make_dataframe, get_sample_tables_path


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            "spark.driver.memory": "8g",
            "spark.default.parallelism": 2,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.tables().items():
        make_dataframe(spark, rows, name).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        make_dataframe(spark, [], name).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, odd_tables):
    return odd_tables if request.param == "odd" else get_sample_tables_path("sf0.001")
