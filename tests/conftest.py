"""Shared test fixtures: a local Spark session and sample tables."""

import os

import pyarrow.parquet as pq
import pytest

from acuity.session import build_session
from acuity.sources.tables import SCHEMAS
from tests.awkward_rows import STATIC_TABLES, ROWS
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        overrides={
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a half-hour UTC offset and small Arrow batches to check that results depend on neither.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("awkward"), ROWS)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("empty"), {name: ROWS[name] for name in STATIC_TABLES}
    )


@pytest.fixture
def tables_of(tmp_path):
    """Return a factory that writes the given rows for each table to a temporary folder. Other tables are empty."""
    return lambda **rows_by_table: _write_tables(tmp_path, rows_by_table)


def _write_tables(folder, rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
