import os
from pathlib import Path

import pytest

from casewise.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Fail on implicit cross joins caused by a missing join key.
        "spark.sql.crossJoin.enabled": "false",
        # Dates must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("casewise tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the full-width sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, duplicates, ties, hot keys and unusual text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_full_width(tmp_path_factory) -> str:
    """Path to the edge-case tables, with typed case records that include all CSV columns."""
    data_dir = tmp_path_factory.mktemp("full_width")
    tables = made_up.make_full_width_tables()
    return made_up.write_tables(data_dir, tables, schemas=made_up.FULL_WIDTH_SCHEMAS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    tables = {name: [] for name in made_up.SCHEMAS} | {
        "symptom_catalog": made_up.catalog()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def untrained(tmp_path_factory) -> str:
    """Path to the edge-case tables filtered to the test split."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("untrained"), made_up.make_single_split_tables(False)
    )


@pytest.fixture(scope="session")
def untested(tmp_path_factory) -> str:
    """Path to the edge-case tables filtered to the training split."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("untested"), made_up.make_single_split_tables(True)
    )


@pytest.fixture
def tables(request) -> str:
    """Path to the dataset fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)
