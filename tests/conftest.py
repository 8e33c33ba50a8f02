import os
from pathlib import Path

import pytest

from flatseat.session import RECOMMENDED_SETTINGS, session_builder
from tests.awkward import generate_edge_case_tables
from tests.support import archived, collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("flatseat-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.debug.maxToStringFields", "1000")
        .config("spark.sql.maxMetadataStringLength", "10000")
        # The data spans this zone's DST change on 2025-03-30, exposing any time zone dependence.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def plain_spark(spark):
    """Return a session that uses Spark's defaults instead of the recommended settings."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(plain_spark, tmp_path_factory):
    """Return a helper that runs a job on the given messages and collects its sorted rows.

    Messages get sequential IDs and may be passed as (message, received_at) tuples. The paid seat
    types are MAW and PPP.
    """

    def run_job(job, *messages, **tables):
        message_args = (
            message if isinstance(message, tuple) else (message,)
            for message in messages
        )
        data_dir = write_tables(
            tmp_path_factory.mktemp("worked"),
            offer_messages=[
                archived(message_id, *args)
                for message_id, args in enumerate(message_args)
            ],
            seat_types=[
                {"seat_type": "MAW", "cabin_zone": "forward", "placement": "window"},
                {"seat_type": "PPP", "cabin_zone": "exit", "placement": "aisle"},
            ],
            **tables,
        )
        return collect_sorted_rows(job(plain_spark, data_dir))

    return run_job
