"""Shared fixtures: a session-scoped SparkSession and a fresh lake per test."""

import os
from pathlib import Path

import pytest

import murmurlake
from murmurlake.lake import Lake
from murmurlake.session import create_local_session
from murmurlake.settings import VERSIONED_FORMAT, Settings

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the package from any working directory.
    paths = [str(Path(murmurlake.__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    session = create_local_session(memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so use one far from UTC.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    settings = Settings(
        str(tmp_path / "lake"),
        table_format=VERSIONED_FORMAT,
        live=False,
        starting_offsets="earliest",
        state_partitions=2,
    )
    yield Lake(spark, settings)
    for query in spark.streams.active:
        query.stop()
