"""Shared fixtures for the Spark session and the test table directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from postvigil.session import build_session
from postvigil.sources.schemas import TABLE_SCHEMAS
from tests.awkward import EDGE_CASE_ROWS
from tests.support import read_table, write_tables

LOOKUP_TABLES = (
    "requested_subreddits",
    "watch_terms",
    "stop_words",
    "sentiment_lexicon",
    "sentiment_phrases",
    "gazetteer",
    "geocodes",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a large, fractional-hour UTC offset to verify that no result depends on the time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    settings |= {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that holds the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a directory of tables with a few thousand sample posts plus the edge-case rows."""
    tables = {
        name: read_table(samples / "sf0.01", name) + EDGE_CASE_ROWS.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def make_tables(data_dir, tmp_path):
    """Return a factory that writes the given tables to a directory.

    Unspecified lookup tables are copied from ``data_dir``, and all other tables are empty.
    """

    def _make_tables(**tables) -> str:
        defaults = {
            name: read_table(data_dir, name) if name in LOOKUP_TABLES else []
            for name in TABLE_SCHEMAS
        }
        return write_tables(tmp_path / "tables", **defaults | tables)

    return _make_tables
