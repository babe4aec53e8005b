"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from cohortmatch.session import local_session

PROJECT_TABLES = (
    "member_months", "titles", "periods", "program_snapshots", "countries",
    "badge_awards", "badges", "order_lines", "members", "lifetime",
)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="cohortmatch-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: Path):
    """A DuckDB connection with each project table registered as a view."""
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
