"""Shared fixtures: one local Spark session, test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

TABLES = ["access_log", "ip_rules", "visit_log", "corpus_lines", "person_lines",
          "coded_lines", "math_scores"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="quarry-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    from quarry.session import build_session

    session = build_session(
        "local[4]", app_name="quarry-tests", shuffle_partitions=8,
        **{"spark.sql.warehouse.dir": str(scratch / "warehouse"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided checkpoint folder: use a fresh one.
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    session.conf.set("quarry.work.dir", str(scratch / "work"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root().parent / "odd"
    if not path.exists():
        path = data_root() / "odd"
    return str(path)


def normalise(value):
    """Comparable form of a result cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
