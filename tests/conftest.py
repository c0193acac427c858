from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the small ``odd`` copy), from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("alignkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.executorEnv.PYTHONPATH", str(REPO))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables full of nulls and repeated keys, beside the scale folders."""
    path = data_dir() / "odd"
    if not path.is_dir():
        pytest.skip(f"no odd-rows copy of the tables in {path.parent}")
    return str(path)


@pytest.fixture
def write(spark, tmp_path):
    """Writes rows, given as dictionaries, as tables of one folder; columns left out are null."""

    from alignkit.sources.tables import SCHEMAS, table_path

    def tables(**rows: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            full = [tuple(row.get(field) for field in schema.names) for row in rows.get(name, [])]
            spark.createDataFrame(full, schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return tables
