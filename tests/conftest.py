import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.session import RECOMMENDED_CONF

ROOT = Path(__file__).resolve().parents[1]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_dirs() -> list[str]:
    """The folders every SQL comparison runs on: sf0.01, and the odd copy when present."""
    dirs = [data_dir() / "sf0.01"]
    odd = data_dir() / "odd"
    if odd.is_dir():
        dirs.append(odd)
    return [str(d) for d in dirs]


@pytest.fixture(scope="session")
def spark():
    # Python workers start from the JVM's environment; let them import the package.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(ROOT), os.environ.get("PYTHONPATH", "")) if p)
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", "6g")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")
