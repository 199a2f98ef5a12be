import os
import tempfile
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import DEFAULT_CONF

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Record time ``seconds`` after 2024-01-01 00:00 UTC."""
    return EPOCH + timedelta(seconds=seconds)


def secs(value: datetime) -> float:
    """Seconds after 2024-01-01 UTC of a collected timestamp (naive, local)."""
    return value.timestamp() - EPOCH.timestamp()


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("ledgerflow-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    checkpoints = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    builder = builder.config("spark.checkpoint.dir", checkpoints)
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sample tables (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def small_blocks():
    """Cut the sample tables into several seq blocks, as large tables are."""
    from ledgerflow.operators import ordering
    saved = ordering.ROWS_PER_BLOCK
    ordering.ROWS_PER_BLOCK = 2_500
    yield
    ordering.ROWS_PER_BLOCK = saved
