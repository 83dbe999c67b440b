import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tessera-scratch-")


TABLES = ("listings", "price_partials", "comments", "comment_posts", "points", "wide_points", "weight_sets")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _round(v, digits):
    if isinstance(v, float):
        return round(v, digits) if math.isfinite(v) else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_round(x, digits) for x in v)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_round(v, digits) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, folder, sql, digits=6):
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(duck(folder).execute(sql).fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
