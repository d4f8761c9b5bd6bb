import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from basketry.session import configure

DATA_DIR = os.environ["TEST_DATA_DIR"]
SHOP_TABLES = [
    "customers",
    "products",
    "shop_orders",
    "order_items",
    "incoming_customers",
    "incoming_products",
    "incoming_orders",
    "incoming_order_items",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketry-tests-")
    builder = configure(
        SparkSession.builder.master("local[*]").appName("basketry-tests"),
        shuffle_partitions=8,
    ).config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="basketry-out-")


def store(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def sf001():
    return store("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return store("odd")


def duck(scale_dir: str):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        path = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_rows, duck_rows_, ordered=False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_sort_key)
        duck_rows_ = sorted(duck_rows_, key=_sort_key)
    assert len(spark_rows) == len(duck_rows_)
    for a, b in zip(spark_rows, duck_rows_):
        assert a == b, (a, b)
