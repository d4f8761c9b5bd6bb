"""Reading and appending the shop tables.

A *store* is a folder holding one Parquet table per shop table, named
``<table>.parquet`` (a single file or a folder of part files; Spark reads
both). Reading checks the file schema against the declared one by column
name: a missing column or a column of another type is an error for that
table, never a silent cast, and the result carries exactly the declared
columns in declared order. Filters and projections applied later still reach
the Parquet scan, because the check only looks at the file footer schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schema as S


class SchemaMismatchError(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def conform_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns from ``df`` after checking their types."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read one shop table from ``store`` with its declared schema."""
    df = spark.read.parquet(table_path(store, name))
    return conform_schema(df, S.schema_of(name), name)


class TableSet(Mapping):
    """Named tables of one store, each read and checked on first use.

    A job touches only the tables it names: the others are never listed or
    opened, which matters when a table is thousands of files. Each table's
    files are listed once, on first use, and kept: every plan built from one
    TableSet sees the same files of that table even if a loader appends to
    the store meanwhile. Loads append parents before children, so a job that
    must see no child without its parent while loads run takes its tables
    children first (lines, then orders, then customers and products).
    """

    def __init__(self, spark: SparkSession, store: str, names: tuple[str, ...]):
        self._spark = spark
        self._store = store
        self._names = tuple(names)
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = read_table(self._spark, self._store, name)
        return self._read[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def shop_tables(spark: SparkSession, store: str) -> TableSet:
    """The four stored tables, each checked against its declared schema."""
    return TableSet(spark, store, tuple(S.STORED))


def incoming_tables(spark: SparkSession, store: str) -> TableSet:
    """The four raw batches waiting to be loaded."""
    return TableSet(spark, store, tuple(S.INCOMING))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (every row, none dropped)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_shop_tables(spark: SparkSession, store: str) -> DataFrame:
    """Read and validate the four stored tables; report their row counts."""
    return table_row_counts(shop_tables(spark, store))


def append_table(df: DataFrame, store: str, name: str) -> None:
    """Append ``df`` (already conformed and checked) to a stored table."""
    declared = S.schema_of(name)
    conform_schema(df, declared, name).write.mode("append").parquet(
        table_path(store, name)
    )


READ_SHOP_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
"""
