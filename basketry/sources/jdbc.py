"""The shop tables over JDBC: parallel snapshots in, batched appends out.

A snapshot reads each table in ``partitions`` parallel range scans on its
integer key; the bounds come from one ``MIN``/``MAX`` query run by the
database. Credentials travel as connection properties, never inside the URL.
Timestamps are read as TIMESTAMP_NTZ, matching the shop's zone-less times,
and every table is checked against its declared schema before it is
written, so a column the database narrowed or widened is an error rather
than a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schema as S
from basketry.sources.tables import conform_schema, table_path, table_row_counts

# Spark types the database columns are read as, per table.
CUSTOM_SCHEMAS = {
    "customers": "id BIGINT, email STRING, name STRING, created_at TIMESTAMP_NTZ",
    "products": "id BIGINT, name STRING, price DECIMAL(10,2), created_at TIMESTAMP_NTZ",
    "shop_orders": "id BIGINT, customer_id BIGINT, created_at TIMESTAMP_NTZ",
    "order_items": "id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
    "total_price DECIMAL(10,2)",
}


def jdbc_options(url: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "preferTimestampNTZ": "true"}
    opts.update(properties or {})
    return opts


def key_bounds(
    spark: SparkSession, url: str, table: str, key: str = "id", properties=None
) -> tuple[int | None, int | None]:
    """(min, max) of a table's key, computed by the database."""
    opts = jdbc_options(url, properties)
    opts["query"] = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(**opts).load().first()
    return (row[0], row[1]) if row else (None, None)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    db_table: str | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one shop table in parallel key-range scans and check its schema."""
    source = db_table or name
    opts = jdbc_options(url, properties)
    opts.update({"dbtable": source, "customSchema": CUSTOM_SCHEMAS[name]})
    lo, hi = key_bounds(spark, url, source, "id", properties)
    if lo is not None and hi is not None and hi > lo and partitions > 1:
        opts.update(
            {
                "partitionColumn": "id",
                "lowerBound": str(lo),
                "upperBound": str(hi + 1),
                "numPartitions": str(partitions),
            }
        )
    df = spark.read.format("jdbc").options(**opts).load()
    return conform_schema(df, S.schema_of(name), name)


def snapshot_tables_from_jdbc(
    spark: SparkSession,
    url: str,
    store: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
    db_tables: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the four shop tables into Parquet under ``store``; row counts."""
    written = {}
    for name in S.LOAD_ORDER:
        df = read_jdbc_table(
            spark, url, name, (db_tables or {}).get(name), partitions, properties
        )
        df.write.mode("errorifexists").parquet(table_path(store, name))
        written[name] = spark.read.parquet(table_path(store, name))
    return table_row_counts(written)


def append_jdbc_table(
    df: DataFrame,
    url: str,
    name: str,
    db_table: str | None = None,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Append checked rows to a database table in batched inserts.

    Rows keep the ids they were given; a database sequence behind the key is
    not advanced by them.
    """
    opts = jdbc_options(url, properties)
    opts.update({"dbtable": db_table or name, "batchsize": str(batch_size)})
    conform_schema(df, S.schema_of(name), name).write.format("jdbc").options(**opts).mode(
        "append"
    ).save()
