"""Reading checks the declared schema by column name and refuses mismatches."""

import os
import tempfile
from decimal import Decimal as D

import pytest

from basketry import schema as S
from basketry.sources.tables import SchemaMismatchError, read_shop_tables, read_table, table_path
from conftest import duck, duck_rows, rows_of, store
from basketry.sources.tables import READ_SHOP_TABLES_SQL


def test_row_counts_match(spark, sf001):
    assert sorted(rows_of(read_shop_tables(spark, sf001))) == sorted(
        duck_rows(duck(store("sf0.01")), READ_SHOP_TABLES_SQL)
    )


def test_columns_are_matched_by_name(spark):
    root = tempfile.mkdtemp(prefix="basketry-src-")
    # Columns in another order and one extra column: read by name, extra dropped.
    spark.createDataFrame(
        [(D("1.50"), "x", 1, None, "extra")],
        "price decimal(10,2), name string, id bigint, created_at timestamp_ntz, note string",
    ).write.parquet(table_path(root, "products"))
    df = read_table(spark, root, "products")
    assert df.schema == S.PRODUCTS
    assert [tuple(r) for r in df.collect()] == [(1, "x", D("1.50"), None)]


def test_wrong_type_or_missing_column_is_refused(spark):
    root = tempfile.mkdtemp(prefix="basketry-src-")
    spark.createDataFrame([(1, "x", 1.5, None)], S.INCOMING_PRODUCTS).write.parquet(
        table_path(root, "products")
    )
    with pytest.raises(SchemaMismatchError, match="price is double"):
        read_table(spark, root, "products")
    spark.createDataFrame([(1, 2)], "id bigint, customer_id bigint").write.parquet(
        table_path(root, "shop_orders")
    )
    with pytest.raises(SchemaMismatchError, match="missing column created_at"):
        read_table(spark, root, "shop_orders")
    assert os.path.isdir(table_path(root, "products"))
