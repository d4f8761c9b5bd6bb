"""Report jobs: SQL report files, report materialisation and chart datasets.

Each job writes its results as Parquet tables and returns one status row per
result. Every run has a folder of its own below the output folder, named so that the
latest comes last in name order; results of earlier runs stay readable. A result's row count is read back from
the written files (Parquet footers hold it), so nothing is collected to the
driver but the status rows. Errors surface on write: a lazily failing query
(a division by zero, say) fails its own write job, whose output is never
committed, and the job records it and carries on.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import charts as C
from basketry.operators import reports as R
from basketry.session import remove_own_folder
from basketry.sources.tables import shop_tables

# The names under which SQL report files see the shop tables.
SQL_VIEW_NAMES = {
    "customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "order_items": "order_items",
}

STATUS_SCHEMA = "report string, status string, row_count bigint, error string"


@contextmanager
def shop_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Show the tables under the names that SQL reports use; then restore the session's own views."""
    names = SQL_VIEW_NAMES.values()
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in names}
    for name, view in SQL_VIEW_NAMES.items():
        tables[name].createOrReplaceTempView(view)
    try:
        yield
    finally:
        for view in names:
            spark.catalog.dropTempView(view)
        for view, rows in own.items():
            rows.createOrReplaceTempView(view)


def read_sql_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        text = f.read().strip()
    return text[:-1].rstrip() if text.endswith(";") else text


def run_sql_report(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Run one SQL report file against the shop tables; return its result."""
    with shop_views(spark, tables):
        return spark.sql(read_sql_file(path))


def packaged_reports_dir() -> str:
    """The folder of SQL reports shipped with the library."""
    return str(resources.files("basketry") / "sql")


def run_packaged_report(spark: SparkSession, store: str, name: str = "top_customers") -> DataFrame:
    """Run one of the library's own SQL report files over a store."""
    path = os.path.join(packaged_reports_dir(), f"{name}.sql")
    return run_sql_report(spark, shop_tables(spark, store), path)


def new_run_folder(out_dir: str) -> str:
    """A folder name below ``out_dir`` that no other run has, later ones after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{out_dir.rstrip('/')}/run-{now:%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new Parquet table in a run's own folder and return its row count.

    If that fails, nothing of it stays.
    """
    try:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path).count()
    except Exception:
        remove_own_folder(df.sparkSession, path)
        raise


def _message(err: Exception) -> str:
    return str(err).strip() or type(err).__name__


def run_report_folder(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, out_dir: str
) -> DataFrame:
    """Run every ``*.sql`` file directly in ``folder``, in name order.

    Each result is written to ``<out_dir>/<run>/<stem>``; one status row per file:
    report, status ('ok' or 'error'), row_count, error.
    """
    run = new_run_folder(out_dir)
    names = sorted(
        n for n in os.listdir(folder)
        if n.endswith(".sql") and os.path.isfile(os.path.join(folder, n))
    )
    rows = []
    for name in names:
        stem = name[: -len(".sql")]
        try:
            df = run_sql_report(spark, tables, os.path.join(folder, name))
            n = write_counted(df, f"{run}/{stem}")
            rows.append((stem, "ok", n, None))
        except Exception as err:  # a failing report is recorded, not raised
            rows.append((stem, "error", None, _message(err)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _write_all(
    spark: SparkSession,
    builders: dict[str, Callable[[], DataFrame]],
    out_dir: str,
    label: str,
    keep_going: bool,
) -> DataFrame:
    run, rows = new_run_folder(out_dir), []
    for name, build in builders.items():
        try:
            rows.append((name, write_counted(build(), f"{run}/{name}")))
        except Exception:
            if not keep_going:
                raise
            rows.append((name, None))
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def report_builders(tables: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    # Tables are listed when first used: children first, so that no row lacks its parent.
    it, orr, pr, cu = (tables[t] for t in ("order_items", "shop_orders", "products", "customers"))
    return {
        "top_customers": lambda: R.top_customers(cu, orr, it),
        "top_products": lambda: R.top_products(pr, it),
        "avg_order_value": lambda: R.avg_order_value(cu, orr, it),
        "most_expensive_order_per_customer": lambda: R.most_expensive_order_per_customer(
            cu, orr, it
        ),
        "customers_with_many_orders": lambda: R.customers_with_many_orders(cu, orr),
        "never_ordered_products": lambda: R.never_ordered_products(pr, it),
        "orders_per_month": lambda: R.orders_per_month(orr),
        "order_totals": lambda: R.order_totals(it).select(
            "order_id", F.col("order_total").cast("decimal(20,2)").alias("order_total")
        ),
    }


def materialize_reports(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Compute the eight reports over one reading of the tables and write each.

    ``tables`` are DataFrames whose file lists were fixed when they were
    created, so every report reads the same snapshot of an append-only store.
    """
    with shared_order_totals(tables):
        return _write_all(spark, report_builders(tables), out_dir, "report", keep_going=False)


@contextmanager
def shared_order_totals(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    """Keep the per-order totals cached while several reports are written.

    Four reports start from the same aggregation of the lines; Spark's cache
    manager substitutes the cached result into every plan that contains it,
    so the lines are aggregated once. Cached blocks lost with an executor
    are recomputed from their lineage.
    """
    totals = R.order_totals(tables["order_items"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield totals
    finally:
        totals.unpersist()


def chart_builders(tables: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    # Tables are listed when first used: children first, so that no row lacks its parent.
    it, orr, pr, cu = (tables[t] for t in ("order_items", "shop_orders", "products", "customers"))
    return {
        "customer_spend_labels": lambda: C.customer_spend_labels(cu, orr, it),
        "product_revenue_labels": lambda: C.product_revenue_labels(pr, it),
        "monthly_order_series": lambda: C.monthly_order_series(orr),
        "customer_order_count_series": lambda: C.customer_order_count_series(cu, orr),
        "largest_order_series": lambda: C.largest_order_series(cu, orr, it),
        "avg_order_value_series": lambda: C.avg_order_value_series(cu, orr, it),
        "order_value_histogram": lambda: C.order_value_histogram(cu, orr, it),
        "never_ordered_count": lambda: R.never_ordered_count(pr, it),
    }


def report_chart_data(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Build and write every chart dataset; a failed one gets a null row_count."""
    with shared_order_totals(tables):
        return _write_all(spark, chart_builders(tables), out_dir, "dataset", keep_going=True)


def run_packaged_report_from_store(spark: SparkSession, store: str) -> DataFrame:
    return run_packaged_report(spark, store)
