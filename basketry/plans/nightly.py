"""The shop's nightly run: load what is valid, then bring all reports up to date."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.jobs import new_run_folder, report_builders, shared_order_totals, write_counted
from basketry.plans.valid_rows import load_valid_shop_rows
from basketry.sources.tables import shop_tables

log = logging.getLogger(__name__)

CHANGES = "report string, row_count bigint, new_rows bigint"


def _write_reports(spark: SparkSession, store: str, folder: str) -> dict[str, int]:
    """Write each report over the stored tables; the row counts of those that worked."""
    counts = {}
    tables = shop_tables(spark, store)
    with shared_order_totals(tables):
        for name, build in report_builders(tables).items():
            try:
                counts[name] = write_counted(build(), f"{folder}/{name}")
            except Exception:  # the other reports are still wanted
                log.exception("report %s failed", name)
    return counts


def nightly_shop_run(
    spark: SparkSession, store: str, batches: Mapping[str, DataFrame], out_dir: str, name: str = "shop"
) -> DataFrame:
    """Load the valid rows of the four ``batches`` into ``store`` and write all eight reports anew.

    Rejected rows go to the store's quarantine. The reports are written below ``out_dir``,
    in a folder for each run, and shown as views ``<name>_<report>``; a view moves on to the new
    result once that is complete, and a report that failed keeps its last one. Returns each
    report with its number of rows and how many of these it didn't have before the load; both
    are null for a failed report.
    """
    run = new_run_folder(out_dir)
    before = _write_reports(spark, store, f"{run}/before")
    load_valid_shop_rows(spark, store, batches)
    now = _write_reports(spark, store, f"{run}/reports")
    rows = []
    for report in report_builders(shop_tables(spark, store)):
        new = None
        if report in now:
            written = spark.read.parquet(f"{run}/reports/{report}")
            spark.sql(f"CREATE OR REPLACE VIEW {name}_{report} AS SELECT * FROM parquet.`{run}/reports/{report}`")
            if report in before:
                new = written.subtract(spark.read.parquet(f"{run}/before/{report}")).count()
        rows.append((report, now.get(report), new))
    return spark.createDataFrame(rows, CHANGES)
