"""basketry: order analytics for an online shop, written as Spark DataFrame jobs.

The shop keeps four tables (customers, products, shop_orders, order_items).
The library reads them with their declared schemas, reports on them, checks
and loads incoming batches, generates synthetic shops, and keeps a few
reports current over streams. Every job is a function from DataFrames (or
table paths) to a DataFrame, so that Catalyst plans the whole computation.

Subpackages:

* ``sources``   -- reading and appending the stored tables (Parquet, JDBC).
* ``functions`` -- column expressions shared by the jobs (months, money,
  deterministic draws, labels).
* ``operators`` -- the reports, chart datasets, checks, basket mining,
  sketches, generators and models.
* ``plans``     -- multi-step jobs that write: loads, merges, report folders.
* ``streaming`` -- Structured Streaming versions of the running reports.
"""

__all__ = ["schema"]
