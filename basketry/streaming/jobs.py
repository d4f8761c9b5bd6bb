"""Structured Streaming jobs that keep the shop's running reports current.

Sources are folders of Parquet files read with the declared schemas; new
files are picked up as they land. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off.

Running totals live in Spark's own state store, on RocksDB, so that the state of all
orders and customers needn't fit in memory. After each micro-batch the totals that
changed are appended to the job's target with the batch's number; the latest of a
key counts. A batch that is replayed after a stop appends the same totals once more, which
changes nothing. ``run_*`` helpers process everything available now and stop
(``Trigger.AvailableNow``), which is how a scheduled job drains a landing
folder; ``start_*`` returns the running query for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry import schema as S
from basketry.functions.columns import conform_money, month_start
from basketry.operators.integrity import known_ids, present_keys
from basketry.streaming.deltas import read_deltas, write_epoch

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then saves what it changed, not the files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_FEWEST_PARTITIONS = 16


def _state_partitions(spark: SparkSession) -> int:
    """Partitions of a new query's state: two for each core, but no more than the session's shuffles have.

    Every batch saves every partition's state to the checkpoint folder, however little changed, so
    hundreds of partitions cost more than the rows of most batches. A query keeps the
    number it was first started with. At least 16 leave room for a cluster that grows.
    """
    wanted = max(2 * spark.sparkContext.defaultParallelism, _FEWEST_PARTITIONS)
    return min(int(spark.conf.get(_PARTITIONS)), wanted)


def read_stream(
    spark: SparkSession, source: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    name: str,
    output_mode: str = "append",
    keeps_state: bool = True,
) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings it was started with; the session's own are put back.
    spark = stream.sparkSession
    wanted = {**_STATE_STORE, _PARTITIONS: str(_state_partitions(spark))} if keeps_state else {}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_totals(
    totals: DataFrame, checkpoint: str, target: str, available_now: bool, name: str
) -> StreamingQuery:
    """Append the rows of the streaming aggregate ``totals`` that a batch changes to ``target``."""

    def per_batch(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{target.rstrip('/')}/batch={batch}")

    return _start(totals, per_batch, checkpoint, available_now, name, "update")


def current_totals(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest total of each key; ``schema`` names the key first and the total second."""
    key, total = (column.split()[0] for column in schema.split(", "))
    stored = spark.read.schema(f"{schema}, batch bigint").parquet(target)
    return stored.groupBy(key).agg(F.max_by(total, "batch").alias(total))


# ------------------------------------------------------------ monthly counts

MONTH_TOTALS = "month timestamp_ntz, total_orders bigint"


def start_orders_per_month(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep the number of orders per calendar month in ``target``."""
    orders = read_stream(spark, source, S.SHOP_ORDERS, files_per_batch)
    counts = orders.groupBy(month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("total_orders"))
    return _start_totals(counts, checkpoint, target, available_now, "orders_per_month")


def run_orders_per_month(spark, source, checkpoint, target, files_per_batch=None) -> DataFrame:
    _drain(start_orders_per_month(spark, source, checkpoint, target, files_per_batch, True))
    return current_totals(spark, target, MONTH_TOTALS).orderBy(F.asc_nulls_last("month"))


# --------------------------------------------------------------- order totals

ORDER_TOTALS = "order_id bigint, order_total decimal(20,2)"


def _sum(amount: str) -> Column:
    return F.sum(amount).cast("decimal(20,2)")


def start_order_totals(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep the total of each order in ``target`` while its lines arrive."""
    lines = read_stream(spark, source, S.ORDER_ITEMS, files_per_batch)
    totals = lines.groupBy("order_id").agg(_sum("total_price").alias("order_total"))
    return _start_totals(totals, checkpoint, target, available_now, "order_totals")


def run_order_totals(spark, source, checkpoint, target, files_per_batch=None) -> DataFrame:
    _drain(start_order_totals(spark, source, checkpoint, target, files_per_batch, True))
    return current_totals(spark, target, ORDER_TOTALS)


# ---------------------------------------------------------------- top products

PRODUCT_REVENUE = "product_id bigint, revenue decimal(20,2)"


def start_product_revenue(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep the revenue of each product in ``target``."""
    lines = read_stream(spark, source, S.ORDER_ITEMS, files_per_batch)
    revenue = lines.groupBy("product_id").agg(_sum("total_price").alias("revenue"))
    return _start_totals(revenue, checkpoint, target, available_now, "product_revenue")


def top_products_result(
    spark: SparkSession, target: str, products: DataFrame, k: int = 10
) -> DataFrame:
    revenue = current_totals(spark, target, PRODUCT_REVENUE)
    return (
        revenue.join(products.select(F.col("id").alias("product_id"), "name", "price"), "product_id")
        .select(F.col("product_id").alias("id"), "name", "price", F.col("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("id"))
        .limit(k)
    )


def run_top_products(spark, source, checkpoint, target, products, files_per_batch=None) -> DataFrame:
    _drain(start_product_revenue(spark, source, checkpoint, target, files_per_batch, True))
    return top_products_result(spark, target, products)


# -------------------------------------------------------------- customer spend

CUSTOMER_SPEND = "customer_id bigint, total_spend decimal(20,2)"


def start_customer_spend(
    spark: SparkSession, source: str, checkpoint: str, target: str, orders: DataFrame,
    files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep each customer's total spend in ``target`` while order lines arrive.

    ``orders`` is the order-to-customer lookup; lines of unknown orders are ignored.
    """
    # A batch's lines are held in memory for the join, so that the orders needn't be sorted for each batch.
    lines = read_stream(spark, source, S.ORDER_ITEMS, files_per_batch).hint("shuffle_hash")
    owned = lines.join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
    spend = owned.groupBy("customer_id").agg(_sum("total_price").alias("total_spend"))
    return _start_totals(spend, checkpoint, target, available_now, "customer_spend")


def run_customer_spend(spark, source, checkpoint, target, orders, files_per_batch=None) -> DataFrame:
    _drain(start_customer_spend(spark, source, checkpoint, target, orders, files_per_batch, True))
    return current_totals(spark, target, CUSTOMER_SPEND)


# ------------------------------------------------------- validated line append

QUARANTINE = (
    "id bigint, order_id bigint, product_id bigint, quantity int, total_price double, "
    "reason string"
)


def classify_lines(
    batch: DataFrame, order_ids: DataFrame, product_ids: DataFrame, taken_ids: DataFrame
) -> DataFrame:
    """Add ``reason`` (null when the row may be stored): the first failing rule.

    Rules in order: missing_value, bad_total, orphan_order, orphan_product,
    duplicate_id (a stored or already accepted id, or a second row with an
    id accepted in this batch).
    """
    _, ok = conform_money("total_price")
    missing = (
        F.col("order_id").isNull() | F.col("product_id").isNull()
        | F.col("quantity").isNull() | F.col("total_price").isNull()
    )
    # Each known-id set is first cut to the keys this batch uses (at most the
    # batch's size), so the stored ids are filtered where they are read and
    # never shuffled or broadcast whole.
    orders_seen = present_keys(order_ids.select(F.col("id").alias("order_id")), batch, "order_id")
    products_seen = present_keys(
        product_ids.select(F.col("id").alias("product_id")), batch, "product_id"
    )
    ids_seen = present_keys(taken_ids.select("id"), batch, "id")
    marked = (
        batch.join(orders_seen.withColumn("_o", F.lit(True)), "order_id", "left")
        .join(products_seen.withColumn("_p", F.lit(True)), "product_id", "left")
        .join(ids_seen.withColumn("_t", F.lit(True)), "id", "left")
    )
    first = (
        F.when(missing, "missing_value")
        .when(~ok, "bad_total")
        .when(F.col("_o").isNull(), "orphan_order")
        .when(F.col("_p").isNull(), "orphan_product")
        .when(F.col("_t").isNotNull(), "duplicate_id")
    )
    cols = ["id", "order_id", "product_id", "quantity", "total_price"]
    # Exact copies are folded into one row with a count, so that of the rows
    # still valid that share an id the smallest can be accepted once and
    # every other copy rejected -- deterministically, with no row tags. Both
    # aggregations are partially aggregated, so a much repeated id does not
    # gather in one task.
    copies = (
        marked.withColumn("reason", first)
        .groupBy(*cols, "reason")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    winner = (
        copies.where(F.col("reason").isNull())
        .groupBy("id")
        .agg(F.min(F.struct(*cols[1:])).alias("_w"))
    )
    judged = copies.join(winner, "id", "left").withColumn(
        "_won",
        F.when(F.col("reason").isNull() & (F.struct(*cols[1:]) == F.col("_w")), 1).otherwise(0),
    )
    accepted = judged.where(F.col("_won") == 1).select(*cols, F.lit(None).cast("string").alias("reason"))
    rejected = judged.where(F.col("_n") > F.col("_won")).select(
        *cols,
        F.explode(
            F.array_repeat(
                F.coalesce(F.col("reason"), F.lit("duplicate_id")),
                (F.col("_n") - F.col("_won")).cast("int"),
            )
        ).alias("reason"),
    )
    return accepted.unionByName(rejected)


def start_validated_line_append(
    spark: SparkSession, source: str, checkpoint: str, target: str,
    tables: dict[str, DataFrame], new_products: DataFrame, new_orders: DataFrame,
    files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Append valid incoming lines to ``<target>/lines``; quarantine the rest.

    Accepted rows carry totals rounded to cents; rejected rows keep their raw
    values and the first failing reason.
    """
    raw = read_stream(spark, source, S.INCOMING_ORDER_ITEMS, files_per_batch)
    order_ids = known_ids(tables["shop_orders"], new_orders)
    product_ids = known_ids(tables["products"], new_products)
    lines_dir = f"{target.rstrip('/')}/lines"
    quarantine_dir = f"{target.rstrip('/')}/quarantine"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        accepted = read_deltas(spark, lines_dir, S.ORDER_ITEMS)
        taken = known_ids(tables["order_items"], accepted.select("id"))
        # The batch is read more than once (lines and quarantine); persist it.
        classified = classify_lines(batch, order_ids, product_ids, taken).persist()
        try:
            total, _ = conform_money("total_price")
            write_epoch(classified.where(F.col("reason").isNotNull()), quarantine_dir, epoch)
            good = classified.where(F.col("reason").isNull()).select(
                "id", "order_id", "product_id", "quantity", total.alias("total_price")
            )
            write_epoch(good, lines_dir, epoch)
        finally:
            classified.unpersist()

    return _start(raw, per_batch, checkpoint, available_now, "validated_line_append", keeps_state=False)


def quarantine_result(spark: SparkSession, target: str) -> DataFrame:
    q = read_deltas(spark, f"{target.rstrip('/')}/quarantine", QUARANTINE)
    return q.select("id", "order_id", "product_id", "quantity", "total_price", "reason")


def run_validated_line_append(spark, source, checkpoint, target, tables, new_products,
                              new_orders, files_per_batch=None) -> DataFrame:
    _drain(start_validated_line_append(spark, source, checkpoint, target, tables, new_products,
                                       new_orders, files_per_batch, True))
    return quarantine_result(spark, target)


# ---------------------------------------------------- daily revenue, watermarked

DAILY = "day timestamp_ntz, lines bigint, revenue decimal(20,2)"
#: Order lines as a feed delivers them: with the time they were written.
TIMED_LINES = "id bigint, order_id bigint, total_price decimal(10,2), written_at timestamp_ntz"
_EPOCH = "1970-01-01 00:00:00"


def _instant(wall_clock: str) -> Column:
    """A wall-clock time as the instant that UTC clocks show it.

    Watermarks need a zoned TIMESTAMP. Counted so, day windows are wall-clock days in any
    session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(wall_clock)))


def start_daily_revenue(
    spark: SparkSession, orders: str, lines: str, checkpoint: str, target: str,
    lateness: str = "7 days", files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Daily lines and revenue from two streams, orders and lines; a day is final after ``lateness``.

    Lines count on the day of their order. The two may arrive in either order: each side waits in
    the state store for the other until the watermark, the latest time seen on both
    streams minus ``lateness``, has passed. Then a day is written once, and
    rows that come even later are dropped. A line may be written up to ``lateness`` after its order.
    Orders without a time have no day.
    """
    placed = (
        read_stream(spark, orders, S.SHOP_ORDERS, files_per_batch)
        .where("created_at is not null")
        .select(F.col("id").alias("placed_id"), _instant("created_at").alias("placed_at"))
        .withWatermark("placed_at", lateness)
    )
    written = (
        read_stream(spark, lines, TIMED_LINES, files_per_batch)
        .select("order_id", "total_price", _instant("written_at").alias("written_at"))
        .withWatermark("written_at", lateness)
    )
    in_time = F.col("written_at").between(F.col("placed_at"), F.col("placed_at") + F.expr(f"INTERVAL {lateness}"))
    daily = (
        placed.join(written, (F.col("placed_id") == F.col("order_id")) & in_time)
        .groupBy(F.window("placed_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), _sum("total_price").alias("revenue"))
        .select(
            F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), F.lit(_EPOCH).cast("timestamp_ntz")).alias("day"),
            "lines",
            "revenue",
        )
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, target, epoch)

    return _start(daily, per_batch, checkpoint, available_now, "daily_revenue")


def run_daily_revenue(spark, orders, lines, checkpoint, target, lateness="7 days", files_per_batch=None) -> DataFrame:
    _drain(start_daily_revenue(spark, orders, lines, checkpoint, target, lateness, files_per_batch, True))
    return read_deltas(spark, target, DAILY).select("day", "lines", "revenue").orderBy("day")
