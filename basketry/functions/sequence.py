"""Ordered computations that stay balanced however the keys are distributed.

A running total or a previous-row lookup per customer is naturally a window
partitioned by customer, and a numbering of all rows a window over one
partition. When one customer (a reseller) holds a large share of the rows,
or all rows form one sequence, such a window is the work of one task.

Here the rows are first cut into slices of about equal size along the key and
the ordering columns together, at quantiles that Spark samples. A slice may
hold many keys, and a key many slices. Windows run per slice and key, and where
a key goes on from one slice to the next, its total or last value is carried
over. Only the first key of a slice can come from the slice before, so
what is carried has one row per slice at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

SLICE = "_slice"


def ordered_slices(df: DataFrame, order: list[str], slices: int | None = None) -> DataFrame:
    """``df`` with ``_slice``, which rises with ``order``; slices hold about equally many rows.

    Rows equal in ``order`` share a slice. The slices are written once, so that
    all later steps see the same ones. Without ``slices``, their number follows the
    session's shuffle partitions and the size of the data.
    """
    by_range = df.repartitionByRange(*order) if slices is None else df.repartitionByRange(slices, *order)
    return materialize(by_range.withColumn(SLICE, F.spark_partition_id()))


def _carried(sliced: DataFrame, key: list[str], value: Column, carry: Column) -> DataFrame:
    """``_carry`` for each key that goes on from an earlier slice, by key and slice."""
    earlier = Window.partitionBy(*key).orderBy(SLICE)
    return (
        sliced.groupBy(*key, SLICE)
        .agg(value.alias("_value"))
        .select(*key, SLICE, carry.over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
                F.row_number().over(earlier).alias("_nth"))
        .where(F.col("_nth") > 1)
        .drop("_nth")
    )


def _with_carry(local: DataFrame, carried: DataFrame, key: list[str]) -> DataFrame:
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*key, SLICE]]
    # One row per slice at most, see above.
    joined = local.alias("l").join(F.broadcast(carried.alias("c")), same, "left")
    return joined.select("l.*", "c._carry")


def row_numbers(df: DataFrame, order: list[str], out: str, slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` across the whole DataFrame.

    Rows equal in ``order`` get consecutive numbers in either order.
    """
    sliced = ordered_slices(df, order, slices)
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    return (
        sliced.withColumn(out, number)
        .join(F.broadcast(offsets), SLICE)
        .select(*df.columns, (F.col(out) + F.col("_offset")).alias(out))
    )


def running_sum(
    df: DataFrame, key: str | None, order: list[str], value: str, out: str, slices: int | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to this one.

    Without a ``key`` all rows are one sequence.
    """
    keys = [key] if key else []
    sliced = ordered_slices(df, [*keys, *order], slices)
    upto = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local", F.sum(value).over(upto))
    joined = _with_carry(local, _carried(sliced, keys, F.sum(value), F.sum("_value")), keys)
    total = F.coalesce(F.col("_local") + F.col("_carry"), "_local", "_carry")
    return joined.select(*df.columns, total.alias(out))


def previous_value(
    df: DataFrame, key: str, order: list[str], value: str, out: str, slices: int | None = None
) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row in ``order`` (null first)."""
    sliced = ordered_slices(df, [key, *order], slices)
    rows = Window.partitionBy(SLICE, key).orderBy(*order)
    local = sliced.withColumn("_prev", F.lag(value).over(rows)).withColumn("_first", F.row_number().over(rows) == 1)
    last = F.max_by(F.struct(value), F.struct(*order))
    joined = _with_carry(local, _carried(sliced, [key], last, F.last("_value")), [key])
    previous = F.when(F.col("_first"), F.col(f"_carry.{value}")).otherwise(F.col("_prev"))
    return joined.select(*df.columns, previous.alias(out))
