"""Exactly-once output of micro-batches whose rows can't be told from repeats.

Each micro-batch writes below ``<target>/epoch=<batch id>``. Structured
Streaming records in its checkpoint which input files each batch consumed, and
replays an unfinished batch with the same id after a restart. Every attempt at a
batch therefore writes to a folder of its own, and is recorded under
``<target>/_finished`` once it is complete. Readers see recorded attempts only, and a
recorded batch is skipped: a replay neither loses rows of a half-written attempt
nor writes twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _finished(target: str) -> str:
    return f"{target.rstrip('/')}/_finished"


def part_written(spark: SparkSession, target: str, part: str) -> bool:
    try:
        return not spark.read.schema("attempt string").json(f"{_finished(target)}/{part}").isEmpty()
    except AnalysisException:  # no attempt at it was recorded
        return False


def write_part(df: DataFrame, target: str, part: str) -> bool:
    """Write the partition ``part`` (name=value) of a delta table unless it is complete already."""
    spark = df.sparkSession
    if part_written(spark, target, part):
        return False
    attempt = f"try-{uuid.uuid4().hex}"
    df.write.parquet(f"{target.rstrip('/')}/{part}/attempt={attempt}")
    record = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    record.write.mode("append").json(f"{_finished(target)}/{part}")
    return True


def write_epoch(df: DataFrame, target: str, epoch: int) -> bool:
    """Write one batch's delta unless that epoch is complete already."""
    return write_part(df, target, f"epoch={epoch}")


def read_deltas(spark: SparkSession, target: str, schema) -> DataFrame:
    """All complete parts of a delta table; an empty table when nothing was written yet."""
    try:
        deltas = spark.read.parquet(target)
        finished = spark.read.schema("attempt string").json(_finished(target)).select("attempt")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return deltas.join(finished, "attempt", "left_semi").drop("attempt")
