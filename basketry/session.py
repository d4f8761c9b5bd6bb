"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None):
    """Apply the settings the jobs are written for to a session builder.

    Adaptive execution re-plans joins from measured sizes (broadcasting a
    side only when it is under the threshold), coalesces small shuffle
    partitions and splits skewed join partitions. The web UI is off: batch
    jobs need no server.
    """
    b = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, so a lost executor costs one
    iteration rather than the whole history. The folder must be on storage
    every executor reaches; the session must name it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        # One machine: its own disk is the storage every executor reaches.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "to checkpoint to"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a small intermediate feeds many branches of a plan: each
    branch then reads the copy instead of re-planning and recomputing its
    whole history, and a lost executor costs a re-read, not a recompute.

    The rows are cached (memory, spilling to disk) while the copy is
    written: a reliable checkpoint otherwise computes its input twice, once
    for the job and once more for the files. The cache is dropped as soon as
    the copy exists.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` over enough tasks, by ``keys``, for a join or aggregation of ``rows`` rows.

    Adaptive execution merges shuffle partitions by their compressed size. Ids and amounts
    compress so well that a merged partition can hold tens of millions of rows, and need gigabytes
    once sorted. Partitions made here aren't merged. Few rows are left as they are.
    """
    spark = df.sparkSession
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has made, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
