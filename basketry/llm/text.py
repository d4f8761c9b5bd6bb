"""Words, lines and intermediate tables shared by the text jobs.

A word is a run of characters other than the six ASCII white-space
characters; every job counts and compares words by this one definition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir, remove_own_folder

WORD = r"[^\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\f\r"

#: Bytes of text that the vectorised jobs hold in work arrays at a time.
SLICE_BYTES = 1 << 21


def count_words(text: Column) -> Column:
    """Number of words of ``text``; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words_of(text: Column) -> Column:
    """Array of the words of ``text``, in order; empty where it is null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


#: Lets Spark remove a query's shuffle files when it ends, not when their Python objects go.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _copied(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; the copy replaces its shuffle files, which go at once."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then read the copy, also after an executor is lost, instead
    of repeating everything before it. Like Spark's own checkpoints, the
    files stay until the folder is cleared.
    """
    return _copied(df, f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}")


@contextmanager
def copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``written`` whose copies are removed at the end of the block.

    What is still needed after it has to be written before it ends.
    """
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    try:
        yield lambda df: _copied(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        remove_own_folder(spark, folder)


def texts_as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    return [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to ``most``, or one larger item."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)
