"""Half-written parts of delta tables: never read, and written whole by a replay."""

import tempfile

from basketry.streaming.deltas import read_deltas, write_epoch


def _target():
    return tempfile.mkdtemp(prefix="basketry-deltas-") + "/totals"


def test_replay_of_a_half_written_epoch_has_every_row_once(spark):
    target = _target()
    rows = spark.range(10)
    rows.where("id < 4").write.parquet(f"{target}/epoch=0/attempt=try-stopped")
    assert read_deltas(spark, target, "id bigint").count() == 0
    assert write_epoch(rows, target, 0)
    assert not write_epoch(rows, target, 0)
    assert sorted(r["id"] for r in read_deltas(spark, target, "id bigint").collect()) == list(range(10))


def test_an_empty_epoch_is_complete(spark):
    target = _target()
    assert write_epoch(spark.range(0), target, 0)
    assert not write_epoch(spark.range(3), target, 0)
