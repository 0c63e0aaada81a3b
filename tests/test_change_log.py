"""Change logs merge their runs as they grow and read few of them."""

from pyspark.sql import functions as F

from pagewright.streaming.changes import ChangeLog


def largest(changes):
    return changes.groupBy("k").agg(F.max("v").alias("v"))


def written(spark, path, n_batches, fanout=3):
    """A log in which batch ``b`` sets key ``b % 4`` and key 9 to ``b``."""
    log = ChangeLog(path, largest, fanout)
    for b in range(n_batches):
        log.write(spark.createDataFrame([(b % 4, b), (9, b)], "k int, v int").coalesce(1), b)
    return log


def test_runs_cover_every_batch_once_and_stay_few(spark, tmp_path):
    log = written(spark, str(tmp_path / "log"), 14)
    # 14 = 1 * 9 + 1 * 3 + 2 * 1
    assert log.live_runs(spark) == [log.run(2, 0), log.run(1, 3), log.run(0, 12), log.run(0, 13)]
    assert {r.k: r.v for r in log.read(spark).collect()} == {0: 12, 1: 13, 2: 10, 3: 11, 9: 13}
    # A merged run holds one row per key.
    assert spark.read.parquet(log.run(2, 0)).count() == 5


def test_a_repeated_batch_rewrites_its_runs(spark, tmp_path):
    log = written(spark, str(tmp_path / "log"), 9)
    before = sorted(log.read(spark).collect())
    log.write(spark.createDataFrame([(0, 8), (9, 8)], "k int, v int"), 8)
    assert log.live_runs(spark) == [log.run(2, 0)]
    assert sorted(log.read(spark).collect()) == before


def test_an_unfinished_merge_is_not_read(spark, tmp_path):
    log = written(spark, str(tmp_path / "log"), 2)
    # As after a stop in the middle of the merge: the folder is there without its success mark.
    (tmp_path / "log" / "1-0").mkdir()
    assert log.live_runs(spark) == [log.run(0, 0), log.run(0, 1)]
    assert log.read(spark).count() == 3


def test_batches_without_rows(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), largest, 2)
    for b in range(3):
        log.write(spark.createDataFrame([], "k int, v int"), b)
    assert log.read(spark).count() == 0
