"""A change log whose reading cost follows the number of keys, not its age.

A stream that maintains a table appends what each micro-batch changed. Here
every ``fanout`` such runs are merged into one run of the next level, which
keeps one row per key, and so on upwards. A reader takes the highest finished
runs: at most ``fanout - 1`` of each level, and the number of levels grows with
the logarithm of the number of batches.

Runs are named by level and position, so a batch repeated after a crash
rewrites its own runs. Merged runs stay on disk until the table's owner removes
them; readers no longer open them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagewright.session import is_written


@dataclass(frozen=True)
class ChangeLog:
    """Changes stored under ``path``; ``newest`` keeps the current row of every key."""

    path: str
    newest: Callable[[DataFrame], DataFrame]
    fanout: int = 8

    def run(self, level: int, at: int) -> str:
        """Folder of the run that covers ``fanout ** level`` batches, the ``at``-th of its level."""
        return f"{self.path}/{level}-{at}"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store one batch's changes and merge the levels that it fills up; a ``foreachBatch`` step."""
        changes.write.mode("overwrite").parquet(self.run(0, batch_id))
        reader = changes.sparkSession.read.schema(changes.schema)
        level, n_runs = 1, batch_id + 1
        while n_runs % self.fanout == 0:
            n_runs //= self.fanout
            parts = [self.run(level - 1, i) for i in range((n_runs - 1) * self.fanout, n_runs * self.fanout)]
            self.newest(reader.parquet(*parts)).write.mode("overwrite").parquet(self.run(level, n_runs - 1))
            level += 1

    def live_runs(self, spark: SparkSession) -> list[str]:
        """The fewest finished runs that cover every batch."""
        level = 0
        while is_written(spark, self.run(level + 1, 0)):
            level += 1
        runs, at = [], 0
        while level >= 0:
            while is_written(spark, self.run(level, at)):
                runs.append(self.run(level, at))
                at += 1
            level, at = level - 1, at * self.fanout
        return runs

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self.newest(spark.read.parquet(*self.live_runs(spark)))
