"""Staged tables: results written once to the shared work folder and read back.

Writing cuts the lineage, so a lost executor never repeats earlier steps, and
an expensive step runs once however often its result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_texts(docs: DataFrame) -> DataFrame:
    """The same documents, sent to Python a thousand at a time.

    Texts are processed whole and some are long; Spark's default of ten thousand
    rows a batch would hold too much of them in every Python worker at once.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs
