"""Spark session settings and the shared work folder.

Every job in this package assumes a UTC session: the stores hold UTC instants
and the reports compare them with an explicit ``as_of``. Adaptive execution is
on so that shuffle partition counts follow the data and skewed join partitions
are split at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Raw bodies can be large: bound each Arrow batch sent to Python by bytes too.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Stream state (one best row per record key, seen event ids) grows with the
    # key count; RocksDB keeps it off the JVM heap and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Side effects (raw writes, upstream calls) must not run twice in parallel.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "pagewright",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Run the session in UTC.

    The stores hold UTC instants and the jobs derive UTC calendar days, object
    paths and ISO-8601 texts from them, which Spark computes in the session
    time zone. Every store reader calls this, so no job's result depends on
    the zone a caller's session happened to start with.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def plain_local(path: str) -> str:
    """``file:`` URIs as plain local paths, so Python-side writers accept them too."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir`` (or a checkpoint
    directory set on the context). Only a local session without either gets
    a fresh folder of its own, registered as the context's checkpoint
    directory, so tests and single-machine runs work; a cluster session
    without it is an error, because a machine-local folder would not survive
    losing an executor. The setting is static, so it is read, never changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return plain_local(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagewright-"))
    return plain_local(spark.sparkContext.getCheckpointDir()).rstrip("/")


def read_if_exists(spark: SparkSession, path: str):
    """A Parquet table, or None when nothing has been written at ``path`` yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has finished: Spark leaves its success mark last."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.schema("value string").text(f"{path}/_SUCCESS")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job.

    Nothing is created here: Spark's writers, stream checkpoints and the raw
    object writer create folders as they write, on any file system.
    """
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
