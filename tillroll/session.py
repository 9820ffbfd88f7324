"""Spark session settings and the shared folder for saved intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_recording: list[list[str]] = []


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "128m") -> SparkSession:
    """A session with the settings the reports are written for.

    Adaptive execution re-plans joins and partition counts from real sizes, and
    splits skewed join partitions; times are UTC so that load days and sale
    dates agree everywhere.  Streaming state lives in RocksDB, which keeps
    large state (one row per distinct line, say) on local disk rather than in
    the executor heap, with changelog checkpoints to the shared folder.

    `partition_bytes` is the target size of a shuffle partition after adaptive
    coalescing; with many initial shuffle partitions (`shuffle_partitions`,
    sized for the largest stage), small stages shrink to a few tasks and large
    ones keep partitions that fit an executor's memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Saved tables, streaming checkpoints and cut lineage go there, so that a
    lost executor never takes saved work with it.  A local session without the
    setting gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once as Parquet under `spark.checkpoint.dir` and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor takes none of them along.  Shuffle files behind the rows are
    removed as soon as they are written, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    for paths in _recording:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> bool:
    """Hand rows to Python tasks a few megabytes at a time, unless the session has a size; whether it had none.

    Spark's batches have 10,000 rows whatever their length, and an executor holds some for
    each of its tasks, so rows with long texts take hundreds of megabytes.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        return False
    spark.conf.set(BATCH_BYTES, "4m")
    return True


def in_small_batches(make: Callable) -> Callable:
    """`make(docs, ...)` whose own jobs use small batches; the session's setting is then as before."""
    @wraps(make)
    def run(docs: DataFrame, *args, **kwargs):
        changed = use_small_batches(docs.sparkSession)
        try:
            return make(docs, *args, **kwargs)
        finally:
            if changed:
                docs.sparkSession.conf.unset(BATCH_BYTES)
    return run


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The paths of the tables that `saved` writes meanwhile, for `remove_tables`."""
    paths: list[str] = []
    _recording.append(paths)
    try:
        yield paths
    finally:
        _recording.remove(paths)


def remove_tables(spark: SparkSession, paths: list[str], still_read: DataFrame) -> None:
    """Delete recorded tables, apart from those that `still_read` reads."""
    read = still_read.inputFiles()
    for path in paths:
        if not any(f"/{path.rsplit('/', 1)[-1]}/" in file for file in read):
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
