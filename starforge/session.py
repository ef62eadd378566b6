"""Spark session setup and reliable checkpoints."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starforge.files import new_folder_path

# Adaptive query execution (AQE) defaults for every job. Values already set on the session take precedence.
JOIN_OPTIONS = {
    # Without this, Spark leaves a skewed join key in one task whenever the next step groups by that key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is detected by size in bytes, and duplicate rows compress so well that the default thresholds miss them.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Sorting by string IDs dominates the cost of a lookup join. These options let Spark use a shuffled hash join when
# one side's partitions are small at runtime. Hash tables cannot spill, so this needs about 1.5 GB of heap per task.
HASH_JOIN_OPTIONS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Static options that can only be set at session startup.
SESSION_OPTIONS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(name: str, options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from `options` or spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default join options to a session without overriding existing values."""
    set_if_unset(spark, JOIN_OPTIONS)
    return spark


def set_if_unset(spark: SparkSession, options: dict[str, str]) -> None:
    """Set each option that is not already set on the session."""
    for name, value in options.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def shuffled_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the session's shuffle partition count and disable partition coalescing.

    AQE coalesces partitions by compressed size, which is a poor indicator of a task's memory usage.
    """
    options = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only local mode may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="starforge-")
        )
    return context.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder path in shared storage, for output with no explicit target."""
    return new_folder_path(checkpoint_folder(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the checkpoint folder.

    A checkpoint inherits its plan's size estimate, while a Parquet table reports its actual size. Use this for
    a small table derived from a large one, so that Spark can broadcast it without shuffling the other side
    first. Also use it in loops, where repeated joins inflate the estimate until computing it stalls the planner.
    """
    folder = scratch_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
