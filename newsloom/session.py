"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from newsloom.functions.expressions import to_aliased_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Target size of each Arrow batch of documents sent to a Python worker.
PYTHON_BATCH_BYTES = 1 << 20

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cycle generates more classes than the default cache holds, and the next cycle reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Prevent checkpoints from accumulating under a long-running scheduler.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session gives the same results."""
    settings = {**_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName("newsloom").config(map=settings).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def small_python_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to Arrow batches of about ``PYTHON_BATCH_BYTES`` for jobs run in this context.

    Spark's defaults suit narrow rows. With full documents, a batch is tens of megabytes and each
    worker uses several times that in memory. A row that exceeds the limit is still sent intact.
    """
    return by_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and evaluate named SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, *to_aliased_columns(**aggregates))
    )
    return checkpointed, observation.get
