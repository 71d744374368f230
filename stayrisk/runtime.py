"""Runtime helpers for shared scratch space, checkpointing and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

ROWS_PER_TASK = 1_000_000
SLICES_PER_TASK = 8
MAX_SLICES = 16_384
CONCURRENT_JOBS = 4


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, it must be configured with `spark.checkpoint.dir`. Only local sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="stayrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def generate_unique_name(prefix: str) -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if set, otherwise a unique job path in the shared scratch directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_scratch_dir(spark).rstrip('/')}/stayrisk/{generate_unique_name(job_name)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's partition count for a large shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and fits each partition of narrow rows in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def get_slice_count(spark: SparkSession) -> int:
    """Return the slice count for a large group. Several per task reduce hash collision skew."""
    return min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for small but compute-heavy materialized data."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def map_concurrently[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs for independent items concurrently and return results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
