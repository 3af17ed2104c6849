"""SparkSession setup, the shared working directory and durable intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_FITS_SETTING = "spark.monthwise.parallelFits"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tree models checkpoint their vectors, which are no longer needed once the job finishes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short, similar queries in one session, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Spark local property, so it is scoped to one thread and inherited by its ``map_concurrently`` threads.
_SCRATCH = "monthwise.scratch"
_fit_semaphores: dict[int, threading.Semaphore] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("monthwise").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="monthwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one run's output."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for data needed only until the run's results are written."""
    scratch_dir = (
        spark.sparkContext.getLocalProperty(_SCRATCH)
        or f"{get_shared_dir(spark)}/intermediate"
    )
    return f"{scratch_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a dedicated scratch directory and delete it on exit.

    Write results inside the block: DataFrames created in it may not be readable afterwards.
    """
    scratch_dir = new_run_path(spark, "intermediate/run")
    previous_dir = spark.sparkContext.getLocalProperty(_SCRATCH)
    spark.sparkContext.setLocalProperty(_SCRATCH, scratch_dir)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH, previous_dir)
        _delete_dir(spark, scratch_dir)


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame and then deletes the previous iteration's checkpoint.

    The final checkpoint is deleted on exit. Spark's own cleaner, if enabled, only runs after garbage collection.
    """
    get_shared_dir(spark)
    checkpoint_paths = []

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = df.checkpoint()
        checkpoint_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        if len(checkpoint_paths) > 1:
            _delete_dir(spark, checkpoint_paths.pop(0))
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        for path in checkpoint_paths:
            _delete_dir(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages, which adaptive query execution would size by bytes alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_fit_parallelism(spark: SparkSession) -> int:
    """Return the maximum number of concurrent MLlib fits. Each fit holds its model in driver memory."""
    return int(spark.conf.get(PARALLEL_FITS_SETTING, "8"))


def get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the shared semaphore that limits concurrent MLlib fits across nested jobs, learners and folds."""
    limit = get_fit_parallelism(spark)
    return _fit_semaphores.setdefault(limit, threading.Semaphore(limit))


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Map a function that submits Spark jobs over independent items in a thread pool, so short stages overlap.

    After a failure, items that have not started are cancelled.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _delete_dir(spark: SparkSession, managed_dir: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(managed_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
