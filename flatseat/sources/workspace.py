"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flatseat.sources.files import resolve_hadoop_path

T = TypeVar("T")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, inside the shared folder named by `spark.checkpoint.dir`."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/flatseat/{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame under the checkpoint directory so it is computed only once.

    The staging directory is deleted when the application exits.
    """
    staging_dir = new_work_dir(df.sparkSession, prefix)
    staged_df = _materialize_to_parquet(df, staging_dir)
    filesystem, path = resolve_hadoop_path(df.sparkSession, staging_dir)
    filesystem.deleteOnExit(path)
    return staged_df


class Scratch:
    """Context manager that scopes staged and cached DataFrames to a `with` block.

    Staged data goes to a new subdirectory of the checkpoint directory, which is deleted on exit.
    Results that must outlive the block must be written with the module-level `stage` before then.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._cached: list[DataFrame] = []
        self.folder = new_work_dir(spark, prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for df in reversed(self._cached):
            df.unpersist()
        filesystem, path = resolve_hadoop_path(self._spark, self.folder)
        filesystem.delete(path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back to truncate its lineage."""
        return _materialize_to_parquet(df, f"{self.folder}/{uuid.uuid4().hex}")

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame that is cheap to recompute from staged data after executor loss."""
        self._cached.append(df)
        return df.persist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Intended for blocks that write out their results. Results are unaffected: a shuffle that is
    needed again, including by another thread in the session, is recomputed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatseat-"))
    return sc.getCheckpointDir()
