"""Helpers for storing results and truncating lineage on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Cleanup callbacks for the innermost working_copies context.
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This library's place in the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder, since there all tasks share one disk.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{(folder or _get_local_temp_folder()).rstrip('/')}/tillroll"


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog and readers resolve it to the same location."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, hadoop_path = _locate(spark, path)
    _, destination = _locate(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        hadoop_path, destination
    ):
        raise OSError(f"Cannot move {path} to {target}.")


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary path. Use only for data that the caller wrote in the current run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it on exit."""
    path = generate_folder_path(spark, "scratch")
    try:
        yield path
    finally:
        discard(spark, path)


@contextmanager
def working_copies() -> Iterator[None]:
    """Delete temporary data created within the context on exit, rather than at application shutdown.

    DataFrames built within the context depend on that data, so write any results before exiting.
    """
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            yield
        finally:
            _CLEANUP_STACK.reset(token)


def create_temp_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder, deleted when the enclosing :func:`working_copies` or the application exits."""
    path = generate_folder_path(spark, "scratch")
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(discard, spark, path)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to a folder from :func:`create_temp_folder` and read them back, so they are computed once.

    Like a checkpoint, this truncates lineage and survives executor loss. Using Parquet also enables
    column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this works best when each task has few
    distinct keys. The table is registered in the catalog only during this call.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark)}/rows"
    table = generate_unique_name("scratch")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table, "parquet", path=qualify_path(spark, path), compression="zstd"
        )
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def pinned(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the data is read through ``spark`` and deleted when the context exits."""
    with scratch_folder(spark) as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillroll-")


def _locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
