"""Hadoop file system utilities and materialization of intermediate tables in shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

_TEMP_MATERIALIZATIONS: ContextVar[list | None] = ContextVar(
    "short_lived_steps", default=None
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that equivalent paths compare equal."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if missing and return its full URI, which resolves identically on every executor."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``, typically to publish a fully written folder to its readers."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hallscope-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_folder(spark)}/hallscope/run-{uuid.uuid4().hex}"
    )


def create_run_folder(spark: SparkSession, path: str) -> str:
    """Return the next numbered folder path under ``path``, so that a run never overwrites earlier output."""
    run_numbers = [
        int(name) for name in list_child_names(spark, path) if name.isdecimal()
    ]
    return f"{path}/{max(run_numbers, default=0) + 1:06d}"


class ScratchFolder:
    """A temporary folder in shared storage, deleted when the application exits at the latest."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_shared_folder(spark)}/hallscope/step-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        if (temp_folders := _TEMP_MATERIALIZATIONS.get()) is not None:
            temp_folders.append(self)

    def drop(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def drop_partition(self, column: str, value: str) -> None:
        """Delete one partition of the table in this folder."""
        self._filesystem.delete(self._location.suffix(f"/{column}={value}"), True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back.

    The table survives executor loss and allows column pruning downstream. In a join, its actual size
    determines whether it is broadcast. If it is not, Spark can split skewed partitions on the other
    side, which it cannot do when joining to the output of an aggregate or window. The table is dropped
    when the application exits, or earlier by :func:`short_lived_steps`.
    """
    folder = ScratchFolder(df.sparkSession)
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the values of ``aggregates`` computed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(f"figure{n}") for n, aggregate in enumerate(aggregates)]
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, drop the tables that :func:`materialize` created in the block, so micro-batches do not leak them."""
    temp_folders = []
    token = _TEMP_MATERIALIZATIONS.set(temp_folders)
    try:
        yield
    finally:
        _TEMP_MATERIALIZATIONS.reset(token)
        for folder in temp_folders:
            folder.drop()


def write_noop(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects and discard the rows."""
    df.write.format("noop").mode("append").save()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, in a form that Catalyst can optimize away."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
