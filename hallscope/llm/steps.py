"""Checkpoint intermediate tables to shared storage, so that losing an executor recomputes at most one step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hallscope.storage import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes in size, so the writer must check its buffer size early and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it, so jobs in concurrent threads never leave it on.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class Step:
    """A DataFrame materialised to Parquet and read back as ``rows``.

    Its shuffle files are cleaned up immediately, and :meth:`drop` deletes the table itself,
    so a job's peak disk usage is that of its largest step rather than the sum of all steps.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        folder: ScratchFolder | None = None,
    ):
        spark = df.sparkSession
        self._folder = folder or ScratchFolder(spark)
        self._partition_by = partition_by
        with _shuffle_cleanup_enabled(spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(
                self._folder.path, "append", partition_by
            )
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def drop(self) -> None:
        """Delete the table. Call this only when nothing will read it again."""
        self._folder.drop()

    def drop_partitions(self, *values: str) -> None:
        """Delete the given partitions of a partitioned table."""
        for value in values:
            self._folder.drop_partition(self._partition_by, value)
