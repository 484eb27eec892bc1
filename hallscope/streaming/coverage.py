"""Contiguous ranges of collected dates per hall, updated as backfills close the gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead
from pyspark.sql.streaming import DataStreamWriter

from hallscope.sinks.keyed_table import KeyedTable
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import resolve_output_folder
from hallscope.streaming.runner import NUM_REPLAY_BATCHES, feed

_SCHEMA = "hall_id BIGINT, first_date DATE, last_date DATE, n_days BIGINT, n_results BIGINT, gap_after BIGINT"


def _merge_date_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each hall's overlapping or adjacent date ranges. Ranges per hall are bounded by its number of days."""
    hall_window = Window.partitionBy("hall_id").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        hall_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("follows_gap", datediff("first_date", prev_max_date) > 1)
        .withColumn("stretch_no", count_if("follows_gap").over(hall_window))
        .groupBy("hall_id", "stretch_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_results").alias("n_results"),
        )
        .withColumn("n_days", datediff("last_date", "first_date").cast("bigint") + 1)
        .withColumn(
            "gap_after",
            datediff(lead("first_date").over(hall_window), "last_date").cast("bigint")
            - 1,
        )
        .drop("stretch_no")
    )


class HallCoverage:
    """One row per date range. The stored table is the job's state: a micro-batch rewrites only the affected halls."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", _SCHEMA, ["hall_id"])

    def follow(self, results_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of results, accepting arbitrarily late data."""
        return results_df.writeStream.foreachBatch(self._take).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            batch_df.groupBy("hall_id", col("play_date").alias("first_date"))
            .agg(count("*").alias("n_results"))
            .withColumn("last_date", col("first_date"))
        )
        existing_df = self.table.read().join(
            batch_df.select("hall_id").distinct(), "hall_id", "left_semi"
        )
        self.table.upsert(
            _merge_date_ranges(
                daily_df.unionByName(existing_df.select(*daily_df.columns))
            ),
            batch_id,
        )


def stream_hall_coverage(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    source_dir: str | None = None,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally compute each hall's contiguous ranges of collected dates and the gaps between them.

    A late-arriving day that fills a gap merges the ranges on either side of it.
    """
    coverage = HallCoverage(
        spark, f"{resolve_output_folder(spark, out_dir)}/hall_coverage"
    )
    feed(
        coverage.follow,
        coverage.folder,
        Tables(spark, data),
        "results",
        source_dir,
        n_waves,
    )
    return coverage.table.read()
