"""Streaming ingestion of scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    regexp_extract,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from hallscope.functions.dates import format_month
from hallscope.functions.rates import sum_columns
from hallscope.operators.skew import ensure_min_partitions
from hallscope.session import run_concurrently
from hallscope.sinks.exports import quarantine
from hallscope.sinks.keyed_table import MonthlyKeyedTable
from hallscope.sources import pages
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, short_lived_steps, resolve_output_folder
from hallscope.streaming.runner import NUM_REPLAY_BATCHES, feed

_SCHEMA = (
    "file_name STRING, page_id BIGINT, fetched_at TIMESTAMP, row_no BIGINT, model_name STRING, "
    "unit_no BIGINT, game BIGINT, medals BIGINT, bb BIGINT, rb BIGINT, n_versions BIGINT"
)


class HarvestedDays:
    """The rows of each hall-day's latest valid page, with a count of the valid versions seen."""

    def __init__(self, tables: Tables, folder: str):
        self.tables = tables
        self.folder = folder
        file_date = regexp_extract("file_name", r"(.{10})\.csv\z", 1).try_cast("date")
        month = coalesce(format_month(file_date), lit("undated"))
        self.table = MonthlyKeyedTable(
            tables.spark, f"{folder}/table", _SCHEMA, ["file_name"], month
        )

    def follow(self, pages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of pages, which may arrive out of order."""
        return pages_df.writeStream.foreachBatch(self._take).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            parsed_df = materialize(pages.parse_pages(ensure_min_partitions(batch_df)))
            accepted_df = pages.filter_accepted_pages(parsed_df)
            months = self.table.months_of(accepted_df)
            run_concurrently(
                self.tables.spark,
                lambda: quarantine(
                    pages.filter_rejected_pages(parsed_df),
                    self.folder,
                    "pages",
                    ["page_id"],
                ),
                lambda: self.table.upsert(
                    self._merged(accepted_df, self.table.read(months)), months, batch_id
                ),
            )

    def _merged(self, accepted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """For each hall-day in ``accepted_df``, return the rows of its latest page, whether incoming or stored."""
        version_columns = ["file_name", "page_id", "fetched_at"]
        existing_df = existing_df.join(
            accepted_df.select("file_name").distinct(), "file_name", "left_semi"
        )
        existing_pages_df = existing_df.filter(col("row_no") == 1).select(
            *version_columns, "n_versions"
        )
        latest_pages_df = (
            existing_pages_df.unionByName(
                accepted_df.select(*version_columns, lit(1).alias("n_versions"))
            )
            .groupBy("file_name")
            .agg(
                max_by("page_id", struct("fetched_at", "page_id")).alias("page_id"),
                *sum_columns("n_versions"),
            )
            .drop("file_name")
        )
        old_rows_df = existing_df.drop("n_versions")
        new_rows_df = pages.explode_page_units(
            pages.get_latest_page_versions(accepted_df),
            self.tables["model_aliases"],
            "fetched_at",
        )
        return old_rows_df.unionByName(new_rows_df.select(*old_rows_df.columns)).join(
            latest_pages_df, "page_id"
        )


def stream_page_harvest(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    source_dir: str | None = None,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Upsert the latest valid page for each hall-day as pages are fetched.

    A late-arriving older page never overwrites a newer one, and rejected pages are quarantined. Returns
    a summary of the stored rows for each hall-day.
    """
    tables = Tables(spark, data)
    harvested_days = HarvestedDays(
        tables, f"{resolve_output_folder(spark, out_dir)}/harvested_days"
    )
    feed(
        harvested_days.follow,
        harvested_days.folder,
        tables,
        "saved_pages",
        source_dir,
        n_waves,
    )
    return (
        harvested_days.table.read()
        .groupBy("file_name", "page_id", "n_versions")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("model_name").alias("n_models"),
            *sum_columns("game", "medals"),
        )
    )
