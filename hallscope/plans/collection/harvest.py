"""Convert saved result pages into daily CSV files for the loader."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, when, zeroifnull

from hallscope.defaults import RESULT_SITE
from hallscope.operators.skew import ensure_min_partitions
from hallscope.session import run_concurrently
from hallscope.sinks.exports import quarantine
from hallscope.sinks.named_files import write_named_files
from hallscope.sources import pages
from hallscope.sources.daily_files import RECORD_COLUMNS
from hallscope.sources.drop_folder import HARVESTED
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, resolve_output_folder


def page_identity(
    spark: SparkSession, data: TableSource, *, site: str = RESULT_SITE
) -> DataFrame:
    """Extract each saved page's date and hall from its URL and title, and check that the dates match.

    A mismatch means the page is not the one the collector requested. Dates are kept as strings because
    they may not be valid calendar dates.
    """
    identifiers = pages.extract_page_identifiers(
        ensure_min_partitions(Tables(spark, data)["saved_pages"]), site
    )
    return identifiers.withColumn("dates_agree", col("url_date") == col("title_date"))


def harvest_pages(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    fetched_since: datetime | None = None,
    only_halls: DataFrame | None = None,
) -> DataFrame:
    """Write one cleansed CSV file per hall and day to the drop folder and return the written rows.

    Files are written to the ``harvested`` subfolder, so a rerun overwrites only harvested files, never
    delivered ones. The latest valid page for each hall-day is used, and rejected pages go to
    ``quarantine/pages``. ``fetched_since`` lets an incremental run skip pages that were already processed,
    and ``only_halls`` restricts the harvest to its distinct ``prefecture_name`` and ``hall_name`` pairs.
    """
    tables = Tables(spark, data)
    output_root = resolve_output_folder(spark, out_dir)
    saved_pages = tables["saved_pages"]
    if fetched_since is not None:
        saved_pages = saved_pages.filter(col("fetched_at") >= fetched_since)
    parsed_pages = materialize(
        pages.parse_pages(ensure_min_partitions(saved_pages), only_halls)
    )
    accepted_pages = pages.filter_accepted_pages(parsed_pages)
    harvest_dir = f"{drop_dir or f'{output_root}/drop'}/{HARVESTED}"
    unit_rows = pages.explode_page_units(
        pages.get_latest_page_versions(accepted_pages),
        tables["model_aliases"],
        "other_headers",
    )
    run_concurrently(
        spark,
        lambda: write_named_files(pages.to_daily_files(unit_rows), harvest_dir),
        lambda: quarantine(
            pages.filter_rejected_pages(parsed_pages), output_root, "pages", ["page_id"]
        ),
    )
    return unit_rows.select("file_name", "row_no", "page_id", *RECORD_COLUMNS)


def harvest_manifest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the status of every saved page: 'kept', 'superseded' by a later fetch, or its rejection reason.

    ``kept_page_id`` is the page used for the same hall-day. If it is null, the day must be refetched.
    """
    parsed_pages = pages.parse_pages(
        ensure_min_partitions(Tables(spark, data)["saved_pages"])
    )
    n_rows = zeroifnull(array_size("units")).cast("bigint").alias("n_rows")
    page_versions = materialize(
        parsed_pages.select("page_id", "file_name", "fetched_at", "reason", n_rows)
    )
    latest_pages = pages.get_latest_page_versions(
        pages.filter_accepted_pages(page_versions)
    )
    latest_page_ids = materialize(
        latest_pages.select("file_name", col("page_id").alias("kept_page_id"))
    )
    version_status = when(col("page_id") == col("kept_page_id"), "kept").otherwise(
        "superseded"
    )
    return page_versions.join(latest_page_ids, "file_name", "left").select(
        "page_id",
        coalesce("reason", version_status).alias("status"),
        "file_name",
        "n_rows",
        "kept_page_id",
    )
