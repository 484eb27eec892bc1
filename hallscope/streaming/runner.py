"""Run a streaming job over all available data, from a source folder or by replaying a stored table.

Every streaming job is a function from a streaming DataFrame to a ``DataStreamWriter``, so a caller
can choose any source and trigger. The usual source is an append-only folder of Parquet files, such as
a store's results, which is read in place. Any other table is replayed in batches instead: the job
stops after each replay batch and resumes from its checkpoint, so an interrupted replay loses at most
one batch of work.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from hallscope.schemas import SCHEMAS
from hallscope.session import get_max_batch_bytes
from hallscope.sources.tables import Tables
from hallscope.storage import list_child_names, exists, make_folder, rename

StreamingJob = Callable[[DataFrame], DataStreamWriter]

NUM_REPLAY_BATCHES = 3

# Effectively disables maxFileAge, so that a stream never skips old files.
UNLIMITED_FILE_AGE = "36500d"

# Maps each streamable table to the ID column that determines its replay order.
_ID_COLUMNS = {"results": "result_id", "saved_pages": "page_id"}


def read_table_stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Stream the named table's rows from Parquet files found recursively under ``folder``.

    A backlog is processed in micro-batches of bounded size.
    """
    options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
    }
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(str(folder), recursiveFileLookup=True)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def wave_no(rows: DataFrame, arrival: Column, n_waves: int) -> Column:
    """Return a zero-based replay batch number that buckets rows by approximate quantiles of numeric ``arrival``."""
    if n_waves < 1:
        raise ValueError(f"there must be at least one wave, not {n_waves}")
    probabilities = [batch_no / n_waves for batch_no in range(1, n_waves)]
    boundaries = (
        rows.select(arrival.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.05
        )
        if probabilities
        else []
    )
    return sum(((arrival > boundary).cast("int") for boundary in boundaries), lit(0))


def _replay(
    rows: DataFrame, name: str, job: StreamingJob, folder: str, n_waves: int
) -> None:
    """Stage all replay batches in one pass, then publish each to ``<folder>/inbox`` and run the job on it.

    Rows already published by an earlier replay are skipped.
    """
    spark = rows.sparkSession
    id_column = _ID_COLUMNS[name]
    inbox_dir = f"{folder}/inbox"
    replay_id = uuid.uuid4().hex
    if list_child_names(spark, inbox_dir):
        published_df = spark.read.schema(rows.schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )
        rows = rows.join(published_df, id_column, "left_anti")
    staging_dir = f"{folder}/pending/{replay_id}"
    rows.withColumn("wave", wave_no(rows, col(id_column), n_waves)).write.partitionBy(
        "wave"
    ).parquet(staging_dir)

    make_folder(spark, inbox_dir)
    writer = job(read_table_stream(spark, name, inbox_dir))
    for batch_no in range(n_waves):
        if exists(spark, f"{staging_dir}/wave={batch_no}"):
            rename(
                spark,
                f"{staging_dir}/wave={batch_no}",
                f"{inbox_dir}/{replay_id}-{batch_no}",
            )
        run_available_now(writer)


def feed(
    job: StreamingJob,
    folder: str,
    tables: Tables,
    name: str,
    source_dir: str | None,
    n_waves: int,
) -> None:
    """Run ``job`` on new files in ``source_dir`` if given, otherwise replay the named table via the job's ``folder``."""
    if source_dir:
        run_available_now(job(read_table_stream(tables.spark, name, source_dir)))
    else:
        _replay(tables[name], name, job, folder, n_waves)
