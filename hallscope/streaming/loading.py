"""Streaming ingestion of files from a drop folder.

Spark's file source tracks files by path, so it would skip a file redelivered under the same name. The
stream therefore reads from a journal that records each delivery once under a unique ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from hallscope.schemas import COUNTER_COLUMNS, UNIT_DAY_KEY
from hallscope.sinks.loader import Loader
from hallscope.sinks.store import Store
from hallscope.sources.drop_folder import LISTING_SCHEMA, DropFolder
from hallscope.sources.tables import TableSource
from hallscope.storage import make_folder, short_lived_steps, resolve_output_folder
from hallscope.streaming.runner import (
    UNLIMITED_FILE_AGE,
    NUM_REPLAY_BATCHES,
    run_available_now,
    wave_no,
)


class DeliveryStream:
    """Streams deliveries from a drop folder into a store via the store's ``journal``."""

    def __init__(self, folder: DropFolder, store: Store):
        self.spark = store.spark
        self.folder = folder
        self.store = store
        self.journal = f"{store.root}/journal"
        make_folder(self.spark, self.journal)

    def poll(self) -> None:
        """Append new deliveries to the journal in arrival order, writing one file per batch."""
        with short_lived_steps():
            for batch_df in self.folder.waiting(
                self.spark.read.schema(LISTING_SCHEMA).parquet(self.journal)
            ):
                batch_df.coalesce(1).write.mode("append").parquet(self.journal)

    def keep_polling(self) -> DataStreamWriter:
        """Return a writer that polls on every trigger, to run continuously alongside :meth:`load`."""
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return ticks_df.writeStream.foreachBatch(lambda *_: self.poll())

    def load(self) -> DataStreamWriter:
        """Return a writer that loads the journal's deliveries one batch at a time.

        Rows are deduplicated against the store rather than streaming state, so there is no watermark:
        late data is always accepted, duplicates of any age are detected, and replaying a batch is idempotent.
        """
        reader = self.spark.readStream.schema(LISTING_SCHEMA).options(
            maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=1
        )
        writer = reader.parquet(self.journal).writeStream.option(
            "checkpointLocation", f"{self.store.root}/progress"
        )
        return writer.foreachBatch(
            lambda listing_df, _: Loader(self.store).load(self.folder.read(listing_df))
        )


def stream_load_drop_folder(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Load new files from the drop folder and return the loaded results with their source file ID.

    A file redelivered under the same name counts as a new delivery. Without ``drop_dir``, the recorded
    ``drop_files`` are replayed in arrival order.
    """
    store = Store(spark, resolve_output_folder(spark, out_dir), data)
    stream = DeliveryStream(DropFolder(spark, drop_dir or f"{store.root}/drop"), store)

    def load_new_deliveries() -> None:
        stream.poll()
        run_available_now(stream.load())

    if drop_dir:
        load_new_deliveries()
    else:
        drop_files_df = store["drop_files"]
        batch_no_col = wave_no(
            drop_files_df, zeroifnull(unix_seconds("arrived_at")), n_waves
        )
        for batch_no in range(n_waves):
            stream.folder.deliver(drop_files_df.filter(batch_no_col == batch_no))
            load_new_deliveries()
    return store.with_model(store.loaded_results()).select(
        *UNIT_DAY_KEY, "model_name", *COUNTER_COLUMNS, "file_id"
    )
