"""An incrementally updated table of each seat's most recent results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hallscope.schemas import SEAT_KEY
from hallscope.sinks.keyed_table import KeyedTable
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import resolve_output_folder
from hallscope.streaming.runner import NUM_REPLAY_BATCHES, feed

_WINDOW_SIZES = (3, 7)
_RETAINED_DAYS = max(_WINDOW_SIZES)
_DAY_FIELDS = ["play_date", "result_id", "model_id", "medals"]
_SCHEMA = (
    "hall_id BIGINT, unit_no BIGINT, n_results BIGINT, "
    "days ARRAY<STRUCT<play_date: DATE, result_id: BIGINT, model_id: BIGINT, medals: BIGINT>>"
)


class UnitBoard:
    """Each seat's result count and seven most recent days, ordered by play date rather than arrival time.

    The stored table serves as the job's state: each micro-batch is merged with the rows of the affected
    seats. This bounds the state to seven days per seat and keeps all processing in the JVM.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", _SCHEMA, SEAT_KEY)

    def follow(self, results_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of results, which may arrive out of order."""
        return results_df.writeStream.foreachBatch(self._take).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.fillna(0, ["medals"]).select(
            *SEAT_KEY, *_DAY_FIELDS, lit(1).alias("counts_as")
        )
        # A seat's first stored day carries its total result count, including days that were evicted.
        existing_df = (
            self.table.read()
            .join(batch_df.select(*SEAT_KEY).distinct(), list(SEAT_KEY), "left_semi")
            .select("*", posexplode("days").alias("index", "day"))
            .select(
                *SEAT_KEY,
                "day.*",
                when(col("index") == 0, col("n_results")).alias("counts_as"),
            )
        )
        recency_window = Window.partitionBy(*SEAT_KEY).orderBy(
            desc("play_date"), desc("result_id")
        )
        full_window = recency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        updates_df = (
            incoming_df.unionByName(existing_df)
            .withColumns(
                {
                    "n_results": F.sum("counts_as").over(full_window),
                    "age": row_number().over(recency_window),
                }
            )
            .filter(col("age") <= _RETAINED_DAYS)
            .groupBy(*SEAT_KEY)
            .agg(
                F.max("n_results").alias("n_results"),
                sort_array(collect_list(struct(*_DAY_FIELDS)), asc=False).alias("days"),
            )
        )
        self.table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return the table with trailing medal sums; a sum is null until the seat has enough days to fill its window."""
        days = col("days")

        def sum_recent_medals(window_size: int) -> Column:
            return sum(
                get(days, index)["medals"] for index in range(window_size)
            ).alias(f"sum{window_size}")

        return self.table.read().select(
            *SEAT_KEY,
            "n_results",
            days[0]["play_date"].alias("last_date"),
            days[0]["model_id"].alias("model_id"),
            days[0]["medals"].alias("last_medals"),
            *map(sum_recent_medals, _WINDOW_SIZES),
            get(days, _RETAINED_DAYS - 1)["play_date"].alias("from_date"),
        )


def stream_unit_last_seven(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    source_dir: str | None = None,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally compute each seat's medal totals over its last three and seven recorded days.

    Days are ordered by play date rather than arrival time, so late-arriving results are ranked correctly.
    """
    board = UnitBoard(spark, f"{resolve_output_folder(spark, out_dir)}/unit_board")
    feed(
        board.follow, board.folder, Tables(spark, data), "results", source_dir, n_waves
    )
    return board.read()
