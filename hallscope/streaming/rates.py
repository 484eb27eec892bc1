"""Incrementally updated monthly payout rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull
from pyspark.sql.streaming import DataStreamWriter

from hallscope.functions.dates import month_start, format_month
from hallscope.functions.rates import rate_columns, sum_columns
from hallscope.operators.grids import format_key_label
from hallscope.schemas import COUNTER_COLUMNS
from hallscope.sinks.keyed_table import KeyedTable
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import resolve_output_folder
from hallscope.streaming.runner import NUM_REPLAY_BATCHES, feed

_SCHEMA = (
    "hall_id BIGINT, month STRING, model_label STRING, is_total BOOLEAN, n_results BIGINT, game BIGINT, "
    "medals BIGINT, bb BIGINT, rb BIGINT, medal_rate DOUBLE, rb_odds DOUBLE, total_odds DOUBLE"
)
_KEY = ["hall_id", "month", "model_label", "is_total"]


class LiveRates:
    """Sums and rates per hall, month and model, with a subtotal across all models per hall and month."""

    def __init__(self, tables: Tables, folder: str):
        self.tables = tables
        self.folder = folder
        self.table = KeyedTable(tables.spark, f"{folder}/table", _SCHEMA, _KEY)

    def follow(self, results_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream of results.

        Running sums are held in Spark's state store, with no watermark so that late data is never dropped.
        Each micro-batch emits the new totals for only the affected rows, so the upsert is idempotent.
        """
        hall_month_key = ["hall_id", "month"]
        totals_df = (
            self.tables.with_model(results_df)
            .withColumn("month", month_start())
            .groupingSets(
                [[*hall_month_key, "model_name"], hall_month_key],
                *hall_month_key,
                "model_name",
            )
            .agg(count("*").alias("n_results"), *sum_columns(*COUNTER_COLUMNS))
        )
        writer = totals_df.writeStream.outputMode("update").foreachBatch(self._take)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = {
            "month": format_month("month"),
            "model_label": format_key_label("model_name"),
            "is_total": isnull("model_name"),
        }
        updates_df = batch_df.withColumns({**labels, **rate_columns()}).drop(
            "model_name"
        )
        self.table.upsert(self.tables.of_known_halls(updates_df), batch_id)


def stream_rate_refresh(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    source_dir: str | None = None,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally compute each hall's monthly payout and odds by model.

    Results often arrive weeks late and still update the month they belong to. Returns the stored table.
    """
    tables = Tables(spark, data)
    rates = LiveRates(tables, f"{resolve_output_folder(spark, out_dir)}/live_rates")
    feed(rates.follow, rates.folder, tables, "results", source_dir, n_waves)
    return rates.table.read().drop("is_total")
