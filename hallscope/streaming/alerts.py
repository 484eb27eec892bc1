"""Alerts for machine-days that very likely ran on a high setting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hallscope.operators.posterior import (
    five_more,
    high_setting_percent,
    score_eligible_days,
)
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import resolve_output_folder
from hallscope.streaming.runner import NUM_REPLAY_BATCHES, feed

ALERT_THRESHOLD_PERCENT = 80

_SCHEMA = (
    "result_id BIGINT, hall_id BIGINT, hall_name STRING, model_name STRING, unit_no BIGINT, "
    "play_date DATE, game BIGINT, medals BIGINT, five_more DOUBLE"
)


class HighSettingAlerts:
    """An append-only table of alerts. Spark's file sink commits each batch exactly once."""

    def __init__(
        self, tables: Tables, folder: str, from_percent: int = ALERT_THRESHOLD_PERCENT
    ):
        self.tables = tables
        self.folder = folder
        self.from_percent = from_percent

    def follow(self, results_df: DataFrame) -> DataStreamWriter:
        """Return a writer that scores each result independently and appends those that meet the threshold."""
        scored_df = score_eligible_days(
            results_df, self.tables["models"], self.tables["model_specs"]
        )
        alerts_df = self.tables.with_hall(
            scored_df.filter(high_setting_percent() >= self.from_percent)
        ).select(
            "result_id",
            "hall_id",
            "hall_name",
            "model_name",
            "unit_no",
            "play_date",
            "game",
            "medals",
            five_more().alias("five_more"),
        )
        return alerts_df.writeStream.format("parquet").options(
            path=f"{self.folder}/table", checkpointLocation=f"{self.folder}/progress"
        )

    def read(self) -> DataFrame:
        """Return the alerts from all committed batches."""
        return self.tables.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/table")


def stream_high_setting_alerts(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    source_dir: str | None = None,
    from_percent: int = ALERT_THRESHOLD_PERCENT,
    n_waves: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Emit one alert for each incoming machine-day that very likely ran on setting 5 or 6.

    Late-arriving results also trigger alerts, and a restart produces no duplicates.
    """
    tables = Tables(spark, data)
    alerts = HighSettingAlerts(
        tables, f"{resolve_output_folder(spark, out_dir)}/alerts", from_percent
    )
    feed(alerts.follow, alerts.folder, tables, "results", source_dir, n_waves)
    return alerts.read()
