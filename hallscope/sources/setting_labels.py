"""Ground-truth setting labels that became available after the play date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hallscope.schemas import UNIT_DAY_KEY
from hallscope.sources.model_specs import SETTINGS


def get_known_settings(setting_labels: DataFrame) -> DataFrame:
    """Return the ``known_setting`` of each machine-day whose valid labels all agree."""
    return (
        setting_labels.filter(col("setting_no").isin(*SETTINGS))
        .dropna(subset=list(UNIT_DAY_KEY))
        .groupBy(*UNIT_DAY_KEY)
        .agg(F.min("setting_no").alias("lowest"), F.max("setting_no").alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select(*UNIT_DAY_KEY, col("lowest").cast("int").alias("known_setting"))
    )
