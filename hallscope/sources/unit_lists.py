"""Parse unit lists, the secondary source: captured text rows with eight whitespace-delimited fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, replace, size, when

from hallscope.functions import any_null
from hallscope.functions.text import to_decimal, to_integer, words
from hallscope.operators.columns import with_columns_evaluated_once

# The fields of a row, in order.
COUNT_FIELDS = ("unit_no", "game", "bb", "rb", "medals")
ODDS_FIELDS = ("bb_odds", "rb_odds", "total_odds")
FIELDS = COUNT_FIELDS + ODDS_FIELDS


def parse_unit_lists(unit_lists: DataFrame) -> DataFrame:
    """Deduplicate captures and parse each text row. Rows that are not ``ok`` keep their raw text, with null fields."""
    exploded = unit_lists.dropDuplicates(["capture_id"]).select(
        "*", posexplode("row_texts").alias("index", "row_text")
    )
    field_exprs = {
        name: (to_integer if name in COUNT_FIELDS else to_decimal)(
            get("fields", position)
        )
        for position, name in enumerate(FIELDS)
    }
    parsed = with_columns_evaluated_once(
        exploded.withColumn("fields", words(replace("row_text", lit("1/")))),
        **field_exprs,
    )
    has_all_counts = ~any_null(*COUNT_FIELDS)
    return parsed.withColumn(
        "ok", has_all_counts & (size("fields") == len(FIELDS))
    ).select(
        "capture_id",
        (col("index") + 1).cast("bigint").alias("row_no"),
        "hall_id",
        "play_date",
        "model_name",
        "ok",
        *(when(col("ok"), col(name)).alias(name) for name in FIELDS),
        "captured_at",
        "row_text",
    )
