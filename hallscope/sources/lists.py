"""Read manually maintained reference tables, stored as CSV so that any editor or spreadsheet can update them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from hallscope.functions.text import BYTE_ORDER_MARK
from hallscope.schemas import SCHEMAS

# Required columns for each list. The table's other columns are optional, and order does not matter.
LIST_COLUMNS = {
    "prefectures": ["prefecture_name"],
    "hall_worklist": ["prefecture_name", "hall_name"],
    "model_aliases": ["alias_name", "canonical_name"],
}


def read_list(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table from a UTF-8 CSV file with a header, or from a folder of such files.

    An empty field is null and a quoted empty field is an empty string. Missing IDs default to a hash of
    the row, and worklist entries without a date range default to yesterday. Malformed numbers raise an error.
    """
    df = spark.read.options(
        header=True, multiLine=True, escape='"', nullValue="\0"
    ).csv(str(path))
    df = df.toDF(*(name.removeprefix(BYTE_ORDER_MARK).strip() for name in df.columns))
    if missing := set(LIST_COLUMNS[table]) - set(df.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    row_hash = xxhash64(to_json(struct("*")))
    defaults = {
        "prefecture_id": row_hash,
        "entry_id": row_hash,
        "days_ago": lit(1),
        "period_days": lit(1),
    }

    def cast_with_default(name: str, data_type):
        raw_value = col(name) if name in df.columns else lit(None)
        return coalesce(
            raw_value.cast(data_type), defaults.get(name, lit(None)).cast(data_type)
        ).alias(name)

    return df.select(
        *(
            cast_with_default(field.name, field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table])
        )
    )
