"""Read and parse floor plans: JSON arrays of rules mapping seat ranges to areas, in order of precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    substring_index,
    transform,
    try_subtract,
    when,
)

from hallscope.functions.text import get_json_field, parse_json_strict

PLAN_SUFFIX = "_area_map.json"
FALLBACK_PLAN = "other_area_map.json"


def read_floor_plans(spark: SparkSession, folder: str) -> DataFrame:
    """The ``area_maps`` table from a folder of ``<hall name>_area_map.json`` files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{PLAN_SUFFIX}")
        .load(folder)
    )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("body"),
    )


def _parse_json_array() -> Column:
    return parse_json_strict("body").try_cast("array<variant>")


def rule_widths() -> Column:
    """Return an array of ``end - start`` for each rule in a file's ``body``."""

    def rule_width(rule: Column) -> Column:
        return try_subtract(
            get_json_field(rule, "$.end", "integer"),
            get_json_field(rule, "$.start", "integer"),
        )

    return transform(_parse_json_array(), rule_width)


def find_unreadable_plans(area_maps: DataFrame) -> DataFrame:
    """Return the files that are not valid JSON arrays, with a ``reason`` column."""
    reason = when(parse_json_strict("body").isNull(), "invalid_json").otherwise(
        "not_an_array"
    )
    return area_maps.filter(_parse_json_array().isNull()).select(
        "file_name", reason.alias("reason"), "body"
    )


def parse_rules(area_maps: DataFrame) -> DataFrame:
    """Explode each plan into one row per rule. A rule is ``valid`` if all fields are set and start <= end."""
    rule = col("rule")
    is_valid = col("area").isNotNull() & (col("start_unit") <= col("end_unit"))
    return (
        area_maps.select(
            "file_name", posexplode(_parse_json_array()).alias("index", "rule")
        )
        .select(
            "file_name",
            (col("index") + 1).alias("rule_pos"),
            get_json_field(rule, "$.area", "text").alias("area"),
            get_json_field(rule, "$.start", "integer").alias("start_unit"),
            get_json_field(rule, "$.end", "integer").alias("end_unit"),
        )
        .withColumn("valid", coalesce(is_valid, lit(False)))
    )
