"""Assign seats to the areas of their hall's floor plan.

Matching seats to ranges is a range join, which Spark would run as a nested loop per hall. To make it
an equi-join, seat numbers are binned into blocks of eight different sizes. Each range is indexed under
the one or two blocks it overlaps, using the smallest block size at least as wide as the range. Each
seat then looks up its block at every size its plan uses. Ranges are never exploded into seats, and a
seat is compared only with nearby ranges, however large the plan is. The fallback plan is shared by
many halls, so it is salted: it is replicated once per shuffle partition and each hall joins one replica.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_subtract,
    when,
)

from hallscope.schemas import SEAT_KEY
from hallscope.session import get_shuffle_partitions
from hallscope.sources.floor_plans import (
    FALLBACK_PLAN,
    PLAN_SUFFIX,
    parse_rules,
    rule_widths,
)
from hallscope.storage import materialize

# Default area for seats that match no rule.
OTHER_AREA = "その他"

# Block sizes as powers of two: seat numbers in the same block differ only in this many low bits.
_BLOCK_BITS = [4, 12, 20, 28, 36, 44, 52, 60]


def _seat_block_id(seat_col: str) -> Column:
    return expr(f"shiftright({seat_col}, bits)")


def _block_bits_for_width(width: Column) -> Column:
    *smaller_bits, max_bits = _BLOCK_BITS
    return coalesce(
        *(when(width < 2**bits, bits) for bits in smaller_bits), lit(max_bits)
    )


def _salt_count(area_maps: DataFrame, file_col: str) -> Column:
    return when(
        col(file_col) == FALLBACK_PLAN, get_shuffle_partitions(area_maps.sparkSession)
    ).otherwise(1)


def _index_ranges_by_block(area_maps: DataFrame) -> DataFrame:
    """Deduplicate each plan's ranges, keeping the first ``rule``, and emit one row per overlapping block and salt."""
    return (
        parse_rules(area_maps)
        .filter("valid")
        .groupBy("file_name", "start_unit", "end_unit")
        .agg(F.min(struct("rule_pos", "area")).alias("rule"))
        .withColumn(
            "bits", _block_bits_for_width(try_subtract("end_unit", "start_unit"))
        )
        .withColumn(
            "range_block",
            explode(sequence(_seat_block_id("start_unit"), _seat_block_id("end_unit"))),
        )
        .withColumn(
            "range_copy",
            explode(sequence(lit(0), _salt_count(area_maps, "file_name") - 1)),
        )
        .withColumnsRenamed({"file_name": "range_file", "bits": "range_bits"})
    )


def build_seat_lookup_keys(
    seats: DataFrame, halls: DataFrame, area_maps: DataFrame, *hall_cols: str
) -> DataFrame:
    """Explode the seats of known halls to one row per join key (``map_file``, ``copy``, ``bits``, ``block``)."""
    block_sizes = array_distinct(transform(rule_widths(), _block_bits_for_width))
    plans = area_maps.select(
        "file_name", struct("file_name", block_sizes.alias("sizes")).alias("plan")
    )
    fallback_plan = (
        plans.filter(col("file_name") == FALLBACK_PLAN).select("plan").limit(1).scalar()
    )
    hall_plan_files = halls.select(
        "hall_id", *hall_cols, concat("hall_name", lit(PLAN_SUFFIX)).alias("file_name")
    )
    return (
        seats.join(hall_plan_files, "hall_id")
        .join(plans, "file_name", "left")
        .select(
            *seats.columns, *hall_cols, coalesce("plan", fallback_plan).alias("plan")
        )
        .select(
            "*",
            col("plan.file_name").alias("map_file"),
            explode_outer("plan.sizes").alias("bits"),
        )
        .withColumn("copy", pmod(F.hash("hall_id"), _salt_count(area_maps, "map_file")))
        .withColumn("block", _seat_block_id("unit_no"))
    )


def assign_seat_areas(
    seats: DataFrame, halls: DataFrame, area_maps: DataFrame, *hall_cols: str
) -> DataFrame:
    """Add ``map_file``, ``area``, ``rule_pos`` and any ``hall_cols`` to ``seats``, whose rows must be distinct.

    The first rule whose range contains the seat takes precedence. Halls without their own plan use
    the fallback; ``map_file`` is null if neither exists. Seats of unknown halls are dropped.
    """
    join_condition = (
        (col("map_file") == col("range_file"))
        & (col("copy") == col("range_copy"))
        & (col("bits") == col("range_bits"))
        & (col("block") == col("range_block"))
        & col("unit_no").between(col("start_unit"), col("end_unit"))
    )
    group_cols = [*seats.columns, *hall_cols, "map_file"]
    return (
        build_seat_lookup_keys(seats, halls, area_maps, *hall_cols)
        .join(_index_ranges_by_block(area_maps), join_condition, "left")
        .groupBy(*group_cols)
        .agg(F.min("rule").alias("rule"))
        .select(
            *group_cols,
            coalesce("rule.area", lit(OTHER_AREA)).alias("area"),
            "rule.rule_pos",
        )
    )


def with_area(df: DataFrame, halls: DataFrame, area_maps: DataFrame) -> DataFrame:
    """Add the ``area`` of each row's seat, dropping rows from unknown halls.

    The area is resolved once per distinct seat and joined back. This reads ``df`` twice, so it
    should be a plain scan or a materialised table.
    """
    seat_areas = assign_seat_areas(df.select(*SEAT_KEY).distinct(), halls, area_maps)
    return df.join(materialize(seat_areas.select(*SEAT_KEY, "area")), list(SEAT_KEY))
