"""Count the earlier rules that each floor-plan rule overlaps, without a pairwise self-join.

Against a fixed set of ranges, the count is a sweep line over seat numbers: the ranges opened by
the rule's end, minus those closed before its start. To count only earlier rules, a plan's rule
positions are split in half recursively, as in merge sort. Any two rules are separated by exactly
one split, with the earlier rule in the left half. A rule's count is therefore the sum of its
sweeps over the left half of every split that puts it in the right half.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    getbit,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

# Tie-break order for events at the same seat number, which makes both range bounds inclusive.
_OPENS, _ASKS, _CLOSES = range(3)


def _sweep_event(
    seat_col: str, event_order: int, opened: int = 0, closed: int = 0
) -> Column:
    """Build a sweep-line event. Left-half rules increment the flagged running counts; right-half rules query them."""
    return struct(
        col(seat_col).alias("seat"),
        lit(event_order).alias("turn"),
        lit(opened).alias("opened"),
        lit(closed).alias("closed"),
    )


def with_earlier_overlaps(rules: DataFrame) -> DataFrame:
    """Add ``n_earlier_overlaps``, the number of earlier valid rules in the plan that share a seat with each rule."""
    left_events = array(
        _sweep_event("start_unit", _OPENS, opened=1),
        _sweep_event("end_unit", _CLOSES, closed=1),
    )
    right_events = array(
        _sweep_event("end_unit", _ASKS, opened=1),
        _sweep_event("start_unit", _ASKS, closed=1),
    )
    is_right_half = getbit("rule_pos", "level") == 1
    sweep_window = Window.partitionBy("file_name", "level", "halving").orderBy(
        "seat", "turn"
    )

    def query_running_count(count_col: str) -> Column:
        return col(count_col) * F.sum(
            when(is_right_half, 0).otherwise(col(count_col))
        ).over(sweep_window)

    n_levels = length(F.bin(F.max("rule_pos").over(Window.partitionBy("file_name"))))
    overlap_counts = (
        rules.filter("valid")
        .withColumn("top_level", n_levels - 1)
        .withColumn("level", explode(sequence(lit(0), "top_level")))
        .withColumn("halving", expr("shiftright(rule_pos, level + 1)"))
        .select("*", inline(when(is_right_half, right_events).otherwise(left_events)))
        .withColumn(
            "overlaps",
            when(
                is_right_half,
                query_running_count("opened") - query_running_count("closed"),
            ),
        )
        .groupBy("file_name", "rule_pos")
        .agg(F.sum("overlaps").alias("n_earlier_overlaps"))
    )
    return rules.join(overlap_counts, ["file_name", "rule_pos"], "left").fillna(
        0, ["n_earlier_overlaps"]
    )
