"""Pivot grids of summed counters, with totals for each line (pivot row) and column.

A grid is stored in long format, with one row per non-empty cell. A null line or column key marks a
total, so a model or area that is actually named "total" stays distinct until labels are applied.
Rates are derived after aggregation, so every total is a ratio of sums. Columns are calendar values,
so a window over one line stays small regardless of the size of the hall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from hallscope.functions import ColumnOrName, as_column
from hallscope.functions.rates import is_hit, sum_columns
from hallscope.storage import materialize

TOTAL_LABEL = "total"
PAYOUT_COUNTERS = ("game", "medals")


def sum_by_levels(
    df: DataFrame, levels: Sequence[Sequence[str]], counters: Sequence[str]
) -> DataFrame:
    """Sum the counters at each grouping level. The first level must list all keys; keys omitted from a level are null.

    Unlike grouping sets, this avoids a shuffle if the input is partitioned by a key common to all levels.
    """

    def key_or_null(key: str) -> Column:
        return when(
            col("_level").isin([n for n, level in enumerate(levels) if key in level]),
            col(key),
        )

    rollup_keys = [
        key for key in levels[0] if not all(key in level for level in levels)
    ]
    return (
        df.withColumn("_level", explode(lit(list(range(len(levels))))))
        .withColumns({key: key_or_null(key) for key in rollup_keys})
        .groupBy(*levels[0], "_level")
        .agg(*sum_columns(*counters))
        .drop("_level")
    )


def aggregate_with_totals(
    df: DataFrame,
    line_keys: Sequence[str],
    pivot_col: str,
    counters: Sequence[str] = PAYOUT_COUNTERS,
    group_keys: Sequence[str] = ("hall_id",),
) -> DataFrame:
    """Sum the counters per cell, per line, per column and overall, in one aggregation."""
    return sum_by_levels(
        df,
        [
            [*group_keys, *line_keys, pivot_col],
            [*group_keys, *line_keys],
            [*group_keys, pivot_col],
            [*group_keys],
        ],
        counters,
    )


def format_key_label(key: ColumnOrName) -> Column:
    """Format a line or column key as a string, labelling null (rolled-up) keys 'total'."""
    return coalesce(as_column(key).cast("string"), lit(TOTAL_LABEL))


def compute_column_positions(
    df: DataFrame, pivot_col: str, descending: bool = False
) -> DataFrame:
    """Number each hall's distinct non-null ``pivot_col`` values from 1 as ``column_pos``."""
    sort_order = desc(pivot_col) if descending else asc(pivot_col)
    return (
        df.select("hall_id", pivot_col)
        .filter(col(pivot_col).isNotNull())
        .distinct()
        .withColumn(
            "column_pos",
            row_number().over(Window.partitionBy("hall_id").orderBy(sort_order)),
        )
    )


def with_column_pos(
    cells: DataFrame, positions: DataFrame, pivot_col: str
) -> DataFrame:
    """Add each cell's ``column_pos`` from :func:`compute_column_positions`, or null if there is no match."""
    return cells.join(materialize(positions), ["hall_id", pivot_col], "left")


def any_in_line(condition: Column, line_keys: Sequence[str]) -> Column:
    """Return whether any cell in the same line satisfies the condition."""
    return coalesce(
        bool_or(condition).over(Window.partitionBy("hall_id", *line_keys)), lit(False)
    )


def mark_shown_lines(
    cells: DataFrame, line_keys: Sequence[str], pivot_col: str, is_filled: Column
) -> DataFrame:
    """Add a ``shown`` flag for lines whose cell in the sheet's second column exists and satisfies ``is_filled``.

    This hides short-lived machines from a sheet while still counting them in its totals. Columns are
    sorted ascending with the total last, so if there is only one data column the second is the total.
    """
    column_totals = cells.filter(col(line_keys[0]).isNull()).select(
        "hall_id", pivot_col
    )
    position = row_number().over(
        Window.partitionBy("hall_id").orderBy(asc_nulls_last(pivot_col))
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(pivot_col)
    positions = column_totals.select(
        "hall_id", join_key.alias("column_key"), position.alias("column_pos")
    )
    return (
        with_column_pos(
            cells.withColumn("column_key", join_key), positions, "column_key"
        )
        .withColumn(
            "shown", any_in_line((col("column_pos") == 2) & is_filled, line_keys)
        )
        .drop("column_key", "column_pos")
    )


def with_line_hits(
    cells: DataFrame, line_keys: Sequence[str], pivot_col: str, hit_rate: float
) -> DataFrame:
    """Add ``n_days``, the number of non-total cells in the line, and ``hit_days``, the number of those that are hits."""
    is_detail_cell = col(pivot_col).isNotNull()
    line_window = Window.partitionBy("hall_id", *line_keys)
    return cells.withColumns(
        {
            "n_days": count_if(is_detail_cell).over(line_window),
            "hit_days": count_if(is_detail_cell & is_hit(hit_rate)).over(line_window),
        }
    )


def count_column_hits(
    cells: DataFrame, line_keys: Sequence[str], pivot_col: str, hit_rate: float
) -> DataFrame:
    """Aggregate the output of :func:`with_line_hits` by column, including the total column but not the total line.

    ``n_units`` counts the lines in the column, ``hit_units`` those with a hit in that column, and
    ``repeat_units`` those with at least two hits across the whole line.
    """
    return (
        cells.filter(col(line_keys[0]).isNotNull())
        .groupBy("hall_id", pivot_col)
        .agg(
            count("*").alias("n_units"),
            count_if(is_hit(hit_rate)).alias("hit_units"),
            count_if(col("hit_days") >= 2).alias("repeat_units"),
        )
    )
