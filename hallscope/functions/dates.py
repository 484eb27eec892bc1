"""Date part expressions and report date ranges derived from the run date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    last_day,
    lit,
    trunc,
    weekday,
    when,
    year,
)

from hallscope.functions import ColumnOrName, as_column

HISTORY_DAYS = 38
LONG_RUN_MONTHS = 100

# Larger month offsets fall outside the representable date range.
_CALENDAR_MONTHS = 70_000_000


def month_start(date_col: ColumnOrName = "play_date") -> Column:
    """Truncate a date to the first of the month, a cheap grouping key that can be formatted after aggregation."""
    return trunc(date_col, "month")


def format_month(date_col: ColumnOrName = "play_date") -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def day_last_digit(date_col: ColumnOrName = "play_date") -> Column:
    """Return the last digit of the day of month, which halls use to schedule events."""
    return dayofmonth(date_col) % 10


def calendar_parts(date_col: ColumnOrName = "play_date") -> dict[str, Column]:
    """Return the date parts used as dimensions in payout analysis. Weekdays start at Monday = 0."""
    return {
        "year": year(date_col),
        "month": format_month(date_col),
        "day": dayofmonth(date_col),
        "weekday": weekday(date_col),
        "last_digit": day_last_digit(date_col),
    }


class Period(NamedTuple):
    """An inclusive date range. A null start means no lower bound.

    Bounds built from a literal date are constant-folded and pushed down to the Parquet scan.
    Bounds built from a column are evaluated per row.
    """

    start: Column
    end: Column

    @classmethod
    def of(cls, start: date | Column, end: date | Column) -> "Period":
        """Create a period from any combination of dates and columns."""
        return cls(lit(start), lit(end))

    def contains(self, date_col: ColumnOrName = "play_date") -> Column:
        """Return whether the date falls within the period."""
        return (self.start.isNull() | (as_column(date_col) >= self.start)) & (
            as_column(date_col) <= self.end
        )


def _months_before(run_date: date | Column, months: int | Column) -> Column:
    return add_months(lit(run_date), -months)


def rate_period(run_date: date | Column) -> Period:
    """Return the period from the end of the month six months ago through the end of the previous month."""
    return Period(
        last_day(_months_before(run_date, 6)), last_day(_months_before(run_date, 1))
    )


def sheet_period(run_date: date | Column) -> Period:
    """Return the rate period extended through the run date."""
    return Period.of(rate_period(run_date).start, run_date)


def half_year_period(run_date: date | Column) -> Period:
    """Return the period from the start of the month six months ago through the run date."""
    return Period.of(month_start(_months_before(run_date, 6)), run_date)


def long_run_period(run_date: date | Column) -> Period:
    """Return the period from the start of the month 100 months ago through the run date."""
    return Period.of(month_start(_months_before(run_date, LONG_RUN_MONTHS)), run_date)


def history_period(run_date: date | Column, extra_months: int | Column = 0) -> Period:
    """Return the period ending on the run date with a lookback of 38 days plus ``extra_months``.

    If the start underflows the date range, there is no lower bound; if it overflows, the period is empty.
    """
    months = lit(extra_months)
    start = date_sub(_months_before(run_date, months.try_cast("int")), HISTORY_DAYS)
    overflow_start = when(months < -_CALENDAR_MONTHS, date_add(lit(run_date), 1))
    return Period.of(overflow_start.when(months <= _CALENDAR_MONTHS, start), run_date)


def predict_period(run_date: date | Column) -> Period:
    """Return the period from six days before the start of the previous month through the run date."""
    return Period.of(date_sub(month_start(_months_before(run_date, 1)), 6), run_date)


def two_month_period(run_date: date | Column) -> Period:
    """Return the period covering the previous and current calendar months in full."""
    return Period(month_start(_months_before(run_date, 1)), last_day(lit(run_date)))
