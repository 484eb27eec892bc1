"""Payout rates and odds. An undefined rate is null, never infinity or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from hallscope.defaults import HIT_RATE
from hallscope.functions import ColumnOrName, as_column

MEDALS_PER_SPIN = 3.0
MEDALS_PER_GRAPE = 8.0

# A medal balance this close to zero is floating-point noise.
_ZERO_BALANCE_TOLERANCE = 1e-6


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even on the scaled double; Spark's ``round`` and ``bround`` differ on ties."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name and treating nulls as 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in col_names]


def payout_ratio(
    medals: ColumnOrName = "medals", spins: ColumnOrName = "game"
) -> Column:
    """Return the unrounded ratio of medals paid out to medals wagered."""
    wagered = as_column(spins) * MEDALS_PER_SPIN
    return try_divide(as_column(medals) + wagered, wagered)


def medal_rate(medals: ColumnOrName = "medals", spins: ColumnOrName = "game") -> Column:
    """Return the payout ratio rounded to three decimals, as shown in reports."""
    return round_half_even(payout_ratio(medals, spins), 3)


def total_bonuses() -> Column:
    """Return the sum of big and regular bonuses, as a double to avoid integer overflow."""
    return col("bb").cast("double") + col("rb")


def spins_per_hit(hits: ColumnOrName) -> Column:
    """Return spins per hit, rounded to one decimal."""
    return round_half_even(try_divide("game", hits), 1)


def rate_columns() -> dict[str, Column]:
    """Return the three report rates derived from the ``game``, ``medals``, ``bb`` and ``rb`` counters."""
    return {
        "medal_rate": medal_rate(),
        "rb_odds": spins_per_hit("rb"),
        "total_odds": spins_per_hit(total_bonuses()),
    }


def is_hit(hit_rate: float = HIT_RATE) -> Column:
    """Return whether the rounded payout is at least ``hit_rate``. Positive medals with no spins count as a hit."""
    return coalesce(medal_rate() >= hit_rate, col("medals") > 0)


def estimate_grape_odds(
    payout_constants: ColumnOrName, cherry_aimed: bool = False
) -> Column:
    """Estimate spins per grape (a small prize that no counter records), rounded to two decimals.

    Any payout not explained by bonuses, replays or cherries is attributed to grapes.
    ``payout_constants`` is a struct of the model's payouts; ``cherry_aimed`` selects the cherry payout
    for players who aim at cherries.
    """
    payouts = as_column(payout_constants)
    spins = col("game")
    grape_medals = (
        col("medals")
        + spins * MEDALS_PER_SPIN
        - col("bb") * payouts["pay_bb"]
        - col("rb") * payouts["pay_rb"]
        - spins * payouts["pay_replay"]
        - spins * payouts["cherry_on" if cherry_aimed else "cherry_off"]
    )
    spins_per_grape = try_divide(spins * MEDALS_PER_GRAPE, grape_medals)
    return when(
        F.abs(grape_medals) > _ZERO_BALANCE_TOLERANCE,
        round_half_even(spins_per_grape, 2),
    )


def divide_if_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return when(as_column(divisor) > 0, try_divide(dividend, divisor))


def zero_if_negligible(probability: Column) -> Column:
    """Replace probabilities below the numerical precision of their computation with 0."""
    return when(probability < 1e-12, 0.0).otherwise(probability)
