"""Fitted linear models as column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# A model trained on a single class has an infinite intercept. Clamping to this bound still saturates
# the probability and keeps scores safe to subtract.
_MAX_INTERCEPT = 1000.0


def linear_score(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Return the weighted sum of the feature columns plus the intercept."""
    clamped_intercept = max(-_MAX_INTERCEPT, min(float(intercept), _MAX_INTERCEPT))
    return sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, weights, strict=True)
        ),
        lit(clamped_intercept),
    )
