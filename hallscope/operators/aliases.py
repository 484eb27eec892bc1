"""Normalise model name aliases to their canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def apply_aliases(
    df: DataFrame, model_aliases: DataFrame, into: str = "model_name"
) -> DataFrame:
    """Write the canonical form of ``model_name`` to the ``into`` column. Aliases are not resolved transitively."""
    return (
        df.join(model_aliases, col("model_name") == col("alias_name"), "left")
        .withColumn(into, coalesce("canonical_name", "model_name"))
        .drop("alias_name", "canonical_name")
    )
