"""Add expensive columns without re-evaluating their expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    After a plain ``withColumns``, Catalyst inlines a column's whole expression into every downstream
    filter and may move it into a lambda, where it runs once per array element. A generator acts as an
    optimisation barrier, so the columns are emitted through a single-row generator. This also starts a
    new method in the generated code, which keeps long expressions small enough for the JIT compiler.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))
