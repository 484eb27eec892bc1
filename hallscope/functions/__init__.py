"""Column expressions. All use Spark's built-in functions and run inside the JVM."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_null(*columns: ColumnOrName) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))
