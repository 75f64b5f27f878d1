"""Column expressions that use only built-in Spark functions, avoiding Python UDF overhead."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into every filter on it, which repeats
    expensive parsing. Generator output is never inlined. Use the result directly in a projection.
    """
    return F.explode(F.array(expr))
