"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator, for use in ``select`` or ``withColumn``.

    The optimizer inlines an ordinary column expression into every downstream filter and field access,
    but never inlines a generator.
    """
    return F.explode(F.array(expr))
