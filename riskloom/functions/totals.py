"""Report aggregations that return zero instead of null for empty counts and sums."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schemas import MONEY_TOTAL


def sum_amounts(column: str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of amounts, without currency conversion."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TOTAL)


def count_by_value(
    column: str, values: Iterable[str], alias_template: str = "{}"
) -> list[Column]:
    """Count rows for each of the given column values, aliasing each count as ``alias_template.format(value)``."""
    return [
        F.count_if(F.col(column) == value).alias(alias_template.format(value))
        for value in values
    ]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if ``total`` is zero or either input is null."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))
