"""Default values for non-nullable warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def zero_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def empty_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(""))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(column))
