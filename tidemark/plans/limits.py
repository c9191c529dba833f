"""Constraints that a warehouse enforces on column values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, octet_length, when

from tidemark.operators.schema import TEXT, named


class Constraint(NamedTuple):
    """Rejects a row with `reason` when the `is_broken_by` predicate is true for its value in `column`."""

    column: str
    reason: str
    is_broken_by: Callable[[Column], Column]


def max_bytes(column: str, byte_limit: int) -> Constraint:
    """Limit a string to `byte_limit` UTF-8 bytes, which is how warehouses usually size a VARCHAR."""
    return Constraint(
        column, "too_long", lambda value: octet_length(value) > byte_limit
    )


def required(column: str) -> Constraint:
    """Require a non-null value. Empty strings are allowed."""
    return Constraint(column, "required", isnull)


def range_constraint(column: str, min_value: object, max_value: object) -> Constraint:
    return Constraint(
        column, "out_of_range", lambda value: ~value.between(min_value, max_value)
    )


def first_violation_reason(constraints: Sequence[Constraint]) -> Column:
    """Return the reason for the first constraint a row violates, or null if it satisfies them all."""
    reasons = (
        when(rule.is_broken_by(named(rule.column)), rule.reason) for rule in constraints
    )
    return coalesce(*reasons, lit(None).cast(TEXT))
