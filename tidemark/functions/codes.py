"""Column expressions for normalizing raw codes and mapping them to labels."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, translate, trim, when


def decode(
    code: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map `code` to its label by exact match, returning `default` for unmapped or null codes."""
    matches = [when(code == known_code, label) for known_code, label in labels.items()]
    return coalesce(*matches, lit(default).cast("string"))


def prefix(text: Column, length: int) -> Column:
    """Return the first `length` characters of `text`, or the whole string if it is shorter."""
    return substring(text, 1, length)


def normalize_code(code: Column) -> Column:
    """Trim leading and trailing spaces from `code` and uppercase its ASCII letters.

    Non-ASCII letters are left unchanged so the result is locale-independent.
    """
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)
