"""Picking elements out of nested arrays without exploding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(arr: Column) -> Column:
    """First element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(arr, F.lit(1))


def last_containing(arr: Column, field: str | None, text: str) -> Column:
    """The last element (in array order) whose text, or whose ``field``, contains ``text``.

    Matching is case-sensitive. Returns the whole element (a struct when
    ``field`` is given), NULL when nothing matches.
    """
    def matches(x: Column) -> Column:
        value = x if field is None else x[field]
        return value.contains(text)

    return F.try_element_at(F.filter(arr, matches), F.lit(-1))
