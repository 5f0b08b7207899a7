"""Helpers for reusing an expensive expression without re-evaluating it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, even inside lambdas and conditional branches."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns; a null struct produces nulls.

    With a plain ``select``, predicate pushdown would duplicate the expression for every downstream
    filter or join on one of the new columns. Using a generator blocks that pushdown.
    """
    return rows.select("*", F.inline(F.array(struct)))
