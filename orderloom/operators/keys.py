"""Business key expressions. Each sheet kind has its own key, but all kinds share one query plan."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.config import LINE_FIELDS, KeySpec


def _is_key_part(keys: KeySpec, part: str) -> Column:
    """Check whether ``part`` belongs to the key for the row's sheet kind."""
    in_default_key = part in keys.otherwise
    override_kinds = [
        kind
        for kind, parts in keys.by_kind.items()
        if (part in parts) != in_default_key
    ]
    is_overridden = F.col("sheet_kind").isin(override_kinds)
    return ~is_overridden if in_default_key else is_overridden


def key_columns(keys: KeySpec) -> list[Column]:
    """Return one column per key part, null where the row's sheet kind does not use that part."""
    return [
        (
            F.col(part)
            if part in LINE_FIELDS
            else F.when(_is_key_part(keys, part), F.col(part)).alias(part)
        )
        for part in keys.parts
    ]


def _any_key_part(keys: KeySpec, predicate_template: str) -> Column:
    predicates = {part: F.expr(predicate_template.format(part)) for part in keys.parts}
    return reduce(
        or_,
        [
            p if part in LINE_FIELDS else _is_key_part(keys, part) & p
            for part, p in predicates.items()
        ],
    )


def has_blank_part(keys: KeySpec) -> Column:
    """Check whether any part of the row's key is null or empty."""
    return _any_key_part(keys, "coalesce(string({}), '') = ''")


def match_key(keys: KeySpec) -> Column:
    """Build the join key for typed rows: source, kind and business key. Null (never matches) if any key part is null."""
    return F.when(
        ~_any_key_part(keys, "{} IS NULL"),
        F.struct("source", "sheet_kind", *key_columns(keys)),
    )
