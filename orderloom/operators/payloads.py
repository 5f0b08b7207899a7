"""Extract JSON payload fields into columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.json_text import all_fields, extract_fields
from orderloom.functions.sharing import bind, with_struct_fields
from orderloom.functions.times import parse_sheet_time

# Payload field of a shipping row that holds the time the line was shipped.
SHIPPED_AT_FIELD = "lineitem_last_successful_fulfillment_date"


def with_fields(rows: DataFrame, *names: str) -> DataFrame:
    """Add the named fields of ``raw_payload`` as string columns, parsing each payload once."""
    return with_struct_fields(rows, _extract_fields_expr(names))


@cache
def _extract_fields_expr(names: tuple[str, ...]) -> Column:
    return bind(
        extract_fields("raw_payload", names),
        lambda values: F.struct(
            *[values[index].alias(name) for index, name in enumerate(names)]
        ),
    )


def explode_fields(rows: DataFrame) -> DataFrame:
    """Explode each payload into ``field_name`` and ``field_value`` rows and drop ``raw_payload``."""
    return rows.select("*", _explode_fields_expr()).drop("raw_payload")


@cache
def _explode_fields_expr() -> Column:
    return F.inline(all_fields("raw_payload")).alias("field_name", "field_value")


def with_typed_columns(staged: DataFrame) -> DataFrame:
    """Add the main table's typed columns. Unparseable timestamps become null instead of raising."""
    extracted = with_fields(staged, *schemas.PROMOTED.names)
    return extracted.withColumns(
        {name: parse_sheet_time(name) for name in schemas.PROMOTED_TIMES}
    )
