"""Parse tabs fetched as JSON grids of display strings rather than as workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.cells import make_cell
from orderloom.functions.json_text import json_type, parse_document
from orderloom.functions.sharing import bind, with_struct_fields
from orderloom.schemas import UNIT_KEY

# ``values`` is parsed as a variant to distinguish an invalid shape from a missing field.
RESPONSE_SCHEMA = "struct<range:string,majorDimension:string,values:variant>"
VALUES_SCHEMA = "array<array<string>>"


def scan_value_grids(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per grid row, with ``status`` ``ok``, a 1-based ``row_number`` and ``cells``.

    A response with no rows yields one ``empty`` row. A response that is not a complete JSON object with
    an array of arrays yields one ``malformed`` row. Both have row number 0 and null cells.
    """
    parsed = bind(
        parse_document("response", RESPONSE_SCHEMA, "values"),
        lambda response: F.struct(
            (response.isNotNull() & (json_type(response["values"]) == "null")).alias(
                "no_values"
            ),
            response["values"].try_cast(VALUES_SCHEMA).alias("grid"),
        ),
    )
    status_sql = """CASE WHEN no_values OR array_size(grid) = 0 THEN 'empty'
                     WHEN forall(grid, cells -> cells IS NOT NULL) THEN 'ok'
                     ELSE 'malformed' END"""
    return (
        with_struct_fields(responses_df, parsed)
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *UNIT_KEY,
            "status",
            "posexplode_outer(if(status = 'ok', grid, NULL)) AS (i, cells)",
        )
        .selectExpr(
            *UNIT_KEY, "bigint(coalesce(i + 1, 0)) AS row_number", "status", "cells"
        )
    )


def as_grid(scanned_df: DataFrame) -> DataFrame:
    """Convert the ``ok`` rows from ``scan_value_grids`` to a grid of string cells."""
    cells = F.transform("cells", lambda text: make_cell("string", text))
    return scanned_df.filter("status = 'ok'").select(
        *UNIT_KEY, "row_number", cells.alias("cells")
    )
