"""Audits of the implicit schema defined by sheet columns and payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.cells import VALUE_ERROR, is_filled, recovered_text
from orderloom.functions.text import column_letters
from orderloom.operators.payloads import explode_fields
from orderloom.operators.records import (
    explode_cells,
    get_header_names,
    get_tab_headers,
    with_cell_value,
)
from orderloom.operators.running import max_before, with_running
from orderloom.schemas import FILE_KEY, UNIT_KEY

_COLUMN_KEY = [*UNIT_KEY, "column_number"]
_FIELD_KEY = ["source", "sheet_kind", "field_name"]


def error_cells(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the ``#VALUE!`` cells, with the stored text recovered for each."""
    cell = F.col("cell")
    headers = get_header_names(grid, conventions).select(*_COLUMN_KEY, "field_name")
    return (
        explode_cells(grid.filter(F.array_contains("cells.v", VALUE_ERROR)))
        .filter((cell["t"] == "string") & (cell["v"] == VALUE_ERROR))
        .join(headers.hint("merge"), _COLUMN_KEY, "left")
        .select(
            *UNIT_KEY,
            F.concat(column_letters(F.col("column_number")), "row_number").alias(
                "cell_ref"
            ),
            "field_name",
            recovered_text(cell).alias("cell_text"),
            (recovered_text(cell) != VALUE_ERROR).alias("recovered"),
        )
    )


def find_noncanonical_values(grid: DataFrame) -> DataFrame:
    """Return the distinct cells whose canonical value differs from their text, rendering each only once."""
    distinct_cells = (
        explode_cells(grid.filter("row_number > 1")).groupBy("cell").count()
    )
    raw_cols = ["cell.t AS cell_tag", "cell.v AS cell_text", "cell.raw AS stored_text"]
    return (
        with_cell_value(distinct_cells)
        .filter("cell_value IS DISTINCT FROM cell.v")
        .selectExpr(*raw_cols, "value_type", "cell_value", "count AS cell_count")
    )


def column_types(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute each field's cell type distribution, to detect timestamps stored as text or ids as floats."""
    tag_counts = (
        explode_cells(grid.filter("row_number > 1"))
        .filter(is_filled(F.col("cell")))
        .groupBy(*_COLUMN_KEY, F.expr("coalesce(cell.t, 'other') AS cell_tag"))
        .count()
    )
    headers = (
        get_header_names(grid, conventions)
        .filter("in_payload")
        .select(*_COLUMN_KEY, "field_name")
    )
    counts = (
        tag_counts.join(headers.hint("merge"), _COLUMN_KEY)
        .groupBy(*_FIELD_KEY, "cell_tag")
        .agg(F.expr("sum(count) AS cell_count"), F.expr("count(*) AS file_count"))
    )
    field_window = Window.partitionBy(_FIELD_KEY)
    return counts.select(
        "*",
        (F.col("cell_count") / F.sum("cell_count").over(field_window)).alias(
            "cell_share"
        ),
        (
            F.row_number().over(field_window.orderBy(F.desc("cell_count"), "cell_tag"))
            == 1
        ).alias("is_dominant"),
    )


def header_drift(
    grid: DataFrame, targets: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the fields ``added`` or ``removed`` in each tab relative to the same tab in the previous file."""
    units = (
        get_tab_headers(grid, conventions)
        .selectExpr(*UNIT_KEY, "filter(columns, c -> c.in_payload).name AS names")
        .filter("array_size(names) > 0")
        .join(targets.hint("merge"), FILE_KEY)
        .selectExpr(
            *UNIT_KEY,
            "source_yyyymm",
            "struct(source_yyyymm, source_file_id, names) AS tab",
        )
    )
    order_cols = ["source_yyyymm", "source_file_id"]
    changes_expr = """stack(2, 'added', array_except(tab.names, previous.names),
                          'removed', array_except(previous.names, tab.names)) AS (change_type, names)"""
    lineage_cols = [*UNIT_KEY, "source_yyyymm"]
    return (
        with_running(
            units, ["source", "sheet_kind"], order_cols, previous=max_before("tab")
        )
        .selectExpr(
            *lineage_cols, "previous.source_file_id AS previous_file_id", changes_expr
        )
        .selectExpr(
            *lineage_cols,
            "previous_file_id",
            "explode(names) AS field_name",
            "change_type",
        )
    )


def payload_profile(main: DataFrame) -> DataFrame:
    """Profile each loaded payload field: row and null counts, cardinality, maximum length and month range.

    Values are counted in two stages, so constant fields are partially aggregated before the shuffle.
    """
    fields = explode_fields(
        main.select("source", "sheet_kind", "source_yyyymm", "raw_payload")
    )
    counts = fields.groupBy(*_FIELD_KEY, "field_value", "source_yyyymm").count()
    # Emit each row twice: once with its value, for counting, and once with its month. This defers string
    # aggregates until few rows remain, because a string minimum forces Spark to use a sort aggregate.
    stacked = counts.selectExpr(
        *_FIELD_KEY,
        "stack(2, field_value, NULL, count, NULL, source_yyyymm, 0L) AS (value, month, rows)",
    )
    value_counts = stacked.groupBy(*_FIELD_KEY, "value", "month").agg(
        F.expr("sum(rows) AS rows")
    )
    partial_stats = value_counts.groupBy(*_FIELD_KEY, "month").agg(
        F.expr("sum(rows) AS present"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS nulls"),
        F.expr("count(value) AS different"),
        F.expr("max(length(value)) AS longest"),
    )
    return partial_stats.groupBy(_FIELD_KEY).agg(
        F.expr("sum(present) AS present_rows"),
        F.expr("sum(nulls) AS null_rows"),
        F.expr("sum(different) AS distinct_values"),
        F.expr("max(longest) AS max_length"),
        F.expr("min(month) AS first_month"),
        F.expr("max(month) AS last_month"),
    )
