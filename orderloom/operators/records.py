"""Convert ragged cell grids to staged records.

A *grid* has one row per sheet row: the unit key, ``row_number`` and ``cells``. Row 1 is the header,
even if it is blank; a tab without row 1 has no fields. Row numbers are sheet positions, so blank
rows leave gaps. Short rows are padded with nulls and cells beyond the header are dropped. A unit
is *unreadable*, and yields no records, if any of its payloads would include an unreadable cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import DEFAULT_CONVENTIONS, Conventions
from orderloom.functions import headers
from orderloom.functions.cells import (
    cell_entry,
    cell_text,
    cell_type,
    is_filled,
    is_unreadable,
    pack_cells,
    unpack_cells,
)
from orderloom.functions.hashing import row_hash, unit_entries
from orderloom.functions.json_text import json_object
from orderloom.functions.sharing import bind, with_struct_fields
from orderloom.schemas import FILE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import distinct_keys

# Rows are joined to their header in blocks of this size, to spread a large tab across many tasks.
ROWS_PER_BLOCK = 4096

_BLOCK = f"row_number div {ROWS_PER_BLOCK} AS block"

# The JSON labels of a tab's payload fields, in order, and the positions of their cells.
_FIELDS_SCHEMA = "struct<label:array<string>,position:array<int>>"


def get_tab_headers(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per header, with the unit key, ``cells`` and ``columns`` (see ``header_columns``)."""
    columns = _header_columns_expr(tuple(conventions.header_aliases.items()))
    return with_struct_fields(grid.filter("row_number = 1"), columns).drop("row_number")


@cache
def _header_columns_expr(aliases: tuple[tuple[str, str], ...]) -> Column:
    return F.struct(headers.header_columns("cells", dict(aliases)).alias("columns"))


def get_header_names(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per header cell, with its text, its field name and whether payloads include it."""
    return (
        get_tab_headers(grid, conventions)
        .selectExpr(*UNIT_KEY, "inline(arrays_zip(cells, columns))")
        .selectExpr(
            *UNIT_KEY,
            "columns.position + 1 AS column_number",
            "cells.v AS header_text",
            "columns.name AS field_name",
            "columns.in_payload",
        )
    )


def explode_cells(grid: DataFrame) -> DataFrame:
    """Explode the grid into one row per ``cell``, with a 1-based ``column_number``."""
    exploded = grid.selectExpr(
        *UNIT_KEY, "row_number", "posexplode(cells) AS (i, cell)"
    )
    return exploded.selectExpr(
        *UNIT_KEY, "row_number", "i + 1 AS column_number", "cell"
    )


def with_cell_value(cells: DataFrame) -> DataFrame:
    """Add the ``value_type`` and the canonical ``cell_value`` of each row's ``cell``."""
    value_type = cell_type(F.col("cell"), F.col("cell_value")).alias("value_type")
    return with_struct_fields(cells, _cell_value_expr()).select(
        *cells.columns, value_type, "cell_value"
    )


@cache
def _cell_value_expr() -> Column:
    return F.struct(cell_text(F.col("cell")).alias("cell_value"))


def canonicalize_cells(grid: DataFrame) -> DataFrame:
    """Return one row per cell below the header, with its type and canonical value."""
    return with_cell_value(explode_cells(grid.filter("row_number > 1"))).drop("cell")


def get_distinct_column_values(grid: DataFrame, tab_headers: DataFrame) -> DataFrame:
    """Return one row per payload column and row block, with its distinct canonical ``cell_values``.

    ``tab_headers`` comes from ``get_tab_headers``; extra columns are preserved. ``is_split`` marks tabs with
    multiple blocks, where values can repeat across blocks. Only whole rows are shuffled, never single cells.
    """
    block_key = [*UNIT_KEY, "block"]
    data_rows = grid.filter("row_number > 1").select(
        *UNIT_KEY, F.expr(_BLOCK), F.transform("cells", cell_text).alias("texts")
    )
    unit_blocks = (
        data_rows.select(block_key)
        .distinct()
        .groupBy(UNIT_KEY)
        .agg(F.collect_list("block").alias("blocks"))
    )
    block_headers = unit_blocks.join(tab_headers.drop("cells").hint("merge"), UNIT_KEY)
    block_headers = block_headers.selectExpr(
        "* EXCEPT (blocks)", "size(blocks) > 1 AS is_split", "explode(blocks) AS block"
    )
    column_values_expr = """inline(transform(filter(columns, c -> c.in_payload), c -> struct(
        c.position + 1 AS column_number,
        c.name AS field_name,
        array_compact(array_distinct(transform(texts, row -> get(row, c.position)))) AS cell_values
    )))"""
    return (
        data_rows.repartition(*block_key)
        .groupBy(block_key)
        .agg(F.collect_list("texts").alias("texts"))
        .join(block_headers.hint("merge"), block_key)
        .selectExpr("* EXCEPT (block, texts, columns)", column_values_expr)
    )


def filter_data_rows(grid: DataFrame) -> DataFrame:
    """The rows below the header that are not blank. Cells beyond the header count too."""
    return grid.filter("row_number > 1").filter(F.exists("cells", is_filled))


def _get_join_keys(targets: DataFrame) -> list[str]:
    return UNIT_KEY if "sheet_kind" in targets.columns else FILE_KEY


def _join_headers(
    grid: DataFrame,
    conventions: Conventions,
    targets: DataFrame | None,
    *block_columns: Column,
) -> DataFrame:
    """Join data rows to their unit's payload ``fields`` and the matching row of ``targets``.

    ``targets``, if given, has one row per file or per unit, and rows of other units are dropped.
    ``block_columns`` are also added, computed once per block rather than once per row.
    """
    block = F.expr(_BLOCK)
    layout_json, fields = _field_codec_exprs()
    layouts = get_tab_headers(grid, conventions).select(
        *UNIT_KEY, layout_json.alias("layout")
    )
    blocks = grid.filter("row_number > 1").select(*UNIT_KEY, block).distinct()
    if targets is not None:
        blocks = blocks.join(targets, _get_join_keys(targets))
    # Prevent a broadcast based on size on disk: headers and cells compress about 100x in Parquet.
    blocks = blocks.join(layouts.hint("merge"), UNIT_KEY, "left")
    # The join needs this shuffle anyway. Making it explicit lets the large columns be computed after it.
    blocks = (
        blocks.repartition(*UNIT_KEY, "block")
        .withColumn("fields", fields)
        .drop("layout")
        .select("*", *block_columns)
    )
    packed, unpacked = _cell_codec_exprs()
    # A hash join holds only a task's headers in memory and streams the cells; a sort-merge join would spill them.
    return (
        filter_data_rows(grid)
        .select("*", block)
        .withColumns(packed)
        .join(blocks.hint("shuffle_hash"), [*UNIT_KEY, "block"])
        .withColumn("cells", unpacked)
        .drop(*packed)
        .withColumnRenamed("row_number", "source_row_number")
    )


@cache
def _field_codec_exprs() -> tuple[Column, Column]:
    """Build expressions to serialize a header's payload fields to JSON (``layout``) for a shuffle and parse them back."""
    sorted_fields = F.expr("""sort_array(transform(
        filter(columns, c -> c.in_payload),
        c -> struct(concat('"', c.name, '":') AS label, c.position AS position)
    ))""")
    layout = bind(
        sorted_fields,
        lambda fields: F.struct(
            *[fields[part].alias(part) for part in ("label", "position")]
        ),
    )
    return F.to_json(layout), F.from_json(
        F.coalesce("layout", F.lit('{"label":[],"position":[]}')), _FIELDS_SCHEMA
    )


@cache
def _cell_codec_exprs() -> tuple[dict[str, Column], Column]:
    """Build expressions to pack a row's cells for a shuffle and unpack them afterwards."""
    return pack_cells(F.col("cells")), unpack_cells()


@cache
def _payload_expr() -> Column:
    """Build the row's JSON ``entries`` and its ``raw_payload``, which is null if any entry is unreadable."""
    entries = F.zip_with(
        F.col("fields.label"),
        F.expr("transform(fields.position, i -> get(cells, i))"),
        cell_entry,
    )
    return bind(
        entries,
        lambda row_entries: F.struct(
            row_entries.alias("entries"),
            F.when(
                F.forall(row_entries, lambda entry: F.isnotnull(entry)),
                json_object(row_entries),
            ).alias("raw_payload"),
        ),
    )


def to_records(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """One canonical JSON ``raw_payload`` per data row; null marks a row with an unreadable cell."""
    rows = with_struct_fields(_join_headers(grid, conventions, None), _payload_expr())
    return rows.select(*UNIT_KEY, "source_row_number", "raw_payload")


def to_staged(
    grid: DataFrame,
    lineage: DataFrame,
    now: datetime,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build hashed records in the staging schema for the files or units in ``lineage``.

    As in ``to_records``, a null payload marks a row with an unreadable cell.
    """
    unit_entries_expr, hash_expr = _row_hash_exprs()
    targets = lineage.select(*_get_join_keys(lineage), *schemas.FILE_DETAILS)
    metadata_columns = {
        "row_hash": hash_expr,
        "ingested_at": F.lit(now),
        "updated_ingestion_at": F.expr("timestamp(NULL)"),
    }
    rows = with_struct_fields(
        _join_headers(grid, conventions, targets, unit_entries_expr), _payload_expr()
    )
    return rows.withColumns(metadata_columns).selectExpr(*schemas.STAGING.names)


@cache
def _row_hash_exprs() -> tuple[Column, Column]:
    """Build expressions for the unit-level hash input and the row hash that uses it."""
    return unit_entries().alias("unit_entries"), row_hash("entries", "unit_entries")


def count_records_by_unit(records: DataFrame) -> DataFrame:
    """Return each unit's ``row_count`` and a ``lacks_payload`` flag, true if any payload is null."""
    lacks_payload = F.expr("any(raw_payload IS NULL) AS lacks_payload")
    return records.groupBy(UNIT_KEY).agg(F.expr("count(*) AS row_count"), lacks_payload)


def find_unreadable_units(records: DataFrame) -> DataFrame:
    return distinct_keys(records.filter("raw_payload IS NULL"), *UNIT_KEY)


def drop_unreadable_units(records: DataFrame) -> DataFrame:
    """Drop all records of any unit that contains an unreadable record.

    This scans ``records`` twice, so it should be a stored table or materialized.
    """
    return records.join(
        find_unreadable_units(records), UNIT_KEY, "left_anti"
    ).selectExpr(*records.columns)


def filter_readable_records(records: DataFrame) -> DataFrame:
    """Materialize ``records`` to avoid recomputing them, then apply ``drop_unreadable_units``."""
    return drop_unreadable_units(materialize(records, "records"))


def select_fields(
    grid: DataFrame,
    names: Sequence[str],
    targets: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Select the named payload fields of each data row as columns, with a ``readable`` flag.

    Equivalent to parsing the output of ``to_records``, but without building the JSON.
    """
    rows = with_struct_fields(
        _join_headers(grid, conventions, targets), _select_fields_expr(tuple(names))
    )
    return rows.drop("cells", "fields", "block")


@cache
def _select_fields_expr(names: tuple[str, ...]) -> Column:
    def get_cell_by_label(label: Column) -> Column:
        index = F.array_position("fields.label", label).cast("int") - 1
        return F.get("cells", F.get("fields.position", index))

    field_values = F.transform(
        F.transform(F.lit([f'"{name}":' for name in names]), get_cell_by_label),
        cell_text,
    )
    is_readable = ~F.exists(
        F.expr("transform(fields.position, i -> get(cells, i))"), is_unreadable
    )
    return bind(
        field_values,
        lambda values: F.struct(
            *[values[i].alias(name) for i, name in enumerate(names)],
            is_readable.alias("readable"),
        ),
    )
