"""Hash staged rows for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.json_text import json_object, json_string
from orderloom.functions.text import strip_to_null
from orderloom.functions.times import format_iso_time

_UNIT_STRING_COLUMNS = [
    "source",
    "sheet_kind",
    "source_file_id",
    "source_file_name",
    "source_yyyymm",
]
HASHED_LINEAGE = [*_UNIT_STRING_COLUMNS, "drive_modified_time", "source_row_number"]


def unit_entries() -> Column:
    """Return JSON entries for the lineage columns shared by all rows of a unit."""
    labels = F.lit(
        [f'"{name}":' for name in [*_UNIT_STRING_COLUMNS, "drive_modified_time"]]
    )
    values = F.transform(
        F.array(*_UNIT_STRING_COLUMNS, format_iso_time("drive_modified_time")),
        strip_to_null,
    )
    return F.zip_with(
        labels,
        values,
        lambda label, value: F.concat(
            label, F.coalesce(json_string(value), F.lit("null"))
        ),
    )


def row_hash(
    payload_entries: Column | str,
    lineage_entries: Column | str,
    *,
    any_names: bool = False,
) -> Column:
    """Return the SHA-256 of a canonical JSON object of the payload, unit lineage and row number.

    The hash covers the row number and file modification time. Any edit to a file therefore changes
    the hash of all its rows, and only an exact replay leaves the main table unchanged.
    """
    row_number_entry = F.expr(
        """array(concat('"source_row_number":"', source_row_number, '"'))"""
    )
    return F.sha2(
        json_object(
            F.concat(payload_entries, lineage_entries, row_number_entry),
            any_names=any_names,
        ),
        256,
    )
