"""Normalize typed cells to canonical values.

A cell is a struct of a type tag ``t``, its text ``v`` and, for error cells, the underlying text
``raw``. It is classified as *empty*, *text*, *boolean* or *unreadable*. Unreadable covers types with no
canonical form, such as a time of day, and text that is invalid for its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.json_text import UNESCAPED, json_string
from orderloom.functions.numbers import (
    CANONICAL_INT,
    decimal_text,
    float_text,
    int_text,
)
from orderloom.functions.sharing import bind
from orderloom.functions.text import matches, strip_to_null
from orderloom.functions.times import YEAR, ZONE

# The error a spreadsheet displays for a long ID in a date-formatted cell.
VALUE_ERROR = "#VALUE!"

# Needs no trimming, escaping or recovery: both ends are printable ASCII or above all whitespace code points.
_BOUNDARY_CHAR = r"[!-~\u3001-\ud7ff\ue000-\uffff]"
_VERBATIM_STRING = (
    rf"(?={_BOUNDARY_CHAR})(?!{VALUE_ERROR}){UNESCAPED}(?<={_BOUNDARY_CHAR})"
)

_DATE = rf"{YEAR}-\d\d-\d\d"
_DATETIME = rf"{_DATE}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?{ZONE}?"

# Control characters used as the delimiter and null marker in packed cells.
_SEPARATOR, _NULL = "\x1f", "\x1e"
_CELL_FIELDS = ("t", "raw", "v")


def recovered_text(cell: Column) -> Column:
    """Return the cell's text, replacing ``#VALUE!`` with the underlying raw text when available."""
    text = cell["v"]
    return F.coalesce(F.when(text == VALUE_ERROR, cell["raw"]), text)


def cell_text(cell: Column) -> Column:
    """Return the canonical text of a cell, or null if it is empty or unreadable."""
    tag, text = cell["t"], cell["v"]
    date_text = F.substring(text, 1, 10)
    is_valid_date = F.isnotnull(date_text.try_cast("date"))
    datetime_text = F.concat(date_text, F.lit(" "), F.substring(text, 12, 8))
    return (
        F.when(tag == "string", strip_to_null(recovered_text(cell)))
        .when(tag == "int", int_text(text))
        .when(tag == "float", float_text(text))
        .when(
            tag == "datetime",
            F.when(matches(text, _DATETIME) & is_valid_date, datetime_text),
        )
        .when(tag == "decimal", decimal_text(text))
        .when(tag == "bool", F.when(matches(text, "true|false"), text))
        .when(tag == "date", F.when(matches(text, _DATE) & is_valid_date, text))
    )


def is_filled(cell: Column) -> Column:
    """Check whether a cell contains anything other than whitespace. Much cheaper than rendering it."""
    text = F.when(cell["t"] == "string", strip_to_null(recovered_text(cell))).otherwise(
        cell["v"]
    )
    return F.isnotnull(text)


def is_typed(cell: Column) -> Column:
    """Check whether a cell contains a non-string value. Only such cells can be unreadable."""
    return F.isnotnull(cell["v"]) & ~F.equal_null(cell["t"], F.lit("string"))


def cell_type(cell: Column, text: Column) -> Column:
    """Classify a cell as ``text``, ``boolean``, ``unreadable`` or ``empty``, given the result of ``cell_text``."""
    readable_type = F.when(cell["t"] == "bool", "boolean").otherwise("text")
    return (
        F.when(F.isnotnull(text), readable_type)
        .when(is_typed(cell), "unreadable")
        .otherwise("empty")
    )


def is_unreadable(cell: Column) -> Column:
    return is_typed(cell) & F.isnull(cell_text(cell))


def cell_entry(label: Column, cell: Column) -> Column:
    """Return ``label``, such as ``"total":``, followed by the cell as JSON, or null if it is unreadable.

    This runs for every cell in every load. Most cells are already canonical, so they take a
    fast path of one regex match and one concatenation.
    """
    tag = cell["t"]
    text = cell["v"]
    quote = F.lit('"')
    is_verbatim = F.when(tag == "string", matches(text, _VERBATIM_STRING)).when(
        tag == "int", matches(text, CANONICAL_INT)
    )
    json_value = bind(
        cell_text(cell),
        lambda canonical: F.when(
            tag == "string", F.coalesce(json_string(canonical), F.lit("null"))
        )
        .when(tag == "bool", canonical)
        .otherwise(F.concat(quote, canonical, quote)),
    )
    return (
        F.when(F.isnull(text), F.concat(label, F.lit("null")))
        .when(is_verbatim, F.concat(label, quote, text, quote))
        .otherwise(F.concat(label, json_value))
    )


def make_cell(tag: Column | str, text: Column) -> Column:
    """Build a cell struct with a null ``raw`` field."""
    raw = F.lit(None).cast("string")
    return F.named_struct(F.lit("t"), F.lit(tag), F.lit("v"), text, F.lit("raw"), raw)


def pack_cells(cells: Column) -> dict[str, Column]:
    """Serialize a row of cells into compact columns to reduce shuffle size.

    Array offsets and padding take more space than short strings do, so ``packed`` is one delimited string:
    all tags, then all raw texts, then all values. A row that would not round-trip because it contains
    the delimiter, the null marker or invalid UTF-8 falls back to the arrays ``t``, ``raw`` and ``v``.
    """
    values = F.concat(*[cells[field] for field in _CELL_FIELDS])
    joined_text = F.array_join(values, " ")
    has_reserved_char = joined_text.contains(_SEPARATOR) | joined_text.contains(_NULL)
    is_packable = (
        (F.size(cells) > 0) & F.is_valid_utf8(joined_text) & ~has_reserved_char
    )
    fallback_arrays = {
        field: F.when(~is_packable, cells[field]) for field in _CELL_FIELDS
    }
    return fallback_arrays | {
        "packed": F.when(is_packable, F.array_join(values, _SEPARATOR, _NULL))
    }


def unpack_cells() -> Column:
    """Deserialize the ``pack_cells`` columns. A null cell becomes a struct of nulls, which also counts as empty."""

    def zip_fields(values: Column) -> Column:
        cell_count = (F.size(values) / len(_CELL_FIELDS)).cast("int")
        field_arrays = {
            field: F.slice(values, index * cell_count + 1, cell_count)
            for index, field in enumerate(_CELL_FIELDS)
        }
        return F.arrays_zip(
            *[
                F.coalesce(field, field_arrays[field]).alias(field)
                for field in ("t", "v", "raw")
            ]
        )

    return bind(
        F.transform(
            F.split("packed", _SEPARATOR), lambda text: F.when(text != _NULL, text)
        ),
        zip_fields,
    )
