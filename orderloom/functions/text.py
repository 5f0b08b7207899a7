"""String helpers for trimming, lookups, file names and cell addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus U+001C to U+001F. The ideographic space U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return F.get(F.array_remove(F.array(strip(text)), ""), 0)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches; unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [F.lit(text) for entry in mapping.items() for text in entry]
    return F.try_element_at(F.create_map(*entries), key)


def month_label(file_name: Column | str, pattern: str) -> Column:
    """Extract the month label from a file name, or null if the name does not match. The month is not validated."""
    return F.when(
        matches(file_name, pattern),
        F.regexp_extract(file_name, rf"\A(?:{pattern})\z", 1),
    )


def column_letters(number: Column) -> Column:
    """Convert a column number to its spreadsheet name: 1 is A, 26 is Z, 27 is AA."""
    letters = []
    offset = 0
    for position in range(5):
        offset += 26**position
        digit = F.pmod(F.floor((number - offset) / 26**position), 26)
        letters.append(F.when(number >= offset, F.char(digit + ord("A"))))
    return F.concat_ws("", *reversed(letters))
