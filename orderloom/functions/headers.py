"""Normalize a tab's header cells into payload field names."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.sharing import bind
from orderloom.functions.text import lookup, strip

# Columns with these names would collide with lineage or audit columns, so they are excluded from the payload.
RESERVED_NAMES = [name for name in schemas.STAGING.names if name != "raw_payload"]


def snake_case(header: Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Convert a header to ASCII snake_case, or ``unnamed`` if no letters or digits remain."""
    if aliases:
        header = F.coalesce(lookup(strip(header), aliases), header)
    # Outside A-Z, only the dotted capital I and the Kelvin sign have a lowercase form containing an
    # ASCII letter. Mapping them explicitly avoids loading the Unicode case tables on every executor.
    normalized = F.replace(
        F.coalesce(header, F.lit("")), F.lit("\u0130"), F.lit("i\u0307")
    )
    lowercased = F.translate(
        normalized, ascii_uppercase + "\u212a", ascii_lowercase + "k"
    )
    name = F.btrim(F.regexp_replace(lowercased, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.regexp_replace(name, r"\A\z", "unnamed")


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``_n`` to the nth occurrence of a name, starting with the second. ``a, a, a_2`` still collides."""

    def add_suffixes(all_names: Column) -> Column:
        def suffix_if_duplicate(name: Column, index: Column) -> Column:
            occurrence = (
                index
                + 1
                - F.array_size(F.array_remove(F.slice(all_names, 1, index), name))
            )
            is_first = F.array_position(all_names, name) > index
            return F.when(is_first, name).otherwise(
                F.concat(name, F.lit("_"), occurrence)
            )

        return F.when(_all_distinct(all_names), all_names).otherwise(
            F.transform(all_names, suffix_if_duplicate)
        )

    return bind(names, add_suffixes)


def header_columns(
    cells: Column | str, aliases: Mapping[str, str] | None = None
) -> Column:
    """Return each header cell's field ``name``, zero-based ``position`` and ``in_payload`` flag.

    If several columns share a field name, only the rightmost is included in the payload.
    """

    def build_metadata(names: Column) -> Column:
        def build_structs(all_unique: Column) -> Column:
            def build_column_struct(name: Column, index: Column) -> Column:
                later_names = F.slice(names, index + 2, F.array_size(names))
                is_last = all_unique | ~F.array_contains(later_names, name)
                in_payload = is_last & ~name.isin(RESERVED_NAMES)
                return F.struct(
                    name.alias("name"),
                    index.alias("position"),
                    in_payload.alias("in_payload"),
                )

            return F.transform(names, build_column_struct)

        return bind(_all_distinct(names), build_structs)

    base_names = F.transform(cells, lambda cell: snake_case(cell["v"], aliases))
    return bind(suffix_duplicate_names(base_names), build_metadata)


def _all_distinct(names: Column) -> Column:
    return F.array_size(F.array_distinct(names)) == F.array_size(names)
