"""Strict JSON parsing and byte-exact serialization.

Hashes are computed over JSON text, so it needs a canonical form: no whitespace, members sorted by
code point, explicit nulls, and only quotes, backslashes and control characters escaped, the last
in lowercase hex. An *entry* is the canonical text of one member, such as ``"total":"12"``.

A *field* is a top-level member read as text: strings untrimmed, booleans as ``true`` or ``false``,
numbers verbatim. Missing, null and nested members are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.sharing import bind
from orderloom.functions.text import matches

UNESCAPED = r'(?>[^"\\\x00-\x1f]*)'

# Fast path: nearly every payload is plain (compact, flat, no numbers or escapes), so a single regex
# match on the whole text avoids inspecting each member.
_PLAIN_ENTRY = rf'"(?>\w*)":(?:"{UNESCAPED}"|null|true|false)'
_PLAIN_OBJECT = rf"\{{{_PLAIN_ENTRY}(?:,{_PLAIN_ENTRY})*+\}}"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_ANY_STRING = f'"{_STRING_REST}'
_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(
    text: Column | str, schema: str, sentinel_field: str = "end"
) -> Column:
    """Parse text containing exactly one JSON value of the given schema; return null otherwise.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second element must be a sentinel holding the text's hash, which the
    input cannot forge. The schema must accept the sentinel, an object with a numeric ``sentinel_field``.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{sentinel_field}":'), sentinel, F.lit("}]")
    )
    return bind(
        F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(
            F.contains(F.get(pair, 1).cast("string"), sentinel), F.get(pair, 0)
        ),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a ``variant`` value: string, boolean, null, number or nested."""
    return bind(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")),
        lambda type_name: F.when(type_name == "STRING", "string")
        .when(type_name == "VOID", "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(F.endswith(type_name, F.lit(">")), "nested")
        .otherwise("number"),
    )


def extract_fields(text: Column | str, names: Sequence[str]) -> Column:
    """Extract the named fields as an array in one parse; all are null if the text is not a JSON object."""
    schema = "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">"

    def read_field(value: Column, name: Column) -> Column:
        return bind(
            json_type(value),
            lambda value_type: F.when(
                value_type.isin("string", "boolean"), value.cast("string")
            ).when(value_type == "number", _extract_raw_number(text, name)),
        )

    return bind(
        parse_document(text, schema, names[0]),
        lambda parsed: F.zip_with(
            F.array(*[parsed[n] for n in names]), F.lit(list(names)), read_field
        ),
    )


def all_fields(text: Column | str) -> Column:
    """Return all fields as ``key``/``value`` structs, or null if the text is not a JSON object."""

    def to_field(member: Column) -> Column:
        value = F.when(member["type"] != "nested", member["text"])
        return F.struct(member["name"].alias("key"), value.alias("value"))

    fast_path = bind(F.from_json(text, "map<string,string>"), _deduplicate_members)
    return F.when(matches(text, _PLAIN_OBJECT), fast_path).otherwise(
        F.transform(_members(text), to_field)
    )


def flat_entries(text: Column | str, without: Sequence[str]) -> Column:
    """Return the entries of an object containing only strings, booleans and nulls; null for other input.

    Members listed in ``without`` (snake-case names) are excluded.
    """

    def to_entries(members: Column) -> Column:
        is_flat = F.forall(
            members, lambda member: ~member["type"].isin("number", "nested")
        )
        included = F.filter(members, lambda member: ~member["name"].isin(list(without)))
        return F.when(is_flat, F.transform(included, _member_entry))

    def null_if_duplicate_keys(entries: Column) -> Column:
        names = F.array_except(F.json_object_keys(text), F.lit(list(without)))
        return F.when(F.array_size(names) == F.array_size(entries), entries)

    fast_path = bind(
        F.regexp_extract_all(text, F.lit(_PLAIN_ENTRY), 0), null_if_duplicate_keys
    )
    return F.coalesce(
        F.when(matches(text, _PLAIN_OBJECT), fast_path),
        bind(_members(text), to_entries),
    )


def canonical_json(text: Column | str) -> Column:
    """Canonicalize JSON text, keeping numbers verbatim; return null for JSON null or invalid input."""

    def canonicalize(tagged: Column) -> Column:
        non_object_json = bind(
            parse_document(tagged, "variant"),
            lambda value: F.when(
                json_type(value) != "null", _lower_case_escapes(F.to_json(value))
            ),
        )
        return F.coalesce(
            json_object(F.transform(_members(tagged), _member_entry), any_names=True),
            non_object_json,
        )

    is_sorted = bind(
        F.json_object_keys(text),
        lambda keys: keys == F.sort_array(F.array_distinct(keys)),
    )
    is_canonical = matches(text, _PLAIN_OBJECT) & is_sorted
    return F.when(is_canonical, F.concat(text)).otherwise(
        _strip_type_tags(bind(_add_type_tags(text), canonicalize))
    )


def member_json(
    text: Column | str, name: str, value_type: Column, value_text: Column
) -> Column:
    """Return the JSON text of one member of a valid object, keeping numbers verbatim.

    ``value_type`` is the member's `json_type`; ``value_text`` is its value read as a string by ``from_json``.
    """
    nested = _strip_type_tags(
        F.from_json(_add_type_tags(text), f"`s{name}` string")[f"s{name}"]
    )
    return (
        F.when(value_type == "string", json_string(value_text))
        .when(value_type == "number", _extract_raw_number(text, F.lit(name)))
        .when((value_type == "nested") & ~matches(value_text, _PLAIN_OBJECT), nested)
        .otherwise(value_text)
    )


def json_string(text: Column | str) -> Column:
    """Serialize text as a canonical JSON string, preserving nulls."""
    escaped = F.btrim(_lower_case_escapes(F.to_json(F.array(text))), F.lit("[]"))
    return F.when(
        matches(text, UNESCAPED), F.concat(F.lit('"'), text, F.lit('"'))
    ).when(F.isnotnull(text), escaped)


def json_entry(name: str, value_json: Column) -> Column:
    """Build the entry for a member whose name needs no escaping; a null value becomes JSON null."""
    return F.concat(F.lit(f'"{name}":'), F.coalesce(value_json, F.lit("null")))


def json_object(entries: Column | str, *, any_names: bool = False) -> Column:
    """Build a canonical JSON object from an array of entries.

    Entries with snake-case names sort in the same order as their names. With ``any_names``, an
    object containing any other kind of name is sorted by the parsed names instead.
    """

    def sort_by_name(unsorted: Column) -> Column:
        def with_sort_key(entry: Column) -> Column:
            name = F.json_object_keys(F.concat(F.lit("{"), entry, F.lit("}")))
            return F.struct(name.alias("name"), entry.alias("entry"))

        has_non_word_name = F.regexp_like(
            F.concat_ws("\n", F.lit(""), unsorted), F.lit(r'\n"\w*+(?!")')
        )
        sorted_entries = F.sort_array(F.transform(unsorted, with_sort_key))["entry"]
        return F.when(has_non_word_name, sorted_entries).otherwise(
            F.sort_array(unsorted)
        )

    sorted_entries = bind(entries, sort_by_name) if any_names else F.sort_array(entries)
    return F.concat(F.lit("{"), F.array_join(sorted_entries, ","), F.lit("}"))


def _members(text: Column | str) -> Column:
    """Return each member's ``name``, ``type`` and ``text``, or null if the text is not a JSON object."""

    def to_member(pair: Column) -> Column:
        name, value = pair["key"], pair["value"]
        return bind(
            json_type(value),
            lambda value_type: F.struct(
                name.alias("name"),
                value_type.alias("type"),
                F.when(value_type == "number", _extract_raw_number(text, name))
                .otherwise(value.cast("string"))
                .alias("text"),
            ),
        )

    return F.transform(
        bind(parse_document(text, "map<string,variant>"), _deduplicate_members),
        to_member,
    )


def _member_entry(member: Column) -> Column:
    value_type, text = member["type"], member["text"]
    value = (
        F.when(value_type == "string", json_string(text))
        .when(value_type == "nested", _lower_case_escapes(text))
        .otherwise(F.coalesce(text, F.lit("null")))
    )
    return F.concat(json_string(member["name"]), F.lit(":"), value)


def _deduplicate_members(parsed: Column) -> Column:
    names = F.map_keys(parsed)
    pairs = F.map_entries(parsed)
    count = F.array_size(names)
    last_per_key = F.filter(
        pairs,
        lambda pair, i: F.array_position(F.reverse(names), pair["key"]) == count - i,
    )
    return F.when(F.array_size(F.array_distinct(names)) == count, pairs).otherwise(
        last_per_key
    )


def _extract_raw_number(text: Column | str, name: Column) -> Column:
    """Extract a number verbatim by quoting it first; all of Spark's JSON readers reformat ``1.50`` and ``1e3``."""
    quoted = F.regexp_replace(
        text, rf'\G((?:{_ANY_STRING}|[^"\d-]++)*+)([\d.eE+-]++)', '$1"$2"'
    )
    return F.try_element_at(F.from_json(quoted, "map<string,string>"), name)


def _add_type_tags(text: Column | str) -> Column:
    """Prefix strings with ``s`` and turn numbers into ``n``-prefixed strings so parsers cannot reformat them.

    Only well-formed numbers not followed by a colon are tagged, so invalid JSON stays invalid.
    """
    tagged = F.regexp_replace(text, f'"({_STRING_REST})', '"s$1')
    return F.regexp_replace(
        tagged, rf'\G((?:{_ANY_STRING}|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)', '$1"n$2"'
    )


def _strip_type_tags(json: Column) -> Column:
    return F.regexp_replace(json, f'"n([^"]*+)"|(")s({_STRING_REST})', "$1$2$3")


def _lower_case_escapes(json: Column) -> Column:
    """Lowercase Spark's hex escapes (``\\u001B`` to ``\\u001b``), ignoring text after an escaped backslash."""
    tokens = F.regexp_extract_all(json, F.lit(r"(?s)\\u00[01].|\\.|[^\\]+"), 0)

    def lowercase_escape(token: Column) -> Column:
        is_escape = F.startswith(token, F.lit("\\u"))
        return F.when(is_escape, F.translate(token, "ABCDEF", "abcdef")).otherwise(
            token
        )

    return F.array_join(F.transform(tokens, lowercase_escape), "")
