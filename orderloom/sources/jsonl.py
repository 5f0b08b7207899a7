"""Read and write staged rows as JSON Lines, the interchange format between conversion and loading.

Exports are split into files by size so that a large tab is written and read in parallel. An index
records each tab's expected contents, so a tab loads completely or not at all, whichever files
are corrupt or missing. In a folder without an index, each file is treated as one tab.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, TimestampType

from orderloom import schemas
from orderloom.functions.json_text import (
    canonical_json,
    json_entry,
    json_string,
    json_type,
    member_json,
    parse_document,
)
from orderloom.functions.sharing import bind, with_struct_fields
from orderloom.functions.text import matches
from orderloom.functions.times import format_iso_time, parse_iso_time
from orderloom.schemas import FILE_DETAILS, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup
from orderloom.sources.landing import write_files
from orderloom.storage import Location

_LINES_PER_PART = 100_000
_PART_NAME = r"\Apart-?\d+\.(.*)\.lines\z"

# Sidecar folders that Spark's readers ignore: the export index, and a lookup for overlong file names.
TAB_INDEX = "_index/tabs"
_NAME_INDEX = "_index/names"


def export_staged(
    staged_df: DataFrame, folder: str, *, payloads_are_canonical: bool = False
) -> int:
    """Write staged rows to ``<folder>/lines``, overwriting any previous export, and return the row count.

    Each line is a UTF-8 JSON object with sorted keys, explicit nulls, ISO timestamps and a nested payload.
    Payloads are validated and canonicalized unless ``payloads_are_canonical`` is set. The index
    is written before the lines, so an interrupted export can be detected as incomplete.
    """
    Location(staged_df.sparkSession, folder).claim(
        "an export of staged rows as JSON lines"
    )
    path = exported_lines_path(folder)
    observation = Observation()
    staged_df.sparkSession.range(0).selectExpr("string(id)").write.mode(
        "overwrite"
    ).text(path)
    _summarize_tabs(staged_df).write.parquet(f"{path}/{TAB_INDEX}")
    lines = staged_df.select(_json_line_expr(payloads_are_canonical)).observe(
        observation, F.count("*").alias("lines")
    )
    lines.write.mode("append").text(path, lineSep="\n")
    return observation.get["lines"]


def _summarize_tabs(staged_df: DataFrame) -> DataFrame:
    """Return each unit's file details, ``row_count`` and a ``checksum`` to detect missing rows masked by duplicates."""
    aggregations = F.expr("count(*) AS row_count"), F.expr(
        "sum(hash(source_row_number, row_hash)) AS checksum"
    )
    versions_df = staged_df.groupBy(*UNIT_KEY, *FILE_DETAILS).agg(*aggregations)
    file_details = [F.max(name).alias(name) for name in FILE_DETAILS]
    return versions_df.groupBy(UNIT_KEY).agg(
        *file_details, *[F.sum(name).alias(name) for name in ("row_count", "checksum")]
    )


def exported_lines_path(folder: str) -> str:
    """Return the output path used by ``export_staged``."""
    return f"{folder}/lines"


@cache
def _canonical_payload_expr() -> Column:
    return canonical_json("raw_payload")


@cache
def _json_line_expr(payloads_are_canonical: bool) -> Column:
    def serialize_field(field: StructField) -> Column:
        if field.name == "raw_payload":
            return (
                F.col(field.name)
                if payloads_are_canonical
                else _canonical_payload_expr()
            )
        if field.dataType == TimestampType():
            return F.concat(F.lit('"'), format_iso_time(field.name), F.lit('"'))
        if field.dataType == LongType():
            return F.col(field.name).cast("string")
        return json_string(field.name)

    entries = [
        json_entry(name, serialize_field(schemas.STAGING[name]))
        for name in sorted(schemas.STAGING.names)
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def land_lines(lines: DataFrame, folder: str) -> int:
    """Write a DataFrame of ``jsonl_name, line_number, line_text`` as files in an empty folder.

    Large files are split into parts and written in parallel; ``read_lines`` treats the parts as one file.
    """
    landing_zone = Location(lines.sparkSession, folder)
    if landing_zone.names():
        raise ValueError(f"{landing_zone.uri} is not empty")
    landing_zone.claim("landed JSON-lines files")
    encoded_name = F.replace(F.url_encode("jsonl_name"), F.lit("*"), F.lit("%2A"))
    name_fits = F.length(encoded_name) <= 200
    name_hash = F.sha2("jsonl_name", 256)
    safe_name = F.when(name_fits, encoded_name).otherwise(name_hash)
    long_names_df = lines.select("jsonl_name").filter(~name_fits).distinct()
    long_names_df.select(name_hash, "jsonl_name").toDF(
        "jsonl_name", "full_name"
    ).write.parquet(f"{landing_zone.uri}/{_NAME_INDEX}")
    part_number = F.expr(f"line_number div {_LINES_PER_PART}")
    # Readers strip a byte order mark (BOM) at the start of a file; prepend a blank line to preserve it.
    bom_guard = F.when(F.startswith("line_text", F.lit("\ufeff")), "\n").otherwise("")
    # JSON treats a carriage return like a line feed, but a carriage return does not end the line.
    single_line = F.concat(
        bom_guard, F.replace("line_text", F.lit("\n"), F.lit("\r")), F.lit("\n")
    )
    chunks_df = lines.select(
        F.format_string(
            "%s/part%d.%s.lines", F.lit(landing_zone.uri), part_number, safe_name
        ).alias("file_path"),
        single_line.cast("binary").alias("content"),
        "line_number",
    )
    return write_files(
        chunks_df.repartition("file_path").sortWithinPartitions(
            "file_path", "line_number"
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as one row per line, with ``jsonl_name`` and ``line_text``."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    decoded_name = F.try_url_decode(F.regexp_extract(file_name, _PART_NAME, 1))
    jsonl_name = F.coalesce(
        F.when(F.regexp_like(file_name, F.lit(_PART_NAME)), decoded_name), file_name
    )
    lines = spark.read.text(str(folder), lineSep="\n")
    lines = lines.select(
        jsonl_name.alias("jsonl_name"), F.col("value").alias("line_text")
    )
    index_location = Location(spark, folder) / _NAME_INDEX
    if (
        not index_location.exists()
        or (long_names_df := spark.read.parquet(index_location.uri)).isEmpty()
    ):
        return lines
    joined_df = lines.join(long_names_df, "jsonl_name", "left")
    return joined_df.selectExpr(
        "coalesce(full_name, jsonl_name) AS jsonl_name", "line_text"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line_text`` against the staging schema. Supports streaming DataFrames.

    Adds the staging columns, a ``verdict`` of ``good``, ``bad`` or ``blank``, and a ``reason`` for
    bad lines. Payloads are canonicalized, with numeric literals preserved as written.
    """
    verdict_sql = """CASE WHEN trim(line_text) = '' THEN 'blank'
                      WHEN problem IS NULL THEN 'good' ELSE 'bad' END"""
    return (
        with_struct_fields(lines, _parse_line_expr())
        .withColumn("verdict", F.expr(verdict_sql))
        .withColumn("reason", F.expr("if(verdict = 'bad', problem, NULL)"))
        .withColumn("raw_payload", _canonical_payload_expr())
        .drop("problem")
    )


@cache
def _parse_line_expr() -> Column:
    """Parse a line into a struct of the staging columns (null on a type mismatch) and a ``problem`` message.

    Spark's JSON reader would coerce ``7`` to ``"7"`` for a string column and drop unknown fields,
    so each line is parsed twice: once for the JSON types and once for the values as strings.
    """

    def validate_fields(json_types: Column, raw_values: Column) -> Column:
        unknown_field = F.get(
            F.array_except(F.map_keys(json_types), F.lit(schemas.STAGING.names)), 0
        )
        errors = [
            F.when(F.isnull(json_types), "not one JSON object"),
            F.concat(F.lit("unknown member "), unknown_field),
        ]
        values = []
        for field in schemas.STAGING:
            kind = F.coalesce(
                F.try_element_at(json_types, F.lit(field.name)), F.lit("null")
            )
            value = _cast_field(field, kind, raw_values[field.name])
            values.append(value.alias(field.name))
            missing_error = (
                None if field.nullable else f"required member {field.name} is missing"
            )
            type_error = (
                f"member {field.name} is no valid {field.dataType.simpleString()}"
            )
            errors.append(
                F.when(kind == "null", missing_error).when(F.isnull(value), type_error)
            )
        return F.struct(*values, F.coalesce(*errors).alias("problem"))

    parsed = parse_document("line_text", "map<string,variant>")
    json_types = F.transform_values(parsed, lambda _, value: json_type(value))
    raw_values = F.from_json(
        "line_text", ", ".join(f"{name} string" for name in schemas.STAGING.names)
    )
    return bind(
        json_types,
        lambda bound_types: bind(
            raw_values, lambda bound_values: validate_fields(bound_types, bound_values)
        ),
    )


def _cast_field(field: StructField, kind: Column, text: Column) -> Column:
    if field.name == "raw_payload":
        return member_json("line_text", field.name, kind, text)
    if field.dataType == LongType():
        return F.when(
            (kind == "number") & matches(text, r"-?\d+"), text.try_cast("bigint")
        )
    if field.dataType == TimestampType():
        return parse_iso_time(text)
    return F.when(kind == "string", text)


@dataclass(frozen=True)
class LoadedLines:
    """Load result: ``rows`` holds the loadable staged rows; ``rejected`` lists files with invalid lines and a reason.

    For an export, ``incomplete`` holds the manifest outcome of each tab that failed the completeness check.
    """

    rows: DataFrame
    rejected: DataFrame
    incomplete: DataFrame | None = None


def load_folder(spark: SparkSession, folder: str) -> LoadedLines:
    """Load the files in a folder with the staging schema, checking them against the index if there is one."""
    index_location = Location(spark, folder) / TAB_INDEX
    return load_lines(
        read_lines(spark, folder),
        spark.read.parquet(index_location.uri) if index_location.exists() else None,
    )


def load_lines(lines: DataFrame, index_df: DataFrame | None = None) -> LoadedLines:
    """Parse lines and validate them against the staging schema.

    With an export's ``index_df``, a tab is loaded only if its valid lines exactly match those exported.
    Without an index, an invalid line rejects its entire file; other files are unaffected.
    """
    validated_df = materialize(validate_lines(lines).drop("line_text"), "judged-lines")
    valid_df = validated_df.filter("verdict = 'good'")
    rejected_df = (
        validated_df.filter("verdict = 'bad'")
        .groupBy("jsonl_name")
        .agg(F.count("*").alias("bad_lines"), F.min("reason").alias("reason"))
    )
    if index_df is None:
        accepted_df = valid_df.join(
            prepare_skew_join_lookup(rejected_df), "jsonl_name", "left_anti"
        )
        return LoadedLines(accepted_df.selectExpr(*schemas.STAGING.names), rejected_df)
    incomplete_df = materialize(
        _find_incomplete_tabs(index_df, _summarize_tabs(valid_df)), "incomplete"
    )
    accepted_df = valid_df.join(incomplete_df, UNIT_KEY, "left_anti")
    return LoadedLines(
        accepted_df.selectExpr(*schemas.STAGING.names), rejected_df, incomplete_df
    )


def _find_incomplete_tabs(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    message = (
        "'incomplete export: %d sound lines arrived, which are not the %d written'"
    )
    return (
        expected_df.select(*UNIT_KEY, F.struct("*").alias("sent"))
        .join(actual_df.select(*UNIT_KEY, F.struct("*").alias("got")), UNIT_KEY, "full")
        .filter(
            "NOT (sent.row_count <=> got.row_count AND sent.checksum <=> got.checksum)"
        )
        .selectExpr(
            *UNIT_KEY,
            *[
                f"if(sent IS NULL, got.{name}, sent.{name}) AS {name}"
                for name in FILE_DETAILS
            ],
            "zeroifnull(sent.row_count) AS row_count",
            f"format_string({message}, zeroifnull(got.row_count), zeroifnull(sent.row_count)) AS error_message",
        )
    )
