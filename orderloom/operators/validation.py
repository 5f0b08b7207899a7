"""Key validation for staged rows. Each unit is validated independently, on its key fields as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import KEY_ISSUES, LINE_FIELDS, LOAD_KEYS, KeySpec
from orderloom.functions.times import parse_sheet_time
from orderloom.operators.keys import has_blank_part, key_columns
from orderloom.operators.payloads import with_fields
from orderloom.schemas import FILE_DETAILS, PROMOTED_TIMES, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, broadcast_if_small, key_size_expr


def _get_key_parts(specs: Iterable[KeySpec]) -> list[str]:
    return list(dict.fromkeys(part for keys in specs for part in keys.parts))


def with_raw_key_fields(staged: DataFrame, *specs: KeySpec) -> DataFrame:
    """Add the payload fields used by the given keys as unparsed strings."""
    return with_fields(
        staged,
        *[part for part in _get_key_parts(specs) if part not in schemas.STAGING.names],
    )


def _group_by_key(rows: DataFrame, keys: KeySpec, *agg_exprs: str) -> DataFrame:
    """Aggregate to one row per unit and distinct key, with a ``row_count`` and an ``is_blank`` flag."""
    if keys.strict:
        rows = rows.withColumns(
            {
                part: parse_sheet_time(part)
                for part in keys.parts
                if part in PROMOTED_TIMES
            }
        )
    key_counts = rows.groupBy(*UNIT_KEY, *key_columns(keys)).agg(
        *map(F.expr, ["count(*) AS row_count", *agg_exprs])
    )
    return key_counts.withColumn("is_blank", has_blank_part(keys))


def find_key_issues(staged: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Return one row per unit, key and ``issue_type`` (``null_key`` or ``duplicate_key``). A key can have both."""
    issue_types = "array(if(is_blank, 'null_key', NULL), if(row_count > 1, 'duplicate_key', NULL))"
    return (
        _group_by_key(with_raw_key_fields(staged, keys), keys)
        .filter("is_blank OR row_count > 1")
        .selectExpr(
            *UNIT_KEY, f"explode({issue_types}) AS issue_type", *keys.parts, "row_count"
        )
        .filter("issue_type IS NOT NULL")
    )


def summarize_units(staged: DataFrame) -> DataFrame:
    """Return one row per staged unit, with its file details and ``row_count``."""
    version_counts = staged.groupBy(*UNIT_KEY, *FILE_DETAILS).count()
    file_details = [F.expr(f"max({name}) AS {name}") for name in FILE_DETAILS]
    return version_counts.groupBy(UNIT_KEY).agg(
        *file_details, F.expr("sum(count) AS row_count")
    )


def validate_unit_keys(staged: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Return a validation result per unit. Any issue rejects the whole unit without affecting others.

    ``issue_count`` counts the unit's rows in ``find_key_issues``, not its data rows. ``lacks_payload``
    indicates that one of the issues is a row with a null payload.

    A unit's keys are spread across all tasks, so only those with an issue are shuffled again. Rows
    are counted in a second scan of the unit columns, so ``staged`` should be materialized.
    """
    key_counts = _group_by_key(
        with_raw_key_fields(staged, keys),
        keys,
        "any(raw_payload IS NULL) AS lacks_payload",
    )
    issues = key_counts.selectExpr(
        *UNIT_KEY,
        "0L AS counted",
        "int(is_blank) + int(row_count > 1) AS issues",
        "lacks_payload",
    )
    rows = staged.selectExpr(
        *UNIT_KEY, "1L AS counted", "0 AS issues", "false AS lacks_payload"
    )
    unit_stats = (
        rows.unionByName(issues.filter("issues > 0"))
        .groupBy(UNIT_KEY)
        .agg(
            F.expr("sum(counted) AS row_count"),
            F.expr("sum(issues) AS issue_count"),
            F.expr("any(lacks_payload) AS lacks_payload"),
        )
    )
    is_accepted = F.col("issue_count") == 0
    error_message = F.when(~is_accepted, F.format_string(KEY_ISSUES, "issue_count"))
    return unit_stats.withColumns(
        {"accepted": is_accepted, "error_message": error_message}
    )


def get_unit_outcomes(staged: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Return each unit's manifest outcome: its ``summarize_units`` row and any validation ``error_message``."""
    rejected = (
        validate_unit_keys(staged, keys)
        .filter("NOT accepted")
        .select(*UNIT_KEY, "error_message")
    )
    return summarize_units(staged).join(rejected, UNIT_KEY, "left")


def filter_accepted_rows(staged: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Drop the staged rows of units whose stored validation result has an ``error_message``.

    Rejected units are sized explicitly, or Spark would use the size of all results and shuffle the payloads.
    """
    rejected = broadcast_if_small(
        validation_results.filter("error_message IS NOT NULL").select(UNIT_KEY),
        key_size_expr(*UNIT_KEY),
    )
    return staged.join(rejected, UNIT_KEY, "left_anti").selectExpr(*staged.columns)


def filter_valid_units(staged: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Return the staged rows of units with no key issues."""
    rejected = materialize(
        find_key_issues(staged, keys).select(UNIT_KEY).distinct(), "rejected-units"
    )
    return staged.join(rejected, UNIT_KEY, "left_anti").selectExpr(*staged.columns)


def count_rows_by_unit(staged: DataFrame) -> DataFrame:
    """Return the row count and sheet row number range per file and kind, to check a load before merging."""
    return staged.groupBy(
        "source", "sheet_kind", "source_file_id", "source_file_name", "source_yyyymm"
    ).agg(
        F.count("*").alias("staging_row_count"),
        F.min("source_row_number").alias("min_source_row_number"),
        F.max("source_row_number").alias("max_source_row_number"),
    )


def find_key_timestamp_issues(
    accepted: DataFrame, keys: KeySpec = LOAD_KEYS, timestamp_column: str = "updated_at"
) -> DataFrame:
    """Find rows whose key is valid as a string but null or duplicated once ``timestamp_column`` is parsed.

    An ``unparsed_time`` row never matches, so every reload inserts it again. ``same_instant`` rows
    have the same timestamp in different formats and are deduplicated into one.
    """
    raw_column = f"{timestamp_column}_text"
    parsed = (
        with_raw_key_fields(accepted, keys)
        .select(*UNIT_KEY, F.expr("source_row_number AS position"), *key_columns(keys))
        .filter(F.isnotnull(timestamp_column))
        .withColumns(
            {
                raw_column: F.col(timestamp_column),
                timestamp_column: parse_sheet_time(timestamp_column),
            }
        )
    )
    parsed = materialize(parsed, "key-times").withColumn(
        "key", F.struct(*UNIT_KEY, *keys.parts)
    )
    duplicate_keys = (
        parsed.filter(F.isnotnull(timestamp_column))
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    problem_expr = f"CASE WHEN {timestamp_column} IS NULL THEN 'unparsed_time' WHEN count > 1 THEN 'same_instant' END AS problem"
    return (
        parsed.join(prepare_skew_join_lookup(duplicate_keys), "key", "left")
        .selectExpr(
            *UNIT_KEY,
            "position AS source_row_number",
            *LINE_FIELDS,
            raw_column,
            problem_expr,
        )
        .filter("problem IS NOT NULL")
    )


def compare_keys(staged: DataFrame, candidate_keys: Mapping[str, KeySpec]) -> DataFrame:
    """Count rejected units, null-key rows and duplicate-key rows for each candidate key, per source and kind."""
    raw_keys = with_raw_key_fields(staged, *candidate_keys.values()).select(
        *UNIT_KEY, *_get_key_parts(candidate_keys.values())
    )
    raw_keys = materialize(raw_keys, "key-texts")
    key_counts = [
        _group_by_key(raw_keys, keys).select(
            *UNIT_KEY, F.lit(name).alias("key_choice"), "row_count", "is_blank"
        )
        for name, keys in candidate_keys.items()
    ]
    unit_stats = (
        reduce(DataFrame.unionByName, key_counts)
        .groupBy(*UNIT_KEY, "key_choice")
        .agg(
            F.expr("sum(if(is_blank, row_count, 0)) AS blank"),
            F.expr("sum(if(row_count > 1, row_count, 0)) AS repeated"),
        )
    )
    return unit_stats.groupBy("source", "sheet_kind", "key_choice").agg(
        F.expr("count(*) AS unit_count"),
        F.expr("count_if(blank + repeated > 0) AS rejected_units"),
        F.expr("sum(blank) AS null_key_rows"),
        F.expr("sum(repeated) AS duplicate_key_rows"),
    )
