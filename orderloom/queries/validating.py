"""Queries that validate a staged batch before it is merged."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.audits import batch, rows
from orderloom.audits.key_screen import KeyBloomFilter
from orderloom.config import DEFAULT_KEYS, FALLBACK_KEYS, LINE_FIELDS, LOAD_KEYS
from orderloom.functions.times import parse_sheet_time
from orderloom.operators import payloads, validation
from orderloom.operators.keys import key_columns, match_key
from orderloom.queries.common import output_path
from orderloom.schemas import UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import ensure_parallelism
from orderloom.sources.dataset import Dataset
from orderloom.sources.tables import Table

_ROW_KEY = [*UNIT_KEY, "source_row_number"]
_KEY_ALIASES = {"updated_at": "key_updated_at", "source_row_number": "key_row_number"}


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["staging_rows"]


def json_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode staged payloads into one string value per field; JSON nulls and nested values become null."""
    return payloads.explode_fields(
        _read_staging(spark, data_dir).select(*_ROW_KEY, "raw_payload")
    )


def safe_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged business timestamp's raw text and parsed value, which is null if parsing fails."""
    time_fields = schemas.PROMOTED_TIMES
    raw_times = payloads.with_fields(
        _read_staging(spark, data_dir), *time_fields
    ).unpivot(_ROW_KEY, time_fields, "field_name", "time_text")
    return raw_times.filter("time_text IS NOT NULL").withColumn(
        "parsed_time", parse_sheet_time("time_text")
    )


def promote_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged row's business keys and timestamps into typed columns."""
    return payloads.with_typed_columns(_read_staging(spark, data_dir)).select(
        *_ROW_KEY, *schemas.PROMOTED.names
    )


def business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's typed merge key and whether it is non-null and therefore matchable."""
    merge_keys = payloads.with_typed_columns(_read_staging(spark, data_dir)).select(
        *UNIT_KEY,
        F.expr("source_row_number AS row_number"),
        *key_columns(LOAD_KEYS),
        match_key(LOAD_KEYS).isNotNull().alias("can_match"),
    )
    return merge_keys.withColumnsRenamed(_KEY_ALIASES)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's stored hash and the hash recomputed from its current payload and lineage."""
    return rows.with_expected_hash(
        ensure_parallelism(_read_staging(spark, data_dir))
    ).select(*_ROW_KEY, "row_hash", "expected_hash")


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged row count and source row number range per file and sheet kind."""
    counts = validation.count_rows_by_unit(_read_staging(spark, data_dir))
    return counts.orderBy(
        "source_yyyymm", "source_file_name", "sheet_kind", "source_file_id"
    )


def _get_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    issues = validation.find_key_issues(_read_staging(spark, data_dir))
    return issues.withColumnRenamed("updated_at", "updated_at_text")


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with a null or empty component in each staged tab."""
    return (
        _get_key_issues(spark, data_dir)
        .filter("issue_type = 'null_key'")
        .drop("issue_type")
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys within each staged tab."""
    return (
        _get_key_issues(spark, data_dir)
        .filter("issue_type = 'duplicate_key'")
        .drop("issue_type")
    )


def key_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged tab's null and duplicate keys, most frequent first within each issue type."""
    key_fields = [*LINE_FIELDS, "updated_at_text", "source_row_number"]
    return _get_key_issues(spark, data_dir).orderBy(
        *UNIT_KEY, "issue_type", F.desc("row_count"), *key_fields
    )


def key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged tab's keys, write accepted tabs' rows to a new table and return the result per tab."""
    staged = _read_staging(spark, data_dir)
    validation_results = materialize(validation.validate_unit_keys(staged), "verdicts")
    accepted_table = Table(spark, output_path(spark, "accepted"), schemas.STAGING)
    accepted_table.replace(validation.filter_accepted_rows(staged, validation_results))
    return validation_results.select(
        *UNIT_KEY, "row_count", "issue_count", "accepted", "error_message"
    )


def strict_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted rows that would be duplicated or would collide once their key timestamp is parsed."""
    events = _read_staging(spark, data_dir).filter(
        "sheet_kind IN ('cancel', 'expired')"
    )
    return validation.find_key_timestamp_issues(validation.filter_valid_units(events))


def strict_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged tab's keys in strict mode, using parsed timestamps as the merge does."""
    validation_results = validation.validate_unit_keys(
        _read_staging(spark, data_dir), replace(LOAD_KEYS, strict=True)
    )
    return validation_results.select(*UNIT_KEY, "row_count", "issue_count", "accepted")


def key_choice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch's validation results under the default and fallback keys, per source and kind."""
    key_specs = {"default": DEFAULT_KEYS, "fallback": FALLBACK_KEYS}
    return validation.compare_keys(_read_staging(spark, data_dir), key_specs)


def last_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appear in multiple staged files and the file that takes precedence for each."""
    return batch.find_key_conflicts(
        validation.filter_valid_units(_read_staging(spark, data_dir))
    ).withColumnsRenamed(_KEY_ALIASES)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rows, payload changes, lineage-only changes and unchanged rows per accepted tab."""
    data = Dataset(spark, data_dir)
    return batch.preview_merge(
        validation.filter_valid_units(data["staging_rows"]), data["main_rows"]
    )


def payload_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload fields that the batch would populate, clear or change in existing rows."""
    data = Dataset(spark, data_dir)
    return batch.field_changes(
        validation.filter_valid_units(data["staging_rows"]), data["main_rows"]
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify staged line items that are definitely new, using a Bloom filter of the loaded keys."""
    data = Dataset(spark, data_dir)
    bloom_filter = KeyBloomFilter(spark, output_path(spark, "key-screen")).rebuild(
        data["main_rows"]
    )
    return bloom_filter.screen(payloads.with_fields(data["staging_rows"], *LINE_FIELDS))
