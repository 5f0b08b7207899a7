"""Queries that discover order spreadsheets and determine which tabs to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.audits import files, load
from orderloom.config import FILE_NAME_PATTERN
from orderloom.functions.text import month_label
from orderloom.functions.times import format_iso_time, parse_iso_time
from orderloom.operators import discovery, manifest
from orderloom.plans.ingest import plan_units
from orderloom.plans.inputs import ListedSheets
from orderloom.queries.common import RUN_TIME, get_target_files
from orderloom.queries.ingestion import BACKFILL, DAILY_RUN
from orderloom.schemas import FILE_KEY, FILE_DETAILS, UNIT_KEY
from orderloom.sources.dataset import Dataset


def _get_load_decisions(data: Dataset) -> DataFrame:
    units = discovery.required_tabs(get_target_files(data), data["sheet_tabs"])
    return manifest.with_load_decision(units, data["load_manifest"])


def extract_yyyymm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each listed file name, or null unless the full name matches the pattern."""
    listing = (
        Dataset(spark, data_dir)["drive_files"]
        .select("file_id", "file_name")
        .distinct()
    )
    return listing.withColumn(
        "source_yyyymm", month_label("file_name", FILE_NAME_PATTERN)
    )


def parse_iso_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing log entry's modified time as a timestamp, or null if it is not valid ISO 8601."""
    polls = Dataset(spark, data_dir)["listing_polls"]
    return polls.select(
        "file_id",
        "polled_at",
        F.expr("modified_time AS modified_text"),
        parse_iso_time("modified_time").alias("modified_time"),
    )


def format_iso_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each listed file's modified time as the ISO 8601 string used in row hashes and JSONL."""
    listing = (
        Dataset(spark, data_dir)["drive_files"]
        .select("file_id", "modified_time")
        .distinct()
    )
    return listing.withColumn("modified_text", format_iso_time("modified_time"))


def select_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order spreadsheets in the folder listing, ranked by load order within each source."""
    return discovery.with_load_rank(get_target_files(Dataset(spark, data_dir)))


def filter_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order spreadsheets to the backfill's month range."""
    return BACKFILL.apply(get_target_files(Dataset(spark, data_dir)))


def required_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each spreadsheet for the required tabs and report near matches that may be misnamed."""
    data = Dataset(spark, data_dir)
    units = discovery.required_tabs(get_target_files(data), data["sheet_tabs"])
    return discovery.with_near_match_titles(units, data["sheet_tabs"]).select(
        *UNIT_KEY, "found", "sheet_id", "row_count", "column_count", "near_title"
    )


def required_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spreadsheet with its present and missing sheet kinds."""
    data = Dataset(spark, data_dir)
    return discovery.kinds_by_file(
        discovery.required_tabs(get_target_files(data), data["sheet_tabs"])
    )


def manifest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all manifest rows for the currently listed spreadsheets, including superseded rows."""
    data = Dataset(spark, data_dir)
    return manifest.filter_by_files(
        data["load_manifest"], get_target_files(data)
    ).select(schemas.MANIFEST.names)


def latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load state of each tab in the currently listed spreadsheets."""
    return manifest.latest_state(manifest_lookup(spark, data_dir))


def ingestion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load decision for each tab found, with the modified times and status that determine it."""
    return (
        _get_load_decisions(Dataset(spark, data_dir))
        .filter("found")
        .selectExpr(
            *UNIT_KEY,
            "drive_modified_time",
            "stored.drive_modified_time AS stored_modified_time",
            "stored.status AS stored_status",
            "decision",
        )
    )


def ingestion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tab as new, changed, up to date or missing, and flag the modes that would load it."""
    return _get_load_decisions(Dataset(spark, data_dir)).select(
        *UNIT_KEY, "source_yyyymm", "decision", "in_delta", "in_full"
    )


def select_work_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tabs that the daily job would fetch."""
    data = Dataset(spark, data_dir)
    plan = plan_units(ListedSheets.of(data), data["load_manifest"], DAILY_RUN)
    return plan.filter("outcome IS NULL").select(*UNIT_KEY, *FILE_DETAILS, "decision")


def processing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that the daily job would read, ranked by load order within each source."""
    return discovery.with_load_rank(
        select_work_units(spark, data_dir).select(*FILE_KEY, "source_yyyymm").distinct()
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's backlog size and age, and its maximum latency for completed loads."""
    return load.freshness(_get_load_decisions(Dataset(spark, data_dir)), RUN_TIME)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why listed files are rejected and which months are covered only by a rejected file."""
    return files.rejected_files(Dataset(spark, data_dir)["drive_files"])


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file coverage (none, one or multiple) and the number of loaded sheet kinds per source and month."""
    data = Dataset(spark, data_dir)
    return files.month_coverage(get_target_files(data), data["load_manifest"])


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each file's version history from the listing log and report stale listings."""
    return files.version_history(Dataset(spark, data_dir)["listing_polls"])


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file was edited, backdated, renamed or removed since its latest listing log entry."""
    data = Dataset(spark, data_dir)
    return files.listing_changes(data["drive_files"], data["listing_polls"])
