"""Audit queries over the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import fields, load, overlap, rows
from orderloom.queries.common import get_target_files
from orderloom.skew import ensure_parallelism
from orderloom.sources.dataset import Dataset


def manifest_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tab count, row count and latest load time per source, sheet kind and status."""
    return load.status_summary(Dataset(spark, data_dir)["load_manifest"])


def manifest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unsuccessful manifest rows. An empty result means no failures were recorded."""
    return load.recorded_errors(Dataset(spark, data_dir)["load_manifest"])


def main_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows per source, sheet kind and file month."""
    return load.counts_by_month(Dataset(spark, data_dir)["main_rows"])


def manifest_main_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tab's row count in the manifest against the main table."""
    dataset = Dataset(spark, data_dir)
    return load.reconcile(dataset["main_rows"], dataset["load_manifest"])


def orphan_manifest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded tabs whose file was deleted, trashed, moved or renamed, and their orphaned rows."""
    dataset = Dataset(spark, data_dir)
    return load.orphan_units(
        dataset["main_rows"],
        dataset["load_manifest"],
        dataset["drive_files"],
        dataset["workbook_exports"],
    )


def source_mixing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are stored under one shop but come from another shop's file."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "main": dataset["main_rows"],
        "staging": dataset["staging_rows"],
        "manifest": dataset["load_manifest"],
    }
    listed_files, exported_files = (
        dataset[name].select("source", "file_id")
        for name in ("drive_files", "workbook_exports")
    )
    return load.misplaced_rows(tables, listed_files.unionByName(exported_files))


def load_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's row count with its shop's trend to detect partial or duplicate loads."""
    return load.volume_trend(Dataset(spark, data_dir)["main_rows"])


def row_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find main table rows whose stored hash no longer matches because they were modified outside the job."""
    return rows.hash_mismatches(
        ensure_parallelism(Dataset(spark, data_dir)["main_rows"])
    )


def stale_main_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded rows that have since been removed from their spreadsheet; the merge never deletes."""
    dataset = Dataset(spark, data_dir)
    return rows.stale_rows(
        dataset["main_rows"],
        get_target_files(dataset),
        dataset["sheet_tabs"],
        dataset["sheet_rows"],
    )


def orphan_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment, cancellation and expiry events whose order line was never loaded."""
    return rows.orphan_events(Dataset(spark, data_dir)["main_rows"])


def late_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order rows that arrived in another month's file and report how late they were."""
    return rows.late_orders(Dataset(spark, data_dir)["main_rows"])


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields added or removed between consecutive monthly files."""
    dataset = Dataset(spark, data_dir)
    return fields.header_drift(dataset["sheet_rows"], get_target_files(dataset))


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cell types in each field, e.g. to find timestamps entered as text or IDs stored as floats."""
    return fields.column_types(Dataset(spark, data_dir)["sheet_rows"])


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loaded payload field: when it is present, its completeness and its cardinality."""
    return fields.payload_profile(
        ensure_parallelism(Dataset(spark, data_dir)["main_rows"])
    )


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate spreadsheets, regardless of file name."""
    return overlap.near_duplicates(
        overlap.file_lines(Dataset(spark, data_dir)["sheet_rows"])
    )


def exact_copy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spreadsheets with identical sets of order lines, returned as groups rather than pairs."""
    return overlap.exact_copies(
        overlap.file_lines(Dataset(spark, data_dir)["sheet_rows"])
    )


def file_reload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share order lines and so must be reloaded together, in order."""
    dataset = Dataset(spark, data_dir)
    targets = get_target_files(dataset)
    return overlap.reload_groups(
        overlap.file_lines(dataset["sheet_rows"], targets), targets
    )


def reload_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the later files to reload after each file, since reloading it overwrites the lines they share."""
    dataset = Dataset(spark, data_dir)
    return overlap.reload_cascade(
        overlap.file_lines(dataset["sheet_rows"], get_target_files(dataset))
    )
