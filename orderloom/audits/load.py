"""Load-level audits: summarize the manifest and reconcile it with the loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.config import DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.times import calendar_date, label_month_number, seconds_between
from orderloom.operators.discovery import rejection_reason
from orderloom.operators.manifest import latest_state
from orderloom.schemas import FILE_KEY, LINE_KEY, UNIT_KEY
from orderloom.scratch import materialize

# The main table columns needed to detect whether a run changed a row and to identify its partition.
_ROW_VERSION = [
    *LINE_KEY,
    "sheet_kind",
    "row_hash",
    "created_at",
    "ingested_at",
    "updated_ingestion_at",
]


def status_summary(manifest: DataFrame) -> DataFrame:
    """Return tab count, row count and latest load time per source, kind and status, over all manifest rows."""
    group_cols = ["source", "sheet_kind", "status"]
    summary = manifest.groupBy(group_cols).agg(
        F.expr("count(*) AS file_sheet_count"),
        F.expr("sum(coalesce(row_count, 0)) AS manifest_row_count"),
        F.expr("max(last_ingested_at) AS latest_ingested_at"),
    )
    return summary.orderBy(group_cols)


def recorded_errors(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows whose status is not exactly ``success``."""
    lineage_cols = [
        "source",
        "sheet_kind",
        "source_yyyymm",
        "source_file_id",
        "source_file_name",
    ]
    return (
        manifest.filter("status != 'success'")
        .select(
            *lineage_cols, "row_count", "status", "error_message", "last_ingested_at"
        )
        .orderBy(
            "source",
            "source_yyyymm",
            "sheet_kind",
            "source_file_name",
            "source_file_id",
        )
    )


def counts_by_month(main: DataFrame) -> DataFrame:
    """Count loaded rows per source, kind and source file month."""
    counts = main.groupBy("source", "sheet_kind", "source_yyyymm").agg(
        F.expr("count(*) AS row_count")
    )
    return counts.orderBy("source", "source_yyyymm", "sheet_kind")


def post_load_reports(main: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """Return the three post-load reports, keyed by name."""
    return {
        "manifest_status_summary": status_summary(manifest),
        "manifest_errors": recorded_errors(manifest),
        "main_counts_by_month": counts_by_month(main),
    }


def months_loaded(main: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the manifest's unit and row counts per source, kind and month, with the main table's row count."""
    group_cols = ["source", "sheet_kind", "source_yyyymm"]
    manifest_counts = manifest.groupBy(group_cols).agg(
        F.expr("count_if(status = 'success') AS loaded_units"),
        F.expr("count_if(status = 'error') AS failed_units"),
        F.expr("sum(coalesce(row_count, 0)) AS manifest_rows"),
    )
    main_counts = main.groupBy(group_cols).agg(F.expr("count(*) AS main_row_count"))
    return manifest_counts.join(main_counts, group_cols, "left").fillna(
        0, ["main_row_count"]
    )


def summarize_run_changes(main: DataFrame, now: datetime) -> DataFrame:
    """Count total rows and rows inserted or updated by the run at ``now``, per source, kind and month."""
    return main.groupBy("source", "sheet_kind", "source_yyyymm").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("ingested_at") == now).alias("inserted_rows"),
        F.count_if(F.col("updated_ingestion_at") == now).alias("updated_rows"),
    )


def _rows_per_unit(main: DataFrame) -> DataFrame:
    return main.groupBy(UNIT_KEY).agg(F.expr("count(*) AS main_row_count"))


def reconcile(main: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each unit's row count in the manifest with its row count in the main table.

    ``surplus`` usually means that rows were deleted from the sheet after loading; ``short`` usually
    means that a later file overwrote rows with the same keys.
    """
    manifest_counts = latest_state(manifest).selectExpr(
        *UNIT_KEY, "status", "row_count AS manifest_rows"
    )
    verdict_sql = """CASE WHEN status IS NULL THEN 'unrecorded'
                      WHEN status != 'success' THEN 'failed'
                      WHEN difference = 0 THEN 'match'
                      WHEN difference > 0 THEN 'surplus'
                      ELSE 'short' END"""
    return (
        manifest_counts.join(_rows_per_unit(main), UNIT_KEY, "full")
        .fillna(0, ["main_row_count"])
        .withColumn("difference", F.expr("main_row_count - coalesce(manifest_rows, 0)"))
        .withColumn("verdict", F.expr(verdict_sql))
    )


def freshness(load_decisions: DataFrame, now: datetime) -> DataFrame:
    """Summarize ``with_load_decision`` output per source: unit counts, backlog age and maximum ingestion lag."""
    oldest_pending_time = F.expr("min(drive_modified_time) FILTER (WHERE in_delta)")
    lag = seconds_between("stored.drive_modified_time", "stored.last_ingested_at")
    return load_decisions.groupBy("source").agg(
        F.expr("count_if(decision = 'skip') AS current_units"),
        F.expr("count_if(in_delta) AS pending_units"),
        F.expr("count_if(decision = 'missing') AS missing_units"),
        seconds_between(oldest_pending_time, F.lit(now)).alias(
            "oldest_pending_seconds"
        ),
        F.max(F.when(F.expr("decision = 'skip'"), lag)).alias("max_lag_seconds"),
    )


def orphan_units(
    main: DataFrame,
    manifest: DataFrame,
    listing: DataFrame,
    workbooks: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return manifest units whose file is unlisted, moved, trashed or renamed, with their remaining row counts."""
    listed_files = listing.select(
        F.expr("file_id AS source_file_id"),
        F.expr("source AS listed_under"),
        rejection_reason(conventions).alias("rejection"),
    ).distinct()
    reason_sql = """CASE WHEN listed_under IS NULL THEN 'unlisted'
                     WHEN listed_under != source THEN 'moved'
                     WHEN rejection = 'trashed' THEN 'trashed'
                     WHEN rejection IS NOT NULL THEN 'not_target' END"""
    return (
        manifest.groupBy(UNIT_KEY)
        .agg(F.expr("max(last_ingested_at) AS last_ingested_at"))
        .join(
            workbooks.selectExpr("source", "file_id AS source_file_id"),
            FILE_KEY,
            "left_anti",
        )
        .join(listed_files, "source_file_id", "left")
        .selectExpr(*UNIT_KEY, f"{reason_sql} AS reason", "last_ingested_at")
        .filter("reason IS NOT NULL")
        .join(_rows_per_unit(main), UNIT_KEY, "left")
        .fillna(0, ["main_row_count"])
    )


def row_versions(main: DataFrame) -> DataFrame:
    """Materialize a snapshot of the main table with only the columns that ``partition_changes`` needs."""
    return materialize(main.select(_ROW_VERSION), "versions")


def partition_changes(before: DataFrame, after: DataFrame, now: datetime) -> DataFrame:
    """Return each source, kind and creation date where the run at ``now`` inserted, updated or deleted rows."""
    snapshots = union_with_table_role({"before": before, "after": after}, *_ROW_VERSION)
    version_counts = snapshots.groupBy(_ROW_VERSION).agg(
        F.expr("count_if(table_role = 'before') AS were"),
        F.expr("count_if(table_role = 'after') AS are"),
    )
    partitions = version_counts.groupBy(
        "source", "sheet_kind", calendar_date("created_at").alias("created_date")
    ).agg(
        F.expr("sum(were) AS rows_before"),
        F.expr("sum(are) AS rows_after"),
        F.sum(F.when(F.col("ingested_at") == now, F.col("are")).otherwise(0)).alias(
            "inserted_rows"
        ),
        F.sum(
            F.when(F.col("updated_ingestion_at") == now, F.col("are")).otherwise(0)
        ).alias("updated_rows"),
        F.expr("any(were != are) AS changed"),
    )
    return partitions.filter("changed").drop("changed")


def union_with_table_role(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its table's name as ``table_role``."""
    tagged_dfs = [
        df.select(F.lit(role).alias("table_role"), *columns)
        for role, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, file count and month range per table, source and kind."""
    rows = union_with_table_role(tables, *UNIT_KEY, "source_yyyymm")
    counts_by_file = rows.groupBy(rows.columns).count()
    return counts_by_file.groupBy("table_role", "source", "sheet_kind").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(DISTINCT source_file_id) AS file_count"),
        F.expr("min(source_yyyymm) AS first_month"),
        F.expr("max(source_yyyymm) AS last_month"),
    )


def partition_inventory(df: DataFrame, partition_col: str) -> DataFrame:
    """Return row count, source count and file month range for each partition of a stored table."""
    monthly_counts = df.groupBy(partition_col, "source", "source_yyyymm").count()
    return monthly_counts.groupBy(partition_col).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(DISTINCT source) AS source_count"),
        F.expr("min(source_yyyymm) AS first_month"),
        F.expr("max(source_yyyymm) AS last_month"),
    )


def misplaced_rows(tables: Mapping[str, DataFrame], files: DataFrame) -> DataFrame:
    """Count rows stored under a source that does not own their file according to ``files``."""
    owners = files.selectExpr("source", "file_id AS source_file_id").distinct()
    first_owner = owners.groupBy("source_file_id").agg(
        F.min("source").alias("owner_source")
    )
    return (
        union_with_table_role(tables, *UNIT_KEY)
        .groupBy("table_role", *UNIT_KEY)
        .agg(F.count("*").alias("row_count"))
        .join(owners, FILE_KEY, "left_anti")
        .join(first_owner, "source_file_id")
        .select("table_role", *UNIT_KEY, "owner_source", "row_count")
    )


def volume_trend(main: DataFrame, min_months: int = 3) -> DataFrame:
    """Compare each month's row count with the least-squares linear trend for its source and kind.

    A large residual suggests a partial or duplicate load. Missing months are excluded from the fit.
    """

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) < 1e-6, 0.0).otherwise(value)

    series_window = Window.partitionBy("source", "sheet_kind")
    monthly_counts = (
        main.groupBy("source", "sheet_kind", "source_yyyymm")
        .agg(F.count("*").alias("row_count"))
        .withColumn("month", label_month_number("source_yyyymm"))
        .filter("month IS NOT NULL")
    )
    regression_stats = monthly_counts.select(
        "*",
        F.count("*").over(series_window).alias("months"),
        F.regr_slope("row_count", "month").over(series_window).alias("slope"),
        F.avg("month").over(series_window).alias("mean_month"),
        F.avg("row_count").over(series_window).alias("mean_rows"),
    )
    expected_rows = F.expr("mean_rows + slope * (month - mean_month)")
    return regression_stats.filter(F.col("months") >= min_months).select(
        "source",
        "sheet_kind",
        "source_yyyymm",
        "row_count",
        zero_if_negligible(expected_rows).alias("expected_rows"),
        zero_if_negligible(F.col("row_count") - expected_rows).alias("residual"),
        zero_if_negligible(F.col("slope")).alias("monthly_growth"),
    )
