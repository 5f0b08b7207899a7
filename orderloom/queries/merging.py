"""Queries that upsert a staged batch into the main table and record it in the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import (
    DEFAULT_KEYS,
    FALLBACK_KEYS,
    LINE_FIELDS,
    LOAD_KEYS,
    KeySpec,
)
from orderloom.operators import validation
from orderloom.operators.compaction import compact
from orderloom.operators.merge import is_written_at, merge_into, get_rows_written_at
from orderloom.plans.staged import record_verdicts
from orderloom.queries.common import RUN_TIME, output_path, create_seeded_warehouse
from orderloom.queries.ingestion import ingest_failure_isolation
from orderloom.scratch import materialize
from orderloom.sources.dataset import Dataset
from orderloom.sources.tables import DAILY, MONTHLY, Table


def _merge_batch(
    spark: SparkSession, data_dir: str, keys: KeySpec, *kinds: str
) -> DataFrame:
    """Merge the batch's valid units, optionally filtered to ``kinds``, and return the main table."""
    data = Dataset(spark, data_dir)
    staged = data["staging_rows"]
    if kinds:
        staged = staged.filter(F.col("sheet_kind").isin(*kinds))
    main = create_seeded_warehouse(data).main
    merge_into(main, validation.filter_valid_units(staged, keys), RUN_TIME, keys)
    return main.read()


def merge_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the batch, upsert each sheet kind on its own merge key and return the main table."""
    return _merge_batch(spark, data_dir, LOAD_KEYS)


def merge_fallback_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every sheet kind on the fallback key, which adds the row number, and return the main table."""
    return _merge_batch(spark, data_dir, FALLBACK_KEYS)


def merge_cancel_default_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cancellations after upserting on a timestamp-based key, so moved rows are not duplicated."""
    return _merge_batch(spark, data_dir, DEFAULT_KEYS, "cancel").filter(
        "sheet_kind = 'cancel'"
    )


def merge_order_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders and shipments on order and line item, and return the inserted or updated rows."""
    return get_rows_written_at(
        _merge_batch(spark, data_dir, DEFAULT_KEYS, "order", "shipping"), RUN_TIME
    )


def merge_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cancellations on line item and cancellation time, and return the inserted or updated rows."""
    return get_rows_written_at(
        _merge_batch(spark, data_dir, DEFAULT_KEYS, "cancel"), RUN_TIME
    )


def merge_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert expirations on line item and update time, and return the inserted or updated rows."""
    return get_rows_written_at(
        _merge_batch(spark, data_dir, DEFAULT_KEYS, "expired"), RUN_TIME
    )


def merge_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per creation date before and after an in-place upsert, which can move rows across partitions."""
    data = Dataset(spark, data_dir)
    main = Table(spark, output_path(spark, "main"), schemas.MAIN, DAILY).replace(
        data["main_rows"]
    )
    counts_before = materialize(
        main.scan().groupBy("created_date").agg(F.count("*").alias("rows_before")),
        "counts",
    )
    merge_into(main, validation.filter_valid_units(data["staging_rows"]), RUN_TIME)
    counts_after = (
        main.scan()
        .groupBy("created_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(is_written_at(RUN_TIME)).alias("written_rows"),
        )
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_after", "written_rows")
    ]
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("created_date")
        .agg(*sum_exprs)
    )


def compact_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the main table without stale duplicates and return the retained rows."""
    deduplicated = materialize(
        compact(Dataset(spark, data_dir)["main_rows"]), "compacted"
    )
    Table(spark, output_path(spark, "main"), schemas.MAIN, MONTHLY).replace(
        deduplicated
    )
    key_columns = [
        "source",
        "sheet_kind",
        *LINE_FIELDS,
        "updated_at_text",
        "source_row_number",
    ]
    return deduplicated.select(
        *key_columns,
        "source_file_id",
        "drive_modified_time",
        "row_hash",
        "ingested_at",
        "group_rows",
    )


def manifest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged tab with the file metadata and row count for the manifest."""
    return validation.summarize_units(Dataset(spark, data_dir)["staging_rows"])


def record_staged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each staged tab's outcome and row count, and return the updated manifest."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    record_verdicts(
        warehouse,
        materialize(validation.get_unit_outcomes(data["staging_rows"]), "verdicts"),
        RUN_TIME,
    )
    return warehouse.manifest.read()


def _filter_current_run(manifest: DataFrame, condition: str) -> DataFrame:
    return manifest.filter(F.col("updated_manifest_at") == RUN_TIME).filter(condition)


def manifest_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest rows for the batch's accepted tabs, with counts and load times updated and errors cleared."""
    return _filter_current_run(
        record_staged_outcomes(spark, data_dir), "status = 'success'"
    )


def manifest_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest rows for the batch's rejected tabs, which retain their last successful count and load time."""
    return _filter_current_run(
        record_staged_outcomes(spark, data_dir), "status = 'error'"
    )


def manifest_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest rows for empty tabs, which the daily job marks as loaded so the next run skips them."""
    return _filter_current_run(
        ingest_failure_isolation(spark, data_dir),
        "status = 'success' AND row_count = 0",
    )
