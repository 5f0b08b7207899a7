"""End-to-end queries for each run mode of the ingestion job."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import load
from orderloom.config import LOAD_KEYS
from orderloom.operators.discovery import Scope
from orderloom.operators.keys import match_key
from orderloom.operators.merge import get_rows_written_at
from orderloom.plans import ingest
from orderloom.plans.ingest import RunOptions, run_ingest
from orderloom.plans.inputs import ListedSheets
from orderloom.plans.publishing import PublishedSales, flag_restatements
from orderloom.plans.retraction import retract
from orderloom.queries.common import (
    RUN_TIME,
    land_dataset_workbooks,
    output_path,
    get_target_files,
    create_seeded_warehouse,
)
from orderloom.schemas import UNIT_KEY
from orderloom.scratch import materialize
from orderloom.sources.dataset import Dataset
from orderloom.sources.reports import publish
from orderloom.sources.tables import Warehouse

DAILY_RUN = RunOptions(now=RUN_TIME)
HISTORY = Scope(from_yyyymm="202207")
BACKFILL = Scope(from_yyyymm="202501", to_yyyymm="202605")


def _run_ingestion(
    spark: SparkSession, data_dir: str, options: RunOptions
) -> tuple[Warehouse, DataFrame]:
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    return warehouse, run_ingest(ListedSheets.of(data), warehouse, options)


def ingest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new, changed and previously failed tabs, and return the main table."""
    warehouse, _ = _run_ingestion(spark, data_dir, DAILY_RUN)
    return warehouse.main.read()


def ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the full history regardless of manifest state and return the main table."""
    warehouse, _ = _run_ingestion(
        spark, data_dir, replace(DAILY_RUN, mode="full", scope=HISTORY)
    )
    return warehouse.main.read()


def ingest_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally backfill a month range and summarize inserts and updates by source, kind and month."""
    warehouse, _ = _run_ingestion(spark, data_dir, replace(DAILY_RUN, scope=BACKFILL))
    return load.summarize_run_changes(warehouse.main.read(), RUN_TIME)


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the daily job would load, stopping after the JSONL export without modifying any table."""
    _, report = _run_ingestion(spark, data_dir, replace(DAILY_RUN, dry_run=True))
    return report.select(*UNIT_KEY, "source_yyyymm", "outcome", "row_count")


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return each tab's outcome (loaded, skipped, missing or failed) and any error."""
    warehouse, report = _run_ingestion(spark, data_dir, DAILY_RUN)
    publish(ingest.summarize_by_source(report), warehouse.root, "run_summary")
    return report.select(
        *UNIT_KEY, "source_yyyymm", "outcome", "row_count", "error_message"
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return per-source totals: target files, tabs by outcome and rows loaded."""
    _, report = _run_ingestion(spark, data_dir, DAILY_RUN)
    return ingest.summarize_by_source(report)


def ingest_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, continuing past bad files, and return the manifest with all outcomes recorded."""
    warehouse, _ = _run_ingestion(spark, data_dir, DAILY_RUN)
    return warehouse.manifest.read()


def ingest_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after two daily runs, the second with no fetch failures."""
    initial_warehouse, _ = _run_ingestion(spark, data_dir, DAILY_RUN)
    sheets = replace(ListedSheets.of(Dataset(spark, data_dir)), failures=None)
    retry_warehouse = Warehouse(spark, initial_warehouse.root)
    run_ingest(
        sheets, retry_warehouse, replace(DAILY_RUN, now=RUN_TIME + timedelta(days=1))
    )
    return retry_warehouse.manifest.read()


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run interrupted before its manifest write and return main rows with a non-null merge key."""
    data = Dataset(spark, data_dir)
    sheets = ListedSheets.of(data)
    warehouse = create_seeded_warehouse(data)
    warehouse.manifest.replace(data["load_manifest"])
    ingest.merge_staged(
        warehouse, ingest.stage_records(sheets, warehouse, DAILY_RUN), DAILY_RUN
    )

    restarted_warehouse = Warehouse(spark, warehouse.root)
    run_ingest(sheets, restarted_warehouse, DAILY_RUN)
    return restarted_warehouse.main.read().filter(match_key(LOAD_KEYS).isNotNull())


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history into new tables and return the load audit by source, kind and month."""
    warehouse = Warehouse(spark, output_path(spark, "warehouse"))
    run_ingest(
        ListedSheets.of(Dataset(spark, data_dir)),
        warehouse,
        replace(DAILY_RUN, scope=HISTORY),
    )
    main = warehouse.main.read()
    manifest = warehouse.manifest.read()
    for name, report in load.post_load_reports(main, manifest).items():
        publish(report, warehouse.root, name)
    return load.months_loaded(main, manifest)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on landed XLSX files instead of a file listing and return the main table."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    run_ingest(land_dataset_workbooks(data), warehouse, DAILY_RUN)
    return warehouse.main.read()


def ingest_one_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the source with the most spreadsheets and return the persisted main table."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    warehouse.main.replace(data["main_rows"])
    warehouse.manifest.replace(data["load_manifest"])
    top_source = (
        get_target_files(data)
        .groupBy("source")
        .count()
        .selectExpr("min_by(source, struct(-count, source))")
        .first()[0]
    )
    if top_source is not None:
        run_ingest(
            ListedSheets.of(data),
            warehouse,
            replace(DAILY_RUN, scope=Scope(top_source)),
        )
    return warehouse.main.read()


def refresh_sales_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published monthly sales after the daily job and flag restated rows."""
    data = Dataset(spark, data_dir)
    published = PublishedSales(spark, output_path(spark, "published")).rebuild(
        data["main_rows"]
    )
    previous_sales = materialize(published.sales.read(), "sales")
    warehouse, report = _run_ingestion(spark, data_dir, DAILY_RUN)
    loaded_rows = get_rows_written_at(
        warehouse.main.of_sources(report.filter("outcome = 'OK'")), RUN_TIME
    )
    return flag_restatements(
        previous_sales, published.refresh(warehouse.main, loaded_rows).sales.read()
    )


def retract_removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows from removed files, restore their keys from the remaining files and return the main table."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    orphan_units = load.orphan_units(
        data["main_rows"],
        data["load_manifest"],
        data["drive_files"],
        data["workbook_exports"],
    )
    retract(
        orphan_units,
        ListedSheets(data["drive_files"], data["sheet_tabs"], data["sheet_rows"]),
        warehouse,
        RUN_TIME,
    )
    return warehouse.main.read()
