"""Queries that run each streaming job until it has processed all available rows of a dataset table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.queries.common import RUN_TIME, output_path, create_seeded_warehouse
from orderloom.schemas import UNIT_KEY
from orderloom.sources.dataset import Dataset
from orderloom.streaming.listings import DailyEdits, DeltaIngest
from orderloom.streaming.monitors import ManifestStatus, ShipmentMatch
from orderloom.streaming.staging import CurrentRows, LineQuarantine, WorkbookStaging


def stream_delta_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the tables from the file listing stream and return the manifest."""
    data = Dataset(spark, data_dir)
    job = DeltaIngest(
        output_path(spark, "stream"), create_seeded_warehouse(data), data, now=RUN_TIME
    )
    return job.catch_up(data.stream("listing_polls")).warehouse.manifest.read()


def stream_file_edits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct file edits per source and day (JST), handling duplicate and late-arriving listings."""
    job = DailyEdits(spark, output_path(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("listing_polls")).days.read()


def stream_workbook_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage workbooks as they arrive and return each tab's outcome and staged row count."""
    job = WorkbookStaging(spark, output_path(spark, "stream"), RUN_TIME)
    job.catch_up(Dataset(spark, data_dir).stream("workbook_exports"))
    return job.report().select(*UNIT_KEY, "outcome", "row_count")


def stream_jsonl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSONL lines as they arrive, quarantine invalid ones and return the result per file."""
    job = LineQuarantine(spark, output_path(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("staging_lines")).verdicts()


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each business key from staged rows that may arrive out of order."""
    job = CurrentRows(spark, output_path(spark, "stream"))
    job.catch_up(Dataset(spark, data_dir).stream("staging_rows"))
    lineage_columns = [*UNIT_KEY, "source_row_number", "source_yyyymm"]
    return job.current.read().select(
        *lineage_columns, "row_hash", "raw_payload", *schemas.PROMOTED.names
    )


def stream_order_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed order lines to their shipments within a 30-day window."""
    job = ShipmentMatch(spark, output_path(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("staging_rows")).matches()


def stream_manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of loaded and failed tabs from the manifest change stream."""
    job = ManifestStatus(spark, output_path(spark, "stream"))
    return job.catch_up(
        Dataset(spark, data_dir).stream("load_manifest")
    ).statuses.read()
