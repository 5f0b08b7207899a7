"""The ingestion job: plan, stage, validate, merge and update the manifest.

All files are processed in one set-based pass, so the number of Spark jobs does not grow with the file count.
The manifest is written last. An interrupted run leaves it unchanged, so the next run
reprocesses the same tabs, which is idempotent for rows with a complete key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import (
    INSPECT_FAILED,
    LOAD_KEYS,
    MAX_ERROR_LENGTH,
    DEFAULT_CONVENTIONS,
    UNREADABLE_CELL,
    Conventions,
    KeySpec,
)
from orderloom.operators import discovery, manifest, records, validation
from orderloom.operators.discovery import Scope
from orderloom.operators.merge import merge_into
from orderloom.plans.inputs import Spreadsheets
from orderloom.plans.staged import record_verdicts
from orderloom.schemas import FILE_DETAILS, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import distinct_keys
from orderloom.sources.jsonl import export_staged
from orderloom.sources.tables import Warehouse

# Possible unit outcomes: loaded, dry run, skipped as up to date, tab missing, or failed.
OUTCOMES = ("OK", "DRY", "SKIP", "MISS", "ERROR")


@dataclass(frozen=True)
class RunOptions:
    """Options for a single ingestion run.

    ``delta`` mode loads new, changed and failed tabs; ``full`` mode loads every tab in scope and
    still merges rather than truncating the main table. A ``dry_run`` writes the records to
    ``<warehouse>/dry_run`` as JSONL without validating keys or modifying any table. ``now`` is the
    timestamp applied to everything the run writes.
    """

    mode: Literal["delta", "full"] = "delta"
    scope: Scope = Scope()
    dry_run: bool = False
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    keys: KeySpec = LOAD_KEYS
    conventions: Conventions = DEFAULT_CONVENTIONS

    def __post_init__(self) -> None:
        if self.mode not in ("delta", "full"):
            raise ValueError(f"mode must be delta or full, not {self.mode!r}")
        if self.now.tzinfo is None:
            raise ValueError("now must have a time zone")


def run_ingest(
    sheets: Spreadsheets,
    warehouse: Warehouse,
    options: RunOptions | None = None,
    reload: DataFrame | None = None,
) -> DataFrame:
    """Run the job and return its report, with one row per target file and sheet kind.

    The ``outcome`` is ``OK`` (or ``DRY``) with a ``row_count``, ``SKIP``, ``MISS``, or ``ERROR``
    with an ``error_message``. Failed units are recorded and do not fail the run. ``reload`` lists
    units to load even if the manifest marks them as up to date. If the scope's source is in neither
    the spreadsheets nor the tables, ``ValueError`` is raised before anything is written.
    """
    options = options or RunOptions()
    if options.scope.source is not None:
        sheets = _restrict_to_known_source(sheets, warehouse, options.scope.source)
    if options.dry_run:
        return execute_dry_run(sheets, warehouse, options, reload)
    report = stage_records(sheets, warehouse, options, reload)
    merge_staged(warehouse, report, options)
    update_manifest(warehouse, report, options)
    return report


def plan_units(
    sheets: Spreadsheets,
    manifest_df: DataFrame,
    options: RunOptions,
    reload: DataFrame | None = None,
) -> DataFrame:
    """Return every unit in scope, with a null ``outcome`` for those that need loading.

    If a file cannot be inspected, all of its units fail, even those that are up to date.
    """
    targets = options.scope.apply(sheets.targets(options.conventions))
    inspection = sheets.inspect(targets)
    if reload is not None:
        manifest_df = manifest_df.join(
            distinct_keys(reload, *UNIT_KEY), UNIT_KEY, "left_anti"
        )
    units = discovery.required_tabs(targets, inspection.tabs, options.conventions)
    outcome_expr = f"""CASE WHEN message IS NOT NULL THEN 'ERROR'
                       WHEN NOT found THEN 'MISS'
                       WHEN NOT in_{options.mode} THEN 'SKIP' END"""
    return (
        manifest.with_load_decision(units, manifest_df)
        .join(inspection.failures, "source_file_id", "left")
        .selectExpr(
            *UNIT_KEY,
            *FILE_DETAILS,
            "decision",
            f"{outcome_expr} AS outcome",
            f"'{INSPECT_FAILED}' || message AS error_message",
        )
    )


def stage_records(
    sheets: Spreadsheets,
    warehouse: Warehouse,
    options: RunOptions,
    reload: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the staging table with this run's records, validate them and return the report."""
    plan, staged = _read(sheets, warehouse.create(), options, reload)
    staged = warehouse.staging.replace(staged).read()
    return materialize(
        _build_report(plan, validation.validate_unit_keys(staged, options.keys), "OK"),
        "report",
    )


def merge_staged(warehouse: Warehouse, report: DataFrame, options: RunOptions) -> None:
    """Upsert staged rows from valid units into the main table, which is not read if there is nothing to merge."""
    if (
        warehouse.main.is_written()
        and report.filter("outcome = 'OK' AND row_count > 0").isEmpty()
    ):
        return
    accepted_rows = validation.filter_accepted_rows(warehouse.staging.read(), report)
    merge_into(
        warehouse.main, accepted_rows, options.now, options.keys, distinct_hashes=True
    )


def update_manifest(
    warehouse: Warehouse, report: DataFrame, options: RunOptions
) -> None:
    """Upsert every success, empty tab and error into the manifest."""
    record_verdicts(warehouse, report.filter("outcome IN ('OK', 'ERROR')"), options.now)


def execute_dry_run(
    sheets: Spreadsheets,
    warehouse: Warehouse,
    options: RunOptions,
    reload: DataFrame | None = None,
) -> DataFrame:
    """Export the records as JSONL and return the report without modifying any table."""
    plan, staged = _read(sheets, warehouse, options, reload)
    staged = materialize(staged, "records")
    readable_rows = records.drop_unreadable_units(staged)
    export_staged(readable_rows, dry_run_folder(warehouse), payloads_are_canonical=True)
    return _build_report(
        plan,
        records.count_records_by_unit(staged).withColumn("error_message", F.lit(None)),
        "DRY",
    )


def dry_run_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/dry_run"


def summarize_by_source(report: DataFrame) -> DataFrame:
    """Count target files, units by outcome and loaded rows for each source."""
    return report.groupBy("source").agg(
        F.expr("count(DISTINCT source_file_id) AS target_files"),
        *[
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome.lower()}_units")
            for outcome in OUTCOMES
        ],
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
    )


def _restrict_to_known_source(
    sheets: Spreadsheets, warehouse: Warehouse, source: str
) -> Spreadsheets:
    source_sheets = sheets.only(source)
    stored_sources = (
        table.read().select("source") for table in (warehouse.manifest, warehouse.main)
    )
    if source_sheets.is_empty() and all(
        df.filter(F.col("source") == source).isEmpty() for df in stored_sources
    ):
        raise ValueError(f"unknown source: {source!r}")
    return source_sheets


def _read(
    sheets: Spreadsheets,
    warehouse: Warehouse,
    options: RunOptions,
    reload: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the plan updated with export failures, and the records of the units that still need loading."""
    table = warehouse.manifest
    manifest_df = (
        table.of_sources(sheets.targets(options.conventions))
        if sheets.is_partial
        else table.read()
    )
    plan = materialize(
        plan_units(
            sheets, Scope(options.scope.source).apply(manifest_df), options, reload
        ),
        "plan",
    )
    export = sheets.export(
        plan.filter("outcome IS NULL").select(UNIT_KEY), options.conventions
    )
    plan = plan.join(export.failures, UNIT_KEY, "left").selectExpr(
        *UNIT_KEY,
        *FILE_DETAILS,
        "if(message IS NULL, outcome, 'ERROR') AS outcome",
        "coalesce(error_message, message) AS error_message",
    )
    staged = records.to_staged(
        export.grid, plan.filter("outcome IS NULL"), options.now, options.conventions
    )
    return plan, staged


def _build_report(
    plan: DataFrame, unit_results: DataFrame, success_outcome: str
) -> DataFrame:
    error_expr = f"if(lacks_payload, '{UNREADABLE_CELL}', error_message) AS problem"
    checks = unit_results.selectExpr(*UNIT_KEY, "row_count", error_expr)
    return plan.join(checks, UNIT_KEY, "left").selectExpr(
        *UNIT_KEY,
        *FILE_DETAILS,
        f"coalesce(outcome, if(problem IS NULL, '{success_outcome}', 'ERROR')) AS outcome",
        "if(outcome IS NULL AND problem IS NULL, coalesce(row_count, 0), NULL) AS row_count",
        f"left(coalesce(error_message, problem), {MAX_ERROR_LENGTH}) AS error_message",
    )
