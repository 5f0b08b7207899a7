"""Convert workbooks to staged rows without reading the manifest or validating keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DEFAULT_CONVENTIONS, UNREADABLE_CELL, Conventions
from orderloom.functions.text import matches
from orderloom.operators import discovery, records
from orderloom.plans.inputs import LandedWorkbooks
from orderloom.schemas import FILE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import ensure_parallelism
from orderloom.sources import workbooks
from orderloom.sources.jsonl import export_staged


@dataclass(frozen=True)
class ConversionResult:
    """Staged ``rows`` from the readable tabs, and a ``report`` with one row per workbook and sheet kind.

    The report has an ``outcome`` (``OK``, ``MISS`` or ``ERROR``), a ``row_count`` and an
    ``error_message``.
    """

    rows: DataFrame
    report: DataFrame


def convert_workbooks(
    exports: DataFrame, now: datetime, conventions: Conventions = DEFAULT_CONVENTIONS
) -> ConversionResult:
    """Convert a table of workbooks (``schemas.WORKBOOKS``), ignoring files that do not match the name pattern."""
    matching_exports = exports.filter(matches("file_name", conventions.name_pattern))
    workbooks_df = ensure_parallelism(matching_exports).withColumnRenamed(
        "file_id", "source_file_id"
    )
    targets = materialize(discovery.named_targets(exports, conventions), "targets")
    return _convert(targets, workbooks_df, now, conventions)


def convert_to_jsonl(
    landed: LandedWorkbooks,
    output_dir: str,
    now: datetime,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> ConversionResult:
    """Convert landed workbooks and export the rows as JSONL, overwriting any previous export."""
    targets = landed.targets(conventions)
    conversion = _convert(
        targets, landed.locate(targets.select(FILE_KEY)), now, conventions
    )
    export_staged(conversion.rows, output_dir, payloads_are_canonical=True)
    return conversion


def _convert(
    targets: DataFrame, workbooks_df: DataFrame, now: datetime, conventions: Conventions
) -> ConversionResult:
    scan = workbooks.read_grid(workbooks_df, conventions)
    staged = materialize(
        records.to_staged(scan.rows, targets, now, conventions), "records"
    )
    file_status = scan.tabs.filter("tab_position = 0").selectExpr(
        *FILE_KEY, "error AS file_error"
    )
    tab_status = scan.tabs.groupBy(UNIT_KEY).agg(
        F.expr("true AS found"), F.expr("min(error) AS tab_error")
    )
    cell_error = F.when(F.col("lacks_payload"), UNREADABLE_CELL)
    report = (
        discovery.expected_units(targets, conventions)
        .join(file_status, FILE_KEY, "left")
        .join(tab_status, UNIT_KEY, "left")
        .join(records.count_records_by_unit(staged), UNIT_KEY, "left")
        .withColumn("error_message", F.coalesce("file_error", "tab_error", cell_error))
        .selectExpr(
            *UNIT_KEY,
            "CASE WHEN error_message IS NOT NULL THEN 'ERROR' WHEN found THEN 'OK' ELSE 'MISS' END AS outcome",
            "if(error_message IS NULL, coalesce(row_count, 0), 0) AS row_count",
            "error_message",
        )
    )
    return ConversionResult(records.drop_unreadable_units(staged), report)
