"""Spreadsheet inputs for an ingestion run.

A run reads its input in three steps, each more expensive than the last and covering fewer files: list
the target files, inspect their tabs, and export the cells of the tabs that need loading. Failures are
returned as rows, so one bad file never blocks the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import EXPORT_FAILED, READ_FAILED, Conventions
from orderloom.operators.discovery import named_targets, select_targets
from orderloom.schemas import FILE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import prefilter_by_hash
from orderloom.sources import landing, workbooks
from orderloom.sources.dataset import Dataset

# For up to this many tabs, their file keys are pushed down as IN filters so the scan skips other files.
MAX_NAMED_TABS = 256


class InspectionResult(NamedTuple):
    """``tabs`` has the file key and ``title``; ``failures`` has ``source_file_id`` and ``message``."""

    tabs: DataFrame
    failures: DataFrame


class ExportResult(NamedTuple):
    """``grid`` has at least the requested units' cells; ``failures`` has the unit key and ``message``."""

    grid: DataFrame
    failures: DataFrame


class Spreadsheets(Protocol):
    # Whether the input is known to cover only some sources, which makes pruning by source worthwhile.
    is_partial: bool

    def only(self, source: str) -> Spreadsheets:
        """Return a copy that reads only the given source."""

    def is_empty(self) -> bool:
        """Return whether the input has no data or metadata for any file."""

    def targets(self, conventions: Conventions) -> DataFrame:
        """Return one row of lineage metadata per order spreadsheet."""

    def inspect(self, targets: DataFrame) -> InspectionResult:
        """List the tabs of the given files. The result may include other files."""

    def export(self, units: DataFrame, conventions: Conventions) -> ExportResult:
        """Read the cells of the given units."""


@dataclass(frozen=True)
class ListedSheets:
    """Spreadsheets that a file service has delivered as tables: a listing, tabs and cells.

    ``failures`` lists the files that could not be fetched at the ``inspect`` or ``export`` stage.
    """

    listing: DataFrame
    tabs: DataFrame
    grid: DataFrame
    failures: DataFrame | None = None
    is_partial: bool = False

    @classmethod
    def of(cls, dataset: Dataset) -> ListedSheets:
        return cls(
            dataset["drive_files"],
            dataset["sheet_tabs"],
            dataset["sheet_rows"],
            dataset["fetch_failures"],
        )

    def only(self, source: str) -> ListedSheets:
        filtered_dfs = [
            df.filter(F.col("source") == source)
            for df in (self.listing, self.tabs, self.grid)
        ]
        return ListedSheets(*filtered_dfs, self.failures, is_partial=True)

    def is_empty(self) -> bool:
        return all(
            df.select("source").isEmpty() for df in (self.listing, self.tabs, self.grid)
        )

    def targets(self, conventions: Conventions) -> DataFrame:
        return select_targets(self.listing, conventions)

    def inspect(self, targets: DataFrame) -> InspectionResult:
        return InspectionResult(
            self.tabs.select(*FILE_KEY, "title"), self._refused("inspect")
        )

    def export(self, units: DataFrame, conventions: Conventions) -> ExportResult:
        failures = units.join(self._refused("export"), "source_file_id").selectExpr(
            *UNIT_KEY, f"'{EXPORT_FAILED}' || message AS message"
        )
        return ExportResult(self._thinned(units), failures)

    def _thinned(self, units: DataFrame) -> DataFrame:
        """Prefilter most unrequested tabs from the grid. The staging join drops the rest, but only after a shuffle."""
        first_units = units.take(MAX_NAMED_TABS + 1)
        if len(first_units) <= MAX_NAMED_TABS:
            source_filter, file_filter = (
                F.col(name).isin(sorted({unit[name] for unit in first_units}))
                for name in FILE_KEY
            )
            return self.grid.filter(source_filter & file_filter)
        return prefilter_by_hash(self.grid, units.select(UNIT_KEY))

    def _refused(self, stage: str) -> DataFrame:
        if self.failures is None:
            return self.tabs.selectExpr("source_file_id", "'' AS message").limit(0)
        return self.failures.filter(F.col("stage") == stage).select(
            "source_file_id", "message"
        )


@dataclass(frozen=True)
class LandedWorkbooks:
    """XLSX files in a landing zone, as listed by ``landing.list_landed``."""

    files: DataFrame
    is_partial: bool = False

    def only(self, source: str) -> LandedWorkbooks:
        return LandedWorkbooks(
            self.files.filter(F.col("source") == source), is_partial=True
        )

    def is_empty(self) -> bool:
        return self.files.isEmpty()

    def targets(self, conventions: Conventions) -> DataFrame:
        return named_targets(
            self.files.filter(F.col("extension") == landing.WORKBOOK_EXTENSION),
            conventions,
        )

    def locate(self, requested_files: DataFrame) -> DataFrame:
        """Add file paths to ``requested_files`` (one row per file) and repartition by size for scanning."""
        paths = self.files.selectExpr(
            "source", "file_id AS source_file_id", "file_path", "size_bytes"
        )
        return landing.repartition_files_by_size(requested_files.join(paths, FILE_KEY))

    def inspect(self, targets: DataFrame) -> InspectionResult:
        tabs = materialize(
            workbooks.list_tabs(self.locate(targets.select(FILE_KEY))), "tabs"
        )
        failures = tabs.filter("NOT readable").selectExpr(
            "source_file_id", "error AS message"
        )
        return InspectionResult(tabs.select(*FILE_KEY, "title").distinct(), failures)

    def export(self, units: DataFrame, conventions: Conventions) -> ExportResult:
        requested_files = units.groupBy(FILE_KEY).agg(
            F.collect_set("sheet_kind").alias("kinds")
        )
        scan = workbooks.read_grid(self.locate(requested_files), conventions)
        failures = scan.tabs.filter("error IS NOT NULL").selectExpr(
            *FILE_KEY,
            "sheet_kind AS broken_kind",
            "tab_position",
            f"'{READ_FAILED}' || error AS message",
        )
        # A file corrupted after inspection yields no tabs, so all of its units fail.
        failed_units = units.join(failures, FILE_KEY).filter(
            "tab_position = 0 OR broken_kind = sheet_kind"
        )
        return ExportResult(
            scan.rows,
            failed_units.groupBy(UNIT_KEY).agg(F.min("message").alias("message")),
        )
