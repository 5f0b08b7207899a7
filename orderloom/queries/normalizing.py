"""Queries for the individual steps that normalize cell grids into staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.audits import fields
from orderloom.functions import headers
from orderloom.operators import records
from orderloom.queries.common import RUN_TIME, get_target_files
from orderloom.schemas import FILE_DETAILS, UNIT_KEY
from orderloom.skew import ensure_parallelism
from orderloom.sources.dataset import Dataset


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["sheet_rows"]


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header cell with its snake_case field name and whether it is included in the payload."""
    return records.get_header_names(_read_grid(spark, data_dir))


def snake_case_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw header with its column count and snake_case name."""
    raw_headers = (
        _read_grid(spark, data_dir)
        .filter("row_number = 1")
        .selectExpr("explode(cells.v) AS header_text")
    )
    counts = raw_headers.groupBy("header_text").agg(F.count("*").alias("column_count"))
    return counts.withColumn("base_name", headers.snake_case(F.col("header_text")))


def dedupe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns given a numeric suffix because an earlier column has the same base name."""
    header_names = normalize_headers(spark, data_dir).withColumn(
        "base_name", headers.snake_case(F.col("header_text"))
    )
    return header_names.filter("field_name != base_name").select(
        *UNIT_KEY, "column_number", "base_name", "field_name"
    )


def canonical_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each data cell to a canonical string, a boolean or null."""
    return records.canonicalize_cells(ensure_parallelism(_read_grid(spark, data_dir)))


def canonical_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct non-canonical cell value with its canonical form and occurrence count."""
    return fields.find_noncanonical_values(_read_grid(spark, data_dir))


def recover_error_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``#VALUE!`` error cells with their recovered raw text."""
    return fields.error_cells(_read_grid(spark, data_dir))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows below the header, excluding empty and whitespace-only rows."""
    rows = records.filter_data_rows(_read_grid(spark, data_dir))
    return rows.selectExpr(*UNIT_KEY, "row_number", "array_size(cells) AS cell_count")


def grid_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each data row of the readable tabs to a JSON record keyed by its tab's headers."""
    return records.filter_readable_records(
        records.to_records(_read_grid(spark, data_dir))
    )


def staging_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data rows of the order spreadsheets as staged; one with an unreadable cell has no payload."""
    data = Dataset(spark, data_dir)
    return records.to_staged(data["sheet_rows"], get_target_files(data), RUN_TIME)


def stage_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from the order spreadsheets' readable tabs, with lineage and a change-detection hash."""
    return records.filter_readable_records(staging_envelope(spark, data_dir))


def attach_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each order spreadsheet data row: file, month, modified time and row number."""
    return staging_envelope(spark, data_dir).select(
        *UNIT_KEY, *FILE_DETAILS, "source_row_number"
    )
