"""Reader for a folder of Parquet extracts describing the shops' files and the load state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.session import apply_defaults

TABLE_SCHEMAS = {
    "drive_files": schemas.FILE_LISTING,
    "listing_polls": schemas.LISTING_POLLS,
    "fetch_failures": schemas.FETCH_FAILURES,
    "sheet_tabs": schemas.TABS,
    "sheet_rows": schemas.GRID,
    "value_grids": schemas.VALUE_GRIDS,
    "workbook_exports": schemas.WORKBOOKS,
    "staging_lines": schemas.JSON_LINES,
    "staging_rows": schemas.STAGING,
    "main_rows": schemas.MAIN,
    "load_manifest": schemas.MANIFEST,
}


class Dataset:
    """Reads ``<folder>/<name>.parquet`` (a single file or a folder) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream. Files added later are picked up as new input."""
        # The file source accepts a single file only if its path is a glob pattern, hence the braces.
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )
