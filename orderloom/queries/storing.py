"""Queries that write tables and JSONL files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.audits import load
from orderloom.operators.merge import get_rows_written_at
from orderloom.plans.staged import load_jsonl, stage_jsonl
from orderloom.queries.common import (
    RUN_TIME,
    output_path,
    publish_metrics,
    create_seeded_warehouse,
)
from orderloom.schemas import UNIT_KEY
from orderloom.skew import ensure_parallelism
from orderloom.sources import jsonl
from orderloom.sources.dataset import Dataset
from orderloom.sources.tables import BY_SOURCE, DAILY, MONTHLY, Layout, Table, Warehouse

_JSONL_SCHEMA = (
    "source string, source_file_id string, sheet_kind string, source_row_number bigint,"
    " row_hash string, drive_modified_time string, ingested_at string, raw_payload variant"
)


def sink_staging_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged rows as JSONL and read them back, one row per line."""
    folder = output_path(spark, "export")
    lines_written = jsonl.export_staged(
        ensure_parallelism(Dataset(spark, data_dir)["staging_rows"]), folder
    )
    publish_metrics(spark, {"lines_written": lines_written}, "export")
    lines = jsonl.read_lines(spark, jsonl.exported_lines_path(folder))
    return lines.select(
        "line_text", F.from_json("line_text", _JSONL_SCHEMA).alias("line")
    ).selectExpr(
        *[f"line.{name}" for name in [*UNIT_KEY, "source_row_number", "row_hash"]],
        "line.drive_modified_time AS modified_text",
        "line.ingested_at AS ingested_text",
        "array_size(map_keys(try_cast(line.raw_payload AS map<string, variant>))) AS payload_members",
        "line_text",
    )


def _land_jsonl(data: Dataset) -> tuple[Warehouse, str]:
    folder = output_path(data.spark, "landing")
    jsonl.land_lines(data["staging_lines"], folder)
    return create_seeded_warehouse(data), folder


def load_staging_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSONL files that have no invalid lines and return the staging table."""
    warehouse, folder = _land_jsonl(Dataset(spark, data_dir))
    stage_jsonl(warehouse, folder)
    return warehouse.staging.read()


def jsonl_to_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and merge the JSONL files, record their outcomes and return the main rows written."""
    warehouse, folder = _land_jsonl(Dataset(spark, data_dir))
    load_jsonl(warehouse, folder, RUN_TIME)
    return get_rows_written_at(warehouse.main.read(), RUN_TIME)


def replace_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a populated staging table with the next batch and return its inventory."""
    data = Dataset(spark, data_dir)
    staging = create_seeded_warehouse(data).staging.replace(data["staging_rows"])
    staging.replace(jsonl.load_lines(data["staging_lines"]).rows)
    return load.inventory({"staging": staging.read()})


def _create_routed_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, output_path(spark, "warehouse"), BY_SOURCE).create()


def route_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main, staging and manifest tables partitioned by source and kind, and return their inventory."""
    data = Dataset(spark, data_dir)
    warehouse = _create_routed_warehouse(spark)
    warehouse.main.append(data["main_rows"])
    warehouse.staging.append(data["staging_rows"])
    warehouse.manifest.append(data["load_manifest"])
    return load.inventory(
        {role: table.read() for role, table in warehouse.create().tables.items()}
    )


def create_and_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables partitioned by source and kind, then write the staged rows and read them back."""
    return (
        _create_routed_warehouse(spark)
        .staging.replace(Dataset(spark, data_dir)["staging_rows"])
        .read()
    )


def union_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all manifest partitions, with each row tagged by its partition's source and kind."""
    return (
        _create_routed_warehouse(spark)
        .manifest.append(Dataset(spark, data_dir)["load_manifest"])
        .read()
    )


def _get_partition_inventory(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    main = Table(spark, output_path(spark, "main"), schemas.MAIN, layout)
    main.replace(Dataset(spark, data_dir)["main_rows"])
    return load.partition_inventory(main.scan(), *layout.partition_by)


def write_partitioned_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main table partitioned by creation date and clustered by line item, and list its partitions."""
    return _get_partition_inventory(spark, data_dir, DAILY)


def sink_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main table partitioned by creation month and clustered by source, and list its partitions."""
    return _get_partition_inventory(spark, data_dir, MONTHLY)
