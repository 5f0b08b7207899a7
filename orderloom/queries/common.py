"""Shared settings and helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.discovery import select_targets
from orderloom.plans.inputs import LandedWorkbooks
from orderloom.scratch import scratch_path
from orderloom.sources import landing, reports
from orderloom.sources.dataset import Dataset
from orderloom.sources.tables import Warehouse

# Time of the first daily run after the snapshot: 07:00 JST.
RUN_TIME = datetime(2026, 7, 1, 22, tzinfo=UTC)

_output_folder: ContextVar[str | None] = ContextVar("query_outputs", default=None)


@contextmanager
def keeping_outputs(folder: str) -> Iterator[None]:
    """Within this context, write query tables, exports and reports to ``folder`` instead of scratch storage."""
    token = _output_folder.set(folder)
    try:
        yield
    finally:
        _output_folder.reset(token)


def output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a query's side output."""
    output_dir = _output_folder.get()
    return (
        scratch_path(spark, label)
        if output_dir is None
        else f"{output_dir}/{label}-{uuid4().hex[:8]}"
    )


def get_target_files(dataset: Dataset) -> DataFrame:
    return select_targets(dataset["drive_files"])


def create_seeded_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse seeded with the dataset's main table and manifest."""
    root = output_path(dataset.spark, "warehouse")
    return Warehouse(
        dataset.spark,
        root,
        main=dataset["main_rows"],
        manifest=dataset["load_manifest"],
    )


def land_dataset_workbooks(dataset: Dataset) -> LandedWorkbooks:
    """Write the dataset's workbooks to a new landing zone and return the landed files."""
    root = output_path(dataset.spark, "landing")
    landing.land_workbooks(dataset["workbook_exports"], root)
    return LandedWorkbooks(landing.list_landed(dataset.spark, root))


def report(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Publish a report that accompanies a query's result and log its location."""
    reports.publish(df, output_path(spark, "run"), name)


def publish_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], name: str
) -> None:
    """Publish metrics as a single-row report."""
    report(
        spark,
        spark.range(1, numPartitions=1).select(
            *[F.lit(v).alias(key) for key, v in metrics.items()]
        ),
        name,
    )
