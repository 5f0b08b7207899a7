"""Jobs that load externally staged rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import LOAD_KEYS, KeySpec
from orderloom.operators import manifest, validation
from orderloom.operators.merge import merge_into
from orderloom.scratch import materialize
from orderloom.sources import jsonl
from orderloom.sources.reports import publish
from orderloom.sources.tables import Warehouse


def stage_jsonl(warehouse: Warehouse, input_dir: str) -> jsonl.LoadedLines:
    """Overwrite the staging table with the intact data in a JSONL directory and report the corrupt files."""
    load_result = jsonl.load_folder(warehouse.spark, input_dir)
    warehouse.create().staging.replace(load_result.rows)
    publish(load_result.rejected, warehouse.root, "rejected_files")
    return load_result


def load_jsonl(
    warehouse: Warehouse, input_dir: str, now: datetime, key_spec: KeySpec = LOAD_KEYS
) -> DataFrame:
    """Stage a JSONL directory, merge its valid tabs, then record every known tab in the manifest.

    Returns the recorded rows, with each tab's ``outcome``: ``loaded``, ``rejected`` or ``incomplete``.
    """
    incomplete_units = stage_jsonl(warehouse, input_dir).incomplete
    staged = warehouse.staging.read()
    outcome_expr = F.expr("if(error_message IS NULL, 'loaded', 'rejected')")
    outcomes = materialize(
        validation.get_unit_outcomes(staged, key_spec), "verdicts"
    ).withColumn("outcome", outcome_expr)
    merge_into(
        warehouse.main, validation.filter_accepted_rows(staged, outcomes), now, key_spec
    )
    if incomplete_units is not None:
        outcomes = outcomes.unionByName(
            incomplete_units.withColumn("outcome", F.lit("incomplete"))
        )
    record_verdicts(warehouse, outcomes, now)
    return outcomes


def record_verdicts(warehouse: Warehouse, outcomes: DataFrame, now: datetime) -> None:
    """Upsert one outcome per unit into the manifest table, rewriting only the affected partitions."""
    table = warehouse.manifest.create()
    partitions = table.partitions_of(outcomes)
    table.rewrite(
        manifest.record_outcomes(table.read(partitions), outcomes, now),
        partitions,
        fills_all=True,
    )
