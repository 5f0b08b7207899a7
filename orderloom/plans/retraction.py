"""Roll back the loads of tabs whose file has been deleted, trashed, moved or renamed.

The archive is written first and the manifest last, so a retry after an interrupted run finds the
same tabs and archives only the rows that are not already archived.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import LOAD_KEYS, DEFAULT_CONVENTIONS, Conventions, KeySpec
from orderloom.operators import discovery, records, validation
from orderloom.operators.merge import deduplicate_batch, with_match_key
from orderloom.plans.inputs import Spreadsheets
from orderloom.schemas import UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import distinct_keys, filter_by_groups
from orderloom.sources.tables import Table, Warehouse


def get_archive_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the archive of rows retracted from the ``main`` or ``manifest`` table."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/archive/{table_name}",
        warehouse.tables[table_name].schema,
    )


def retract(
    units: DataFrame,
    sheets: Spreadsheets,
    warehouse: Warehouse,
    now: datetime,
    key_spec: KeySpec = LOAD_KEYS,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Move the units' rows to the archive and restore the removed keys from valid tabs that still contain them."""
    units = materialize(units.select(UNIT_KEY), "retracted")
    for table_name in ("main", "manifest"):
        archive = get_archive_table(warehouse, table_name).create()
        retracted_rows = filter_by_groups(
            warehouse.tables[table_name].create().of_sources(units), units
        )
        archive.append(
            materialize(retracted_rows.exceptAll(archive.read()), "archived")
        )

    keyed_rows = with_match_key(warehouse.main.of_sources(units), key_spec).filter(
        "key IS NOT NULL"
    )
    remaining_keys = distinct_keys(
        filter_by_groups(keyed_rows, units, "left_anti"), "key"
    )
    removed_keys = materialize(
        filter_by_groups(keyed_rows, units)
        .select("key")
        .distinct()
        .join(remaining_keys, "key", "left_anti"),
        "lost",
    )
    restored_rows = _get_latest_rows_for_keys(
        removed_keys, sheets, now, key_spec, conventions
    ).withColumns(
        {"ingested_at": F.lit(now), "updated_ingestion_at": F.expr("timestamp(NULL)")}
    )
    warehouse.main.replace_groups(units, restored_rows)
    warehouse.manifest.replace_groups(units, warehouse.manifest.no_rows())


def _get_latest_rows_for_keys(
    removed_keys: DataFrame,
    sheets: Spreadsheets,
    now: datetime,
    key_spec: KeySpec,
    conventions: Conventions,
) -> DataFrame:
    """Return the latest row per ``key`` in load order, reading only tabs for the keys' sources and sheet kinds."""
    targets = filter_by_groups(
        sheets.targets(conventions), removed_keys.select("key.source")
    )
    existing_units = discovery.required_tabs(
        targets, sheets.inspect(targets).tabs, conventions
    ).filter("found")
    candidate_units = materialize(
        filter_by_groups(
            existing_units, removed_keys.select("key.source", "key.sheet_kind")
        ),
        "holders",
    )
    export = sheets.export(candidate_units.select(UNIT_KEY), conventions)
    staged = records.to_staged(
        export.grid,
        candidate_units.join(export.failures, UNIT_KEY, "left_anti"),
        now,
        conventions,
    )
    valid_rows = validation.filter_valid_units(materialize(staged, "records"), key_spec)
    return deduplicate_batch(valid_rows, key_spec, distinct_hashes=True).join(
        removed_keys, "key", "left_semi"
    )
