"""Manifest operations: track load state, decide which units need loading and record load outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import MAX_ERROR_LENGTH
from orderloom.schemas import FILE_KEY, FILE_DETAILS, UNIT_KEY

_STATE_COLUMNS = [
    "drive_modified_time",
    "status",
    "last_ingested_at",
    "row_count",
    "error_message",
]


def filter_by_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return the manifest rows for the given files."""
    return manifest.join(files.select(FILE_KEY), FILE_KEY, "left_semi")


def latest_state(manifest: DataFrame) -> DataFrame:
    """Return the latest manifest row for each unit. Also supports streaming DataFrames.

    Ties are broken in favour of a reload: failures first, then the older file modification time.
    """
    latest_expr = f"""min(struct(
        -unix_micros(updated_manifest_at), status = 'success', {", ".join(_STATE_COLUMNS)}, updated_manifest_at
    )) AS state"""
    columns = [f"state.{name}" for name in [*_STATE_COLUMNS, "updated_manifest_at"]]
    return (
        manifest.groupBy(UNIT_KEY)
        .agg(F.expr(latest_expr))
        .selectExpr(*UNIT_KEY, *columns)
    )


def with_load_decision(units: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each unit's load ``decision`` and the ``stored`` state it is based on.

    A unit is ``missing`` if its tab was not found and ``initial`` if it has no manifest row. It is
    ``skip`` only if its last load succeeded at the file's modification time or later, and ``modified``
    otherwise, so failures are retried and edits are picked up however old the month is.
    """
    stored = latest_state(manifest).select(
        *UNIT_KEY, F.struct(*_STATE_COLUMNS).alias("stored")
    )
    decision = """CASE
        WHEN NOT found THEN 'missing'
        WHEN stored IS NULL THEN 'initial'
        WHEN stored.status = 'success' AND drive_modified_time <= stored.drive_modified_time THEN 'skip'
        ELSE 'modified' END"""
    return (
        units.join(stored, UNIT_KEY, "left")
        .withColumn("decision", F.expr(decision))
        .selectExpr(
            "*",
            "decision IN ('initial', 'modified') AS in_delta",
            "decision != 'missing' AS in_full",
        )
    )


def record_outcomes(
    manifest: DataFrame, outcomes: DataFrame, now: datetime
) -> DataFrame:
    """Upsert one outcome per unit and return the updated manifest.

    ``outcomes`` has the unit key, file details, a ``row_count`` and an ``error_message`` that is null
    on success. A failure preserves the row count and ingestion time of the last success. Every stored
    row for a unit is updated, so a stale duplicate cannot take precedence over the new state.
    """
    new_units = (
        outcomes.select(UNIT_KEY)
        .join(manifest.select(UNIT_KEY).distinct(), UNIT_KEY, "left_anti")
        .withColumn("created_manifest_at", F.lit(now))
    )
    updates = outcomes.select(
        *UNIT_KEY,
        F.struct(
            *FILE_DETAILS, "row_count", "error_message", F.lit(now).alias("now")
        ).alias("new"),
    )
    set_always = {
        **{name: f"new.{name}" for name in FILE_DETAILS},
        "status": "if(new.error_message IS NULL, 'success', 'error')",
        "error_message": f"left(new.error_message, {MAX_ERROR_LENGTH})",
        "updated_manifest_at": "new.now",
    }
    set_on_success = {"row_count": "new.row_count", "last_ingested_at": "new.now"}

    def build_update_expr(name: str) -> str:
        if name in set_always:
            return f"if(new IS NULL, {name}, {set_always[name]}) AS {name}"
        if name in set_on_success:
            return f"if(new IS NULL OR new.error_message IS NOT NULL, {name}, {set_on_success[name]}) AS {name}"
        return name

    return (
        manifest.unionByName(new_units, allowMissingColumns=True)
        .join(updates, UNIT_KEY, "left")
        .selectExpr(*map(build_update_expr, schemas.MANIFEST.names))
    )
