"""Row-level audits: find loaded rows that are manually edited, missing from their sheet, orphaned or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import LINE_FIELDS, DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.hashing import HASHED_LINEAGE, row_hash, unit_entries
from orderloom.functions.json_text import flat_entries
from orderloom.functions.sharing import with_struct_fields
from orderloom.functions.times import label_month_number, utc_month
from orderloom.operators.discovery import required_tabs
from orderloom.operators.records import select_fields
from orderloom.schemas import FILE_KEY, LINE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, distinct_keys

EVENT_KINDS = ["shipping", "cancel", "expired"]


def with_expected_hash(df: DataFrame) -> DataFrame:
    """Recompute each row's staging hash as ``expected_hash``; null if the payload is not a flat JSON object."""
    entries = flat_entries("raw_payload", without=HASHED_LINEAGE)
    expected_hash = row_hash(entries, unit_entries(), any_names=True)
    return with_struct_fields(df, F.struct(expected_hash.alias("expected_hash")))


def hash_mismatches(main: DataFrame) -> DataFrame:
    """Return rows whose stored hash does not match their payload and lineage, indicating edits outside the job."""
    return (
        with_expected_hash(main)
        .filter("expected_hash IS DISTINCT FROM row_hash")
        .selectExpr(
            *UNIT_KEY,
            "source_row_number",
            "row_hash",
            "expected_hash",
            "if(expected_hash IS NULL, 'bad_payload', 'mismatch') AS problem",
        )
    )


def stale_rows(
    main: DataFrame,
    targets: DataFrame,
    tabs: DataFrame,
    grid: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return loaded rows whose line is no longer in their tab, flagging those found in another file.

    Only tabs that still exist and are readable are checked.
    """
    sheet_lines = select_fields(
        grid, LINE_FIELDS, targets.select(FILE_KEY), conventions
    )
    sheet_lines = materialize(
        sheet_lines.select(*UNIT_KEY, *LINE_FIELDS, "readable").distinct(),
        "sheet-lines",
    )
    unreadable_tabs = distinct_keys(sheet_lines.filter("NOT readable"), *UNIT_KEY)
    readable_tabs = (
        required_tabs(targets, tabs, conventions)
        .filter("found")
        .join(unreadable_tabs, UNIT_KEY, "left_anti")
    )
    readable_lines = sheet_lines.join(unreadable_tabs, UNIT_KEY, "left_anti")
    current_keys = readable_lines.selectExpr(
        *LINE_KEY, "sheet_kind", "true AS found_elsewhere"
    ).distinct()
    return (
        main.join(prepare_skew_join_lookup(readable_tabs), UNIT_KEY, "left_semi")
        .join(sheet_lines, [*UNIT_KEY, *LINE_FIELDS], "left_anti")
        .join(prepare_skew_join_lookup(current_keys), [*LINE_KEY, "sheet_kind"], "left")
        .fillna(False, ["found_elsewhere"])
        .select(
            *UNIT_KEY, "source_row_number", *LINE_FIELDS, "row_hash", "found_elsewhere"
        )
    )


def orphan_events(main: DataFrame) -> DataFrame:
    """Return shipments, cancellations and expiries that have no matching loaded order line."""
    order_lines = main.filter("sheet_kind = 'order'").select(LINE_KEY).distinct()
    orders = order_lines.selectExpr(
        "source", "order_name", "true AS order_known"
    ).distinct()
    return (
        main.filter(F.col("sheet_kind").isin(EVENT_KINDS))
        .groupBy(*LINE_KEY, "sheet_kind")
        .agg(
            F.expr("count(*) AS row_count"), F.expr("min(source_yyyymm) AS first_month")
        )
        .join(order_lines, LINE_KEY, "left_anti")
        .join(prepare_skew_join_lookup(orders), ["source", "order_name"], "left")
        .fillna(False, ["order_known"])
        .select(
            "source",
            "sheet_kind",
            *LINE_FIELDS,
            "row_count",
            "first_month",
            "order_known",
        )
    )


def late_orders(main: DataFrame) -> DataFrame:
    """Count order rows whose creation month differs from their source file month."""
    months_late = label_month_number("source_yyyymm") - label_month_number(
        "created_month"
    )
    return (
        main.filter("sheet_kind = 'order'")
        .withColumn("created_month", utc_month("created_at"))
        .filter("created_month IS DISTINCT FROM source_yyyymm")
        .groupBy("source", "source_yyyymm", "created_month")
        .agg(
            months_late.alias("months_late"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT order_name) AS order_count"),
        )
    )
