"""Deduplication of the stale rows left behind by upsert-only merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.json_text import extract_fields
from orderloom.functions.sharing import with_struct_fields
from orderloom.skew import prepare_skew_join_lookup


def compact(main_df: DataFrame) -> DataFrame:
    """Deduplicate each line item or event, keeping only rows from the latest file version that contained it.

    Duplicates come from cancellations that moved within their sheet, unparseable key timestamps and
    overlapping runs. One row is kept per sheet row number, so two refunds of a line item are both kept.
    Adds ``updated_at_text``, which distinguishes a line item's events, and ``group_rows``, the group's
    row count before compaction. Compacting again removes no further rows.
    """
    is_event = F.col("sheet_kind").isin("cancel", "expired")
    event_time = F.when(is_event, extract_fields("raw_payload", ["updated_at"])[0])
    keyed = with_struct_fields(
        main_df, F.struct(event_time.alias("updated_at_text"))
    ).selectExpr(
        "*",
        "struct(source, sheet_kind, order_name, lineitem_id, updated_at_text) AS subject",
        "struct(source_yyyymm, source_file_id, drive_modified_time) AS version",
    )
    latest_versions = keyed.groupBy("subject").agg(
        F.max("version").alias("version"), F.count("*").alias("group_rows")
    )
    tiebreak_cols = ["ingested_at", "row_hash"]
    columns = [
        *tiebreak_cols,
        *(name for name in schemas.MAIN.names if name not in tiebreak_cols),
    ]
    return (
        keyed.join(prepare_skew_join_lookup(latest_versions), ["subject", "version"])
        .groupBy("subject", "source_row_number", "group_rows")
        .agg(F.min(F.struct(*columns)).alias("kept"))
        .selectExpr(
            *[f"kept.{name}" for name in schemas.MAIN.names],
            "subject.updated_at_text",
            "group_rows",
        )
    )
