"""Audits of the shops' folders: ignored files, missing months and file version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.times import label_month_number, month_text, parse_iso_time
from orderloom.operators.discovery import rejection_reason, select_targets
from orderloom.operators.manifest import latest_state
from orderloom.operators.running import (
    max_before,
    min_after,
    running_row_number,
    with_running,
)
from orderloom.schemas import FILE_KEY
from orderloom.skew import prepare_skew_join_lookup

VERSION_KEY = ["source", "file_id", "modified_time"]


def rejected_files(
    listing: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return each ignored file with its rejection reason and whether the month in its name has a valid file."""
    covered_months = (
        select_targets(listing, conventions)
        .selectExpr("source", "source_yyyymm AS month_hint", "true AS month_has_target")
        .distinct()
    )
    return (
        listing.select(
            "file_id",
            "source",
            "file_name",
            rejection_reason(conventions).alias("reason"),
        )
        .filter("reason IS NOT NULL")
        .distinct()
        .withColumn(
            "month_hint", F.regexp_substr("file_name", F.lit(r"(?<!\d)\d{6}(?!\d)"))
        )
        .join(
            prepare_skew_join_lookup(covered_months), ["source", "month_hint"], "left"
        )
        .fillna(False, ["month_has_target"])
        .select(
            "file_id", "source", "file_name", "reason", "month_hint", "month_has_target"
        )
    )


def month_coverage(targets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count files and loaded sheet kinds for every calendar month from a source's first file to its last."""
    files = targets.select(
        *FILE_KEY, label_month_number("source_yyyymm").alias("month")
    ).filter("month IS NOT NULL")
    loaded = (
        latest_state(manifest)
        .filter("status = 'success'")
        .select(*FILE_KEY, "sheet_kind")
    )
    file_counts = files.groupBy("source", "month").agg(F.expr("count(*) AS file_count"))
    loaded_months = files.join(loaded, FILE_KEY).groupBy("source", "month")
    kind_counts = loaded_months.agg(
        F.expr("count(DISTINCT sheet_kind) AS loaded_kinds")
    )
    calendar = (
        file_counts.groupBy("source")
        .agg(F.expr("sequence(min(month), max(month)) AS span"))
        .selectExpr("source", "explode(span) AS month")
    )
    return (
        calendar.join(file_counts, ["source", "month"], "left")
        .join(kind_counts, ["source", "month"], "left")
        .fillna(0, ["file_count", "loaded_kinds"])
        .select(
            "source",
            month_text(F.col("month")).alias("source_yyyymm"),
            "file_count",
            F.expr(
                "CASE file_count WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'multiple' END AS coverage"
            ),
            "loaded_kinds",
        )
    )


def parse_listing_log(polls: DataFrame) -> DataFrame:
    """Parse the listing log's ``modified_time`` as a timestamp, dropping entries where it is missing or invalid."""
    return polls.withColumn("modified_time", parse_iso_time("modified_time")).filter(
        "modified_time IS NOT NULL"
    )


def version_history(polls: DataFrame) -> DataFrame:
    """Return each file's numbered versions with their first poll time, poll count and stale poll count.

    A poll is *stale* if an earlier poll had already returned a newer version of the file.
    """
    observations = parse_listing_log(polls).select(*VERSION_KEY, "polled_at").distinct()
    versions = with_running(
        observations.groupBy(VERSION_KEY).agg(
            F.expr("min(polled_at) AS first_polled_at")
        ),
        ["source", "file_id"],
        ["modified_time"],
        version_number=running_row_number(),
        previous_modified_time=max_before("modified_time"),
        superseded_at=min_after("first_polled_at"),
    )
    return (
        observations.join(versions, VERSION_KEY)
        .groupBy(
            *VERSION_KEY, "version_number", "previous_modified_time", "first_polled_at"
        )
        .agg(
            F.expr("count(*) AS poll_count"),
            F.expr("count_if(polled_at > superseded_at) AS stale_polls"),
        )
    )


def listing_changes(listing: DataFrame, polls: DataFrame) -> DataFrame:
    """Compare the current listing with each file's latest logged state, including files no longer listed."""
    latest = F.expr("max(struct(modified_time, file_name)) AS was")
    logged = parse_listing_log(polls).groupBy("source", "file_id").agg(latest)
    listed = listing.select(
        "source", "file_id", "modified_time", "file_name", "trashed"
    ).distinct()
    change_expr = """CASE WHEN trashed IS NULL THEN 'gone'
                     WHEN trashed THEN 'trashed'
                     WHEN was IS NULL THEN 'unlogged'
                     WHEN modified_time > was.modified_time THEN 'edited'
                     WHEN modified_time < was.modified_time THEN 'backdated'
                     WHEN file_name != was.file_name THEN 'renamed'
                     ELSE 'same' END"""
    return listed.join(logged, ["source", "file_id"], "full").selectExpr(
        "source",
        "file_id",
        "was.modified_time AS logged_time",
        "modified_time AS listed_time",
        f"{change_expr} AS change_type",
    )
