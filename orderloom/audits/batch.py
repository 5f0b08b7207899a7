"""Dry-run audits of how a validated batch would change the main table.

Both sides can contain duplicate keys, so row pairs are counted from aggregates to avoid a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.config import LOAD_KEYS, KeySpec
from orderloom.operators.merge import with_match_key
from orderloom.operators.payloads import explode_fields, with_typed_columns
from orderloom.schemas import LOAD_ORDER, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, distinct_keys


def find_key_conflicts(accepted: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Return keys found in multiple files, the file that takes precedence, and whether it overrides a newer one."""
    keyed_rows = with_match_key(with_typed_columns(accepted), keys).filter(
        "key IS NOT NULL"
    )
    latest_per_file = keyed_rows.groupBy("key", "source_file_id").agg(
        F.max(F.struct(*LOAD_ORDER, "row_hash", "drive_modified_time")).alias("last"),
        F.max("drive_modified_time").alias("newest"),
    )
    return (
        latest_per_file.groupBy("key")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("max(last) AS winner"),
            F.expr("max(newest) AS newest"),
        )
        .filter("file_count > 1")
        .selectExpr(
            "key.*",
            "file_count",
            "winner.source_file_id AS winner_file_id",
            "winner.source_yyyymm AS winner_yyyymm",
            "winner.row_hash AS winner_hash",
            "coalesce(newest > winner.drive_modified_time, false) AS newer_file_lost",
        )
    )


def _get_staged_and_matched_rows(
    accepted: DataFrame, main: DataFrame, keys: KeySpec
) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows with their merge ``key``, and the main table rows with a matching key."""
    columns = ["key", "row_hash", "raw_payload"]
    staged = with_match_key(with_typed_columns(accepted), keys).select(
        *UNIT_KEY, "source_row_number", *columns
    )
    staged = materialize(staged, "keyed-batch")
    existing = with_match_key(main, keys).join(
        distinct_keys(staged, "key"), "key", "left_semi"
    )
    return staged, existing.select(columns)


def preview_merge(
    accepted: DataFrame, main: DataFrame, keys: KeySpec = LOAD_KEYS
) -> DataFrame:
    """Count each unit's rows by merge effect: unkeyed, new, unchanged, content change or lineage-only change.

    A row is a content change if any matching row differs in both hash and payload. These matches are
    counted by inclusion-exclusion: ``same_key - same_hash - same_payload + same_both``.
    """
    staged, existing = _get_staged_and_matched_rows(accepted, main, keys)
    digest = "coalesce(sha2(raw_payload, 256), '') AS digest"
    match_criteria = """stack(4, 'key', '', 'hash', row_hash, 'payload', digest,
                           'both', digest || ':' || row_hash) AS (alike_in, value)"""
    counts = (
        existing.selectExpr("*", digest)
        .selectExpr("key", match_criteria)
        .groupBy("key", "alike_in", "value")
        .count()
    )
    row_cols = [*UNIT_KEY, "source_row_number", "key", "row_hash", "digest"]
    match_counts = (
        staged.selectExpr("*", digest)
        .selectExpr(*row_cols, match_criteria)
        .join(counts, ["key", "alike_in", "value"], "left")
        .groupBy(row_cols)
        .agg(
            *[
                F.expr(
                    f"sum(if(alike_in = '{name}', coalesce(count, 0), 0)) AS same_{name}"
                )
                for name in ("key", "hash", "payload", "both")
            ]
        )
    )
    effect_expr = """CASE WHEN key IS NULL THEN 'unkeyed'
                     WHEN same_key = 0 THEN 'new'
                     WHEN same_hash = same_key THEN 'unchanged'
                     WHEN same_key - same_hash - same_payload + same_both > 0 THEN 'content'
                     ELSE 'lineage' END"""
    effects = ("unkeyed", "new", "unchanged", "content", "lineage")
    return (
        match_counts.withColumn("effect", F.expr(effect_expr))
        .groupBy(UNIT_KEY)
        .agg(
            *[F.expr(f"count_if(effect = '{name}') AS {name}_rows") for name in effects]
        )
    )


def field_changes(
    accepted: DataFrame, main: DataFrame, keys: KeySpec = LOAD_KEYS
) -> DataFrame:
    """Count the matching pairs of staged and existing rows in which each field is filled, cleared or changed."""
    staged, existing = _get_staged_and_matched_rows(accepted, main, keys)
    combined = (
        staged.filter("key IS NOT NULL")
        .selectExpr("key", "raw_payload", "1 AS new", "0 AS old")
        .unionByName(existing.selectExpr("key", "raw_payload", "0 AS new", "1 AS old"))
    )
    count_aggs = [F.expr("sum(new) AS new"), F.expr("sum(old) AS old")]
    payloads = materialize(
        combined.groupBy("key", "raw_payload").agg(*count_aggs), "payload-versions"
    )
    # Most keys have the same payload on both sides, so filter them out before parsing.
    changed_keys = (
        payloads.groupBy("key")
        .agg(
            F.expr("sum(new) AS new_rows"),
            F.expr("sum(old) AS old_rows"),
            F.expr("count(*) AS versions"),
        )
        .filter("old_rows > 0 AND versions > 1")
    )
    group_cols = ["key", "new_rows", "old_rows", "field_name"]
    value_counts = (
        explode_fields(payloads.join(prepare_skew_join_lookup(changed_keys), "key"))
        .filter("field_value IS NOT NULL")
        .groupBy(*group_cols, "field_value")
        .agg(*count_aggs)
    )
    non_null_counts = value_counts.groupBy(group_cols).agg(
        *count_aggs, F.expr("sum(new * old) AS equal_pairs")
    )
    return (
        non_null_counts.groupBy("key.source", "key.sheet_kind", "field_name")
        .agg(
            F.expr("sum(new * (old_rows - old)) AS filled_count"),
            F.expr("sum((new_rows - new) * old) AS cleared_count"),
            F.expr("sum(new * old - equal_pairs) AS changed_count"),
        )
        .filter("filled_count + cleared_count + changed_count > 0")
    )
