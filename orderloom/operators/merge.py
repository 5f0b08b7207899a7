"""Upsert staged rows into the main table.

The result is equivalent to applying the rows one at a time in ``LOAD_ORDER``:

* an unmatched row is inserted, with ``ingested_at`` set to the run time;
* every match with a different hash is overwritten, even with older values, keeps its ``ingested_at``
  and has ``updated_ingestion_at`` set to the run time;
* a match with the same hash is unchanged, and rows are never deleted.

Payloads make up most of the data, so they are shuffled only once: stored and staged rows are
range-partitioned to suit the table's file layout and merged in a window per key. A hot key with too
many stored duplicates for one task takes two steps instead: ``deduplicate_batch`` reduces the batch
to the key's final row, and ``upsert`` applies that row in a join, which can be split across tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import LINE_FIELDS, LOAD_KEYS, KeySpec
from orderloom.functions.text import matches
from orderloom.operators.keys import key_columns, match_key
from orderloom.operators.payloads import with_typed_columns
from orderloom.scratch import materialize
from orderloom.skew import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    distinct_keys,
    fits_broadcast,
    repartition_by_sized_ranges,
    estimate_size_bytes,
    prefilter_by_hash,
)
from orderloom.sources.tables import Table

# A key with more stored rows than this is a hot key and is spread across tasks.
MAX_ROWS_PER_KEY = 50_000

_AUDIT_TIMESTAMP_COLUMNS = ["ingested_at", "updated_ingestion_at"]
_VALUE_COLUMNS = [
    name for name in schemas.MAIN.names if name not in _AUDIT_TIMESTAMP_COLUMNS
]
_ROW_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"
_ROW_BYTES = "512 + coalesce(octet_length(raw_payload), 0)"
_LOAD_ORDER_STRUCT = f"struct({', '.join(schemas.LOAD_ORDER)}, row_hash)"
_MERGE_KEY_COLUMNS = ["source", "sheet_kind", *LINE_FIELDS, "claim_rest"]
_MERGE_KEY_HASH = f"xxhash64({', '.join(_MERGE_KEY_COLUMNS)})"
_MERGE_ORDER_COLUMNS = ["is_stored", *schemas.LOAD_ORDER, "row_hash"]

# Columns that vary between rows of the same tab, with the most variable in length last.
_ROW_LEVEL_COLUMNS = [
    *schemas.PROMOTED.names,
    "source_row_number",
    "claim_rest",
    "row_hash",
    "hash_bytes",
    "raw_payload",
]

# A stored row is updated unless its hash equals that of every staged row with the same key.
_CHANGE_CONDITION = "new.revised OR new.row_hash != row_hash"


def with_match_key(typed_rows: DataFrame, keys: KeySpec = LOAD_KEYS) -> DataFrame:
    """Add each typed row's join key as ``key``."""
    return typed_rows.withColumn("key", match_key(keys))


def deduplicate_batch(
    accepted: DataFrame, keys: KeySpec = LOAD_KEYS, *, distinct_hashes: bool = False
) -> DataFrame:
    """Deduplicate a validated batch to the final typed row for each ``key``.

    ``revised`` flags keys whose row changed within the batch. Rows with a null key never match, even
    each other, so all are retained. ``distinct_hashes`` skips the duplicate hash check; the caller
    must guarantee that hashes are unique, e.g. because rows were just hashed with their positions.
    """
    rows = with_match_key(with_typed_columns(accepted), keys).selectExpr(
        *_VALUE_COLUMNS,
        f"{_LOAD_ORDER_STRUCT} AS turn",
        f"struct(key, if(key IS NULL, struct(source, sheet_kind, {_LOAD_ORDER_STRUCT}, raw_payload), NULL)) AS claim",
    )
    latest = rows.groupBy("claim").agg(
        F.expr(f"max_by({_ROW_STRUCT}, turn) AS row"), F.expr("count(*) > 1 AS revised")
    )
    deduplicated = materialize(latest.select("row.*", "revised"), "settled")
    if not distinct_hashes and _may_have_duplicate_hash(
        accepted, deduplicated.filter("revised")
    ):
        deduplicated = materialize(
            _get_last_hash_change(rows).select("row.*", "revised"), "settled"
        )
    return with_match_key(deduplicated, keys)


def _may_have_duplicate_hash(accepted: DataFrame, revised_rows: DataFrame) -> bool:
    """Check whether a duplicate key's latest row may share its hash with another row. Other duplicates are harmless."""
    digest = F.xxhash64("row_hash").alias("digest")
    matching_digests = accepted.select(digest).join(
        broadcast_if_small(revised_rows.select(digest), "32"), "digest", "left_semi"
    )
    return not matching_digests.groupBy("digest").count().filter("count > 1").isEmpty()


def _get_last_hash_change(rows: DataFrame) -> DataFrame:
    """Return the first row in each key's final run of equal hashes, since a repeated hash is a no-op."""
    latest_hashes = rows.groupBy("claim").agg(
        F.expr("max_by(row_hash, turn) AS last_hash")
    )
    superseded = rows.join(prepare_skew_join_lookup(latest_hashes), "claim").filter(
        "row_hash != last_hash"
    )
    last_superseded = superseded.groupBy("claim").agg(F.expr("max(turn) AS last_other"))
    return (
        rows.join(prepare_skew_join_lookup(last_superseded), "claim", "left")
        .filter("last_other IS NULL OR turn > last_other")
        .groupBy("claim")
        .agg(
            F.expr(f"min_by({_ROW_STRUCT}, turn) AS row"),
            F.expr("count(last_other) > 0 AS revised"),
        )
    )


def upsert(
    main: DataFrame, deduplicated: DataFrame, now: datetime, keys: KeySpec = LOAD_KEYS
) -> DataFrame:
    """Return the full main table after upserting a deduplicated batch."""
    stored_keys = distinct_keys(with_match_key(main, keys), "key")
    return _apply_updates(main, deduplicated, now, keys).unionByName(
        _build_inserts(deduplicated, stored_keys, now)
    )


def _apply_updates(
    main: DataFrame, deduplicated: DataFrame, now: datetime, keys: KeySpec
) -> DataFrame:
    updates = deduplicated.filter("key IS NOT NULL").select(
        "key",
        F.struct(
            *_VALUE_COLUMNS, "revised", F.lit(now).alias("updated_ingestion_at")
        ).alias("new"),
    )
    can_broadcast = fits_broadcast(deduplicated, _ROW_BYTES)
    columns = [
        f"if(changes, new.{name}, {name}) AS {name}"
        for name in [*_VALUE_COLUMNS, "updated_ingestion_at"]
    ]
    return (
        with_match_key(main, keys)
        .join(updates.hint("broadcast" if can_broadcast else "merge"), "key", "left")
        .withColumn("changes", F.expr(_CHANGE_CONDITION))
        .selectExpr(*columns, "ingested_at")
        .selectExpr(*schemas.MAIN.names)
    )


def _build_inserts(
    deduplicated: DataFrame, stored_keys: DataFrame, now: datetime
) -> DataFrame:
    audit_timestamps = {
        "ingested_at": F.lit(now),
        "updated_ingestion_at": F.when(F.col("revised"), now),
    }
    new_rows = deduplicated.join(stored_keys, "key", "left_anti").withColumns(
        audit_timestamps
    )
    return new_rows.selectExpr(*schemas.MAIN.names)


def _with_match_columns(
    typed_rows: DataFrame, keys: KeySpec, *, is_stored: bool
) -> DataFrame:
    """Add ``is_stored`` and complete ``_MERGE_KEY_COLUMNS``. Null-key rows get a surrogate key to stay unmatched."""
    payload_hash = "string(NULL)" if is_stored else "sha2(raw_payload, 256)"
    surrogate_key = F.expr(
        f"struct(is_stored, {_LOAD_ORDER_STRUCT} AS turn, {payload_hash} AS content)"
    )
    extra_parts = [
        column
        for part, column in zip(keys.parts, key_columns(keys))
        if part not in LINE_FIELDS
    ]
    key_suffix = F.struct(
        *extra_parts, F.when(match_key(keys).isNull(), surrogate_key).alias("itself")
    )
    return typed_rows.withColumn("is_stored", F.lit(is_stored)).withColumn(
        "claim_rest", key_suffix
    )


def _with_latest_staged_value(
    rows: DataFrame, merge_key: list[str], value_expr: str
) -> DataFrame:
    """Forward-fill the latest staged value over each key's staged rows in load order, then its stored rows.

    ``new`` is ``value_expr`` for the first staged row in the latest run of equal hashes so far.
    ``revised`` indicates that there was an earlier run, and ``is_last`` marks the key's final row.
    """
    key_window = Window.partitionBy(merge_key).orderBy(_MERGE_ORDER_COLUMNS)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_run = ~F.col("is_stored") & F.coalesce(
        F.lag("row_hash").over(key_window) != F.col("row_hash"), F.lit(True)
    )
    latest_value = F.last(
        F.expr(f"if(starts_run, {value_expr}, NULL)"), ignorenulls=True
    )
    flagged = rows.withColumns(
        {
            "starts_run": starts_run,
            "is_last": F.lead("is_stored").over(key_window).isNull(),
        }
    )
    return flagged.withColumns(
        {
            "new": latest_value.over(running_window),
            "revised": F.count_if("starts_run").over(running_window) > 1,
        }
    )


def _find_hot_key_digests(stored: DataFrame) -> list[int]:
    """Return the hashes of merge keys that have too many rows for one task."""
    counts = stored.groupBy(F.expr(_MERGE_KEY_HASH)).count()
    return [
        row[0] for row in counts.filter(F.col("count") > MAX_ROWS_PER_KEY).collect()
    ]


def _repartition_by_key_range(
    rows: DataFrame, size_bytes: int, merge_key: list[str]
) -> DataFrame:
    """Range-partition rows by merge key, using a layout that compresses well in the shuffle.

    Columns that are constant within a tab come first, so their bytes repeat exactly. Lowercase hex
    SHA-256 hashes are shuffled as binary, at half the size; any other hash remains a string.
    """
    row_hash = F.col("row_hash")
    is_hex = matches(row_hash, "[0-9a-f]{64}")
    packed = rows.withColumns(
        {
            "row_hash": F.when(~is_hex, row_hash),
            "hash_bytes": F.when(is_hex, F.unhex(row_hash)),
        }
    )
    packed = packed.select(
        *[name for name in packed.columns if name not in _ROW_LEVEL_COLUMNS],
        *_ROW_LEVEL_COLUMNS,
    )
    restored_hash = F.coalesce(
        row_hash, F.translate(F.hex("hash_bytes"), "ABCDEF", "abcdef")
    )
    return (
        repartition_by_sized_ranges(packed, size_bytes, *merge_key)
        .withColumn("row_hash", restored_hash)
        .drop("hash_bytes")
    )


def _merge_stored_rows(
    main: Table,
    stored: DataFrame,
    batch: DataFrame,
    batch_bytes: int,
    now: datetime,
    keys: KeySpec,
) -> DataFrame:
    """Merge a batch of at most ``batch_bytes`` into ``stored``, range-partitioned by table bucket and merge key."""
    total_bytes = estimate_size_bytes(stored, _ROW_BYTES) + batch_bytes
    stored = _with_match_columns(stored, keys, is_stored=True)
    hot_key_digests = _find_hot_key_digests(stored)
    is_hot_key = F.expr(_MERGE_KEY_HASH).isin(hot_key_digests)
    merge_key = ["bucket", *_MERGE_KEY_COLUMNS]

    column_exprs = {
        name: f"if(changes OR NOT is_stored, new.{name}, {name})"
        for name in _VALUE_COLUMNS
    } | {
        "ingested_at": "if(is_stored, ingested_at, run_time)",
        "updated_ingestion_at": "CASE WHEN changes THEN run_time WHEN is_stored THEN updated_ingestion_at END",
    }
    rows = (
        stored.unionByName(batch, allowMissingColumns=True)
        .filter(~is_hot_key)
        .withColumn("bucket", main.bucket())
    )
    merged = (
        _with_latest_staged_value(
            _repartition_by_key_range(rows, total_bytes, merge_key),
            merge_key,
            _ROW_STRUCT,
        )
        .filter("is_stored OR is_last")
        .withColumns(
            {
                "changes": F.expr("revised OR new.row_hash != row_hash"),
                "run_time": F.lit(now),
            }
        )
        .selectExpr(*[f"{column_exprs[name]} AS {name}" for name in schemas.MAIN.names])
    )
    if not hot_key_digests:
        return merged
    deduplicated = deduplicate_batch(
        batch.filter(is_hot_key).drop(*schemas.PROMOTED.names), keys
    )
    return merged.unionByName(
        upsert(
            stored.filter(is_hot_key).select(schemas.MAIN.names),
            deduplicated,
            now,
            keys,
        )
    )


def _find_changed_keys(
    main: Table,
    stored: DataFrame,
    batch: DataFrame,
    now: datetime,
    keys: KeySpec,
    distinct_hashes: bool,
) -> DataFrame:
    """Return the merge keys that change the table, with an ``is_matched`` flag and their ``touched`` partitions."""
    partition = main.partition_key().alias("partition")
    # Flag rows this run has already updated, so a restart does not rewrite them unchanged.
    is_current = (
        F.col("updated_ingestion_at").eqNullSafe(now) & F.lit(distinct_hashes)
    ).alias("is_current")
    stored = _with_match_columns(
        stored.filter(match_key(keys).isNotNull()), keys, is_stored=True
    )
    versions = stored.select(
        *_MERGE_KEY_COLUMNS, "is_stored", "row_hash", partition, is_current
    )
    if hot_key_digests := _find_hot_key_digests(versions):
        # All of a key's hashes in a partition equal the new hash if and only if the min and max do.
        is_hot_key = F.expr(_MERGE_KEY_HASH).isin(hot_key_digests)
        hash_bounds = versions.filter(is_hot_key).groupBy(
            *_MERGE_KEY_COLUMNS, "is_stored", "partition", "is_current"
        )
        hash_bounds = hash_bounds.agg(
            F.expr("explode(array(min(row_hash), max(row_hash))) AS row_hash")
        )
        versions = versions.filter(~is_hot_key).unionByName(hash_bounds)

    rows = batch.select(
        *_MERGE_KEY_COLUMNS, *_MERGE_ORDER_COLUMNS, partition
    ).unionByName(versions, allowMissingColumns=True)
    changed_keys = (
        _with_latest_staged_value(
            rows, _MERGE_KEY_COLUMNS, "struct(row_hash, partition)"
        )
        .filter(
            "if(is_stored, new.row_hash != row_hash OR (revised AND NOT is_current), is_last)"
        )
        .selectExpr(
            *_MERGE_KEY_COLUMNS,
            "is_stored AS is_matched",
            "array(partition, new.partition) AS touched",
        )
    )
    return materialize(changed_keys.distinct(), "effects")


def merge_into(
    main: Table,
    accepted: DataFrame,
    now: datetime,
    keys: KeySpec = LOAD_KEYS,
    *,
    distinct_hashes: bool = False,
) -> None:
    """Upsert a validated batch into a stored table, rewriting only the partitions that change.

    A key can be stored under any creation time, so the key columns of the batch's sources are scanned
    once. Payloads are read and written only in partitions where a row is added, moved out or updated.
    An insert-only batch is appended, and an exact replay writes nothing. Set ``distinct_hashes`` only
    if each hash uniquely identifies a row, e.g. because it covers both values and position.
    """
    batch = _with_match_columns(
        with_typed_columns(accepted).select(_VALUE_COLUMNS), keys, is_stored=False
    )
    if not main.create().is_written():
        main.replace(
            _merge_stored_rows(
                main,
                main.read(),
                batch,
                estimate_size_bytes(accepted, _ROW_BYTES),
                now,
                keys,
            ),
            in_ranges=True,
        )
        return

    changed_keys = _find_changed_keys(
        main, main.of_sources(accepted), batch, now, keys, distinct_hashes
    )
    affected_partitions = (
        changed_keys.selectExpr("explode(touched) AS partition", "is_matched")
        .distinct()
        .collect()
    )
    if not affected_partitions:
        return
    join_keys = changed_keys.select(F.struct(*_MERGE_KEY_COLUMNS).alias("claim")).hint(
        "merge"
    )
    upserts = prefilter_by_hash(batch, changed_keys.select(_MERGE_KEY_COLUMNS)).join(
        join_keys, F.struct(*_MERGE_KEY_COLUMNS) == F.col("claim"), "left_semi"
    )
    batch_bytes = estimate_size_bytes(accepted, _ROW_BYTES)
    if any(row.is_matched for row in affected_partitions):
        partitions = sorted({row.partition for row in affected_partitions})
        main.rewrite(
            _merge_stored_rows(
                main, main.read(partitions), upserts, batch_bytes, now, keys
            ),
            partitions,
            in_ranges=True,
        )
    else:
        main.append(
            _merge_stored_rows(main, main.no_rows(), upserts, batch_bytes, now, keys),
            in_ranges=True,
        )


def get_rows_written_at(main: DataFrame, now: datetime) -> DataFrame:
    """Return the rows inserted or updated by the run at ``now``."""
    return main.filter(is_written_at(now))


def is_written_at(now: datetime) -> Column:
    return (F.col("ingested_at") == now) | (F.col("updated_ingestion_at") == now)
