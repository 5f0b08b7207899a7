"""Test the set-based upsert against a row-by-row reference implementation."""

import random
from collections import Counter

import pytest

from orderloom import schemas, skew
from orderloom.operators.merge import merge_into, deduplicate_batch
from orderloom.operators.validation import filter_valid_units
from orderloom.queries import merging
from orderloom.sources.tables import MONTHLY, Table
from tests.support import by_hand
from tests.support.by_hand import (
    DEFAULT_KEY_PARTS,
    FALLBACK_KEY_PARTS,
    LOAD_KEY_PARTS,
    NOW,
)
from tests.support.handmade import T1, T2, T3, staged
from tests.support.samples import assert_same_rows


def expected_merged_rows(sample, keys, *kinds):
    batch = [
        row for row in sample["staging_rows"] if not kinds or row["sheet_kind"] in kinds
    ]
    return by_hand.merge(
        sample["main_rows"], by_hand.filter_accepted_rows(batch, keys), keys=keys
    )


def test_merges_each_sheet_kind_on_its_business_key(spark, sample):
    assert_same_rows(
        merging.merge_staged_batch(spark, sample.folder),
        expected_merged_rows(sample, LOAD_KEY_PARTS),
    )


def test_fallback_keys(spark, sample):
    assert_same_rows(
        merging.merge_fallback_key(spark, sample.folder),
        expected_merged_rows(sample, FALLBACK_KEY_PARTS),
    )


def test_merges_cancellations_on_default_timestamp_key(spark, sample):
    expected = [
        row
        for row in expected_merged_rows(sample, DEFAULT_KEY_PARTS, "cancel")
        if row["sheet_kind"] == "cancel"
    ]
    assert_same_rows(merging.merge_cancel_default_key(spark, sample.folder), expected)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (merging.merge_order_shipping, ["order", "shipping"]),
        (merging.merge_cancel, ["cancel"]),
        (merging.merge_expired, ["expired"]),
    ],
)
def test_rows_written_per_kind(spark, odd, query, kinds):
    assert_same_rows(
        query(spark, odd.folder),
        by_hand.filter_written_rows(
            expected_merged_rows(odd, DEFAULT_KEY_PARTS, *kinds)
        ),
    )


def test_rows_move_between_date_partitions(spark, sample):
    def count_by_date(rows):
        return Counter(row["created_at"] and row["created_at"].date() for row in rows)

    merged_rows = expected_merged_rows(sample, LOAD_KEY_PARTS)
    before = count_by_date(sample["main_rows"])
    after = count_by_date(merged_rows)
    written = count_by_date(by_hand.filter_written_rows(merged_rows))
    expected = [
        {
            "created_date": day,
            "rows_before": before[day],
            "rows_after": after[day],
            "written_rows": written[day],
        }
        for day in before | after
    ]
    assert_same_rows(merging.merge_partition_moves(spark, sample.folder), expected)


def test_outcomes_are_upserted_into_the_manifest(spark, sample):
    expected = by_hand.update_manifest(
        sample["load_manifest"],
        by_hand.expected_staged_outcomes(sample["staging_rows"]),
    )
    assert_same_rows(merging.record_staged_outcomes(spark, sample.folder), expected)


@pytest.mark.parametrize(
    ("query", "status"),
    [(merging.manifest_success, "success"), (merging.manifest_error, "error")],
)
def test_manifest_rows_by_status(spark, odd, query, status):
    manifest = by_hand.update_manifest(
        odd["load_manifest"], by_hand.expected_staged_outcomes(odd["staging_rows"])
    )
    expected = [
        row
        for row in manifest
        if (row["status"], row["updated_manifest_at"]) == (status, NOW)
    ]
    assert_same_rows(query(spark, odd.folder), expected)


@pytest.mark.parametrize(
    ("hashes", "winner", "revised"),
    [("aab", "f2", True), ("abb", "f1", True), ("aaa", "f0", False)],
)
def test_deduplication_keeps_row_with_latest_hash_change_per_key(
    spark, hashes, winner, revised
):
    batch = [
        staged(f"f{index}", "202601", "order", 2, {"o": "#1"}, row_hash=row_hash)
        for index, row_hash in enumerate(hashes)
    ]
    batch.append(staged("f3", "202601", "order", 2, {"o": "#2"}, row_hash="a"))
    deduplicated_df = deduplicate_batch(
        spark.createDataFrame(batch, schemas.STAGING)
    ).select("order_name", "source_file_id", "revised")
    assert sorted(deduplicated_df.collect()) == [
        ("#1", winner, revised),
        ("#2", "f3", False),
    ]


def generate_random_rows(rng: random.Random, num_files: int) -> list[dict]:
    """Generate rows with low-cardinality keys and hashes so that every type of collision occurs often."""
    rows = []
    for file_index in range(num_files):
        month = rng.choice(["202601", "202602"])
        kind = rng.choice(["order", "shipping", "cancel", "expired"])
        for row_number in range(2, rng.randint(3, 5)):
            payload = {
                "o": f"#{rng.randrange(60)}",
                "u": rng.choice([T1, T2, "?"]),
                "c": rng.choice([T1, T3, None]),
            }
            rows.append(
                staged(
                    f"f{file_index}",
                    month,
                    kind,
                    row_number,
                    payload,
                    row_hash=rng.choice("aab"),
                )
            )
    return rows


@pytest.mark.parametrize(
    ("partitions", "broadcast_bytes"), [(1, skew.MAX_BROADCAST_BYTES), (7, 0)]
)
def test_random_batch_merge_matches_row_by_row_upsert(
    spark, tmp_path, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(partitions)
    existing_rows = list(map(by_hand.typed, generate_random_rows(rng, 200)))
    batch = generate_random_rows(rng, 500)
    main_table = Table(spark, tmp_path, schemas.MAIN, MONTHLY).replace(
        spark.createDataFrame(existing_rows, schemas.MAIN)
    )
    merge_into(
        main_table,
        filter_valid_units(
            spark.createDataFrame(batch, schemas.STAGING).repartition(partitions)
        ),
        NOW,
    )
    assert_same_rows(
        main_table.read(),
        by_hand.merge(existing_rows, by_hand.filter_accepted_rows(batch)),
    )
