"""Test exporting and loading staged rows as JSON Lines."""

from pathlib import Path

import pytest

from orderloom import Dataset, Warehouse, schemas
from orderloom.plans.staged import load_jsonl
from orderloom.queries import storing
from orderloom.schemas import UNIT_KEY
from orderloom.sources import jsonl
from tests.support import by_hand
from tests.support.by_hand import NOW
from tests.support.handmade import staged
from tests.support.samples import assert_same_rows, select_fields, collect_rows


def test_export(spark, sample):
    expected = []
    for row in sample["staging_rows"]:
        payload = by_hand.parse_json(row["raw_payload"])
        timestamp_columns = (
            "drive_modified_time",
            "ingested_at",
            "updated_ingestion_at",
        )
        timestamps = {name: by_hand.format_iso(row[name]) for name in timestamp_columns}
        exported_fields = {
            "modified_text": timestamps["drive_modified_time"],
            "ingested_text": timestamps["ingested_at"],
            "payload_members": len(payload) if isinstance(payload, dict) else None,
            "line_text": by_hand.dump(row | timestamps | {"raw_payload": payload}),
        }
        expected.append(
            select_fields(row, *UNIT_KEY, "source_row_number", "row_hash")
            | exported_fields
        )
    assert_same_rows(storing.sink_staging_jsonl(spark, sample.folder), expected)


def test_load(spark, sample):
    assert_same_rows(
        storing.load_staging_jsonl(spark, sample.folder),
        by_hand.load_lines(sample["staging_lines"]),
    )


def test_load_and_merge(spark, sample):
    accepted = by_hand.filter_accepted_rows(by_hand.load_lines(sample["staging_lines"]))
    expected = by_hand.filter_written_rows(by_hand.merge(sample["main_rows"], accepted))
    assert_same_rows(storing.jsonl_to_main(spark, sample.folder), expected)


def test_new_batch_overwrites_staging(spark, odd):
    staged_count = sum(
        row["row_count"]
        for row in collect_rows(storing.replace_staging(spark, odd.folder))
    )
    assert staged_count == len(by_hand.load_lines(odd["staging_lines"]))


def test_invalid_multipart_file_is_rejected_entirely(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(jsonl, "_LINES_PER_PART", 1)
    assert jsonl.land_lines(
        Dataset(spark, odd.folder)["staging_lines"], tmp_path
    ) == len(odd["staging_lines"])
    loaded = jsonl.load_lines(jsonl.read_lines(spark, tmp_path))
    assert_same_rows(loaded.rows, by_hand.load_lines(odd["staging_lines"]))
    reasons = {row.jsonl_name: row.reason for row in loaded.rejected.collect()}
    assert reasons["fault 0"] == "not one JSON object"
    assert reasons["fault 5"] == "required member source is missing"
    assert reasons["fault 6"] == "member source_row_number is no valid bigint"


def export_rows(spark, rows, folder) -> Path:
    """Export rows to multiple part files, keeping each tab's lines contiguous, and return the path of a copy."""
    df = spark.createDataFrame(rows, schemas.STAGING).repartitionByRange(
        3, "source_file_id", "source_row_number"
    )
    jsonl.export_staged(df, folder / "sent")
    # Omit the local file system's checksum files, as a real transfer would.
    for path in Path(jsonl.exported_lines_path(folder / "sent")).rglob("part-*"):
        dest_path = folder / "received" / path.relative_to(folder / "sent/lines")
        dest_path.parent.mkdir(parents=True, exist_ok=True)
        dest_path.write_bytes(path.read_bytes())
    return folder / "received"


# Synthetic corruptions to apply to a JSON Lines file.
CORRUPTION_CASES = {
    "cut": lambda lines: b"".join(lines)[:-20],
    "lost": lambda lines: b"",
    "one line in another's place": lambda lines: b"".join([lines[1], *lines[1:]]),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_tab_spanning_multiple_files_loads_atomically(spark, tmp_path, damage):
    sizes = {"a": 2, "b": 26, "c": 2}
    rows = [
        staged(file, "202601", "order", n, {"o": f"{file}{n}"})
        for file, size in sizes.items()
        for n in range(size)
    ]
    folder = export_rows(spark, rows, tmp_path)
    (middle_part,) = folder.glob("part-00001-*")
    middle_part.write_bytes(
        CORRUPTION_CASES[damage](middle_part.read_bytes().splitlines(keepends=True))
    )

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    outcomes = {
        row.source_file_id: row.outcome
        for row in load_jsonl(warehouse, folder, NOW).collect()
    }
    assert outcomes == {"a": "loaded", "b": "incomplete", "c": "loaded"}
    assert {row.order_name for row in warehouse.main.read().collect()} == {
        "a0",
        "a1",
        "c0",
        "c1",
    }
    manifest = {
        row.source_file_id: (row.status, row.row_count)
        for row in warehouse.manifest.read().collect()
    }
    assert manifest == {"a": ("success", 2), "b": ("error", None), "c": ("success", 2)}


def test_round_trip_preserves_numeric_literals(spark, tmp_path):
    payloads = [
        '{"a":12345678901234567890.12,"b":12345678.50,"c":[1e3],"lineitem_id":16729635193057.0}',
        "1.50",
        "[0.10]",
    ]
    rows = [
        staged("a", "202601", "order", number, payload)
        for number, payload in enumerate(payloads)
    ]
    assert_same_rows(
        jsonl.load_folder(spark, export_rows(spark, rows, tmp_path)).rows, rows
    )


def test_batch_and_streaming_reject_same_files_and_preserve_long_names(spark, tmp_path):
    folder = export_rows(spark, [staged("a", "202601", "order", 2, {})], tmp_path)
    valid_line = jsonl.read_lines(spark, folder).first().line_text
    # Synthetic corruption: an embedded byte order mark and trailing JSON array fragments.
    texts = {
        "sound": valid_line,
        "marked": f"\ufeff{valid_line}",
        "注文" * 40: f"{valid_line},{valid_line}]",
        "junk": f"{valid_line},null] junk",
    }
    lines_df = spark.createDataFrame(
        [(name, 1, text) for name, text in texts.items()], schemas.JSON_LINES
    )
    jsonl.land_lines(lines_df, tmp_path / "landed")
    for rejected_df in (
        jsonl.load_folder(spark, tmp_path / "landed").rejected,
        jsonl.validate_lines(lines_df).filter("verdict = 'bad'"),
    ):
        assert {row.jsonl_name for row in rejected_df.collect()} == set(texts) - {
            "sound"
        }
