"""Tests that streaming jobs match the equivalent batch results after processing all available input."""

from operator import itemgetter

from orderloom.queries import streams
from orderloom.schemas import UNIT_KEY
from tests.support import by_hand
from tests.support.by_hand import simulate_daily_run, group_by
from tests.support.samples import assert_same_rows, select_fields
from tests.support.xlsx_by_hand import ParsedWorkbooks


def expected_final_manifest(sample) -> list[dict]:
    parsed = [
        entry | {"modified_time": by_hand.instant(entry["modified_time"])}
        for entry in sample["listing_polls"]
    ]
    oldest_first = sorted(
        filter(itemgetter("modified_time"), parsed),
        key=itemgetter("modified_time", "file_name"),
    )
    return simulate_daily_run(
        sample, targets=by_hand.get_target_files(oldest_first).values(), failures=[]
    ).manifest


def converted_tabs(sample) -> list[dict]:
    parsed = ParsedWorkbooks(sample["workbook_exports"])
    targets = by_hand.get_target_files(sample["workbook_exports"])
    run = by_hand.IngestionRun(
        targets.values(),
        parsed.tabs,
        parsed.grid,
        parsed.failures,
        [],
        [],
        check_keys=False,
    )
    return [
        select_fields(row, *UNIT_KEY)
        | {
            "outcome": row["outcome"].replace("DRY", "OK"),
            "row_count": row["row_count"] or 0,
        }
        for row in run.report
    ]


def bad_lines(lines: list[dict]) -> list[dict]:
    return [
        line
        for line in lines
        if line["line_text"].strip(" ") and not by_hand.parse_line(line["line_text"])
    ]


def expected_file_validation_results(sample) -> list[dict]:
    results = []
    for file_name, lines in group_by(
        sample["staging_lines"], itemgetter("jsonl_name")
    ).items():
        blank_count = sum(not line["line_text"].strip(" ") for line in lines)
        malformed = [line["line_number"] for line in bad_lines(lines)]
        counts = {
            "good_lines": len(lines) - blank_count - len(malformed),
            "bad_lines": len(malformed),
            "blank_lines": blank_count,
        }
        results.append(
            {
                "jsonl_name": file_name,
                "first_bad_line": min(malformed, default=None),
                "loadable": not malformed,
            }
            | counts
        )
    return results


def test_delta_ingest(spark, sample):
    assert_same_rows(
        streams.stream_delta_ingest(spark, sample.folder),
        expected_final_manifest(sample),
    )


def test_workbook_staging(spark, sample):
    assert_same_rows(
        streams.stream_workbook_staging(spark, sample.folder), converted_tabs(sample)
    )


def test_line_quarantine(spark, sample):
    assert_same_rows(
        streams.stream_jsonl_quarantine(spark, sample.folder),
        expected_file_validation_results(sample),
    )
