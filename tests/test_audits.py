"""Check audits that are hard to express in SQL against brute-force reference implementations."""

import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

from orderloom.config import SHEET_TITLES
from orderloom.queries import auditing, planning, validating
from orderloom.schemas import FILE_KEY, UNIT_KEY
from tests.support import by_hand
from tests.support.by_hand import get_file_key, group_by, get_unit_key
from tests.support.samples import assert_same_rows, select_fields, collect_rows


def test_required_tabs_reports_exact_and_near_matches(spark, sample):
    tabs = group_by(sample["sheet_tabs"], get_file_key)
    expected = []
    for file_key in by_hand.get_target_files(sample["drive_files"]):
        tabs_by_title = {tab["title"]: tab for tab in tabs[file_key]}
        for kind, title in SHEET_TITLES.items():
            matches = [
                other
                for other in tabs_by_title
                if unicodedata.normalize("NFKC", other).strip() == title
            ]
            near_title = min(matches, default=None)
            details = {
                name: tabs_by_title.get(title, {}).get(name)
                for name in ("sheet_id", "row_count", "column_count")
            }
            status = {
                "sheet_kind": kind,
                "found": title in tabs_by_title,
                "near_title": None if title in tabs_by_title else near_title,
            }
            expected.append(dict(zip(FILE_KEY, file_key)) | status | details)
    assert_same_rows(planning.required_tabs(spark, sample.folder), expected)


def with_expected_hash(row: dict) -> dict:
    payload = by_hand.parse_json(row["raw_payload"])
    is_flat = isinstance(payload, dict) and all(
        isinstance(value, str | bool | None) for value in payload.values()
    )
    expected = by_hand.compute_row_hash(payload, row) if is_flat else None
    return select_fields(row, *UNIT_KEY, "source_row_number", "row_hash") | {
        "expected_hash": expected
    }


def test_staging_row_hashes_match_reference(spark, sample):
    assert_same_rows(
        validating.row_hash(spark, sample.folder),
        list(map(with_expected_hash, sample["staging_rows"])),
    )


def test_row_hash_audit_detects_externally_modified_rows(spark, sample):
    expected = [
        row | {"problem": "mismatch" if row["expected_hash"] else "bad_payload"}
        for row in map(with_expected_hash, sample["main_rows"])
        if row["expected_hash"] != row["row_hash"]
    ]
    assert_same_rows(auditing.row_hash_audit(spark, sample.folder), expected)


def test_stale_rows(spark, sample):
    targets = by_hand.get_target_files(sample["drive_files"])
    payloads = by_hand.extract_payloads(sample["sheet_rows"])
    tab_keys = {
        (*get_file_key(tab), tab["title"])
        for tab in sample["sheet_tabs"]
        if get_file_key(tab) in targets
    }
    get_line_key = itemgetter("source", "sheet_kind", "order_name", "lineitem_id")
    staged_by_key = group_by(
        map(by_hand.with_texts, by_hand.stage(sample["sheet_rows"], targets)),
        get_line_key,
    )
    expected = []
    for row in sample["main_rows"]:
        matching_file_ids = {
            other["source_file_id"]
            for other in staged_by_key[get_line_key(row)]
            if None not in get_line_key(row)
        }
        tab_exists = (
            *get_file_key(row),
            SHEET_TITLES.get(row["sheet_kind"]),
        ) in tab_keys
        is_auditable = tab_exists and payloads[get_unit_key(row)] is not None
        if is_auditable and row["source_file_id"] not in matching_file_ids:
            columns = [
                *UNIT_KEY,
                "source_row_number",
                "order_name",
                "lineitem_id",
                "row_hash",
            ]
            expected.append(
                select_fields(row, *columns)
                | {"found_elsewhere": bool(matching_file_ids)}
            )
    assert_same_rows(auditing.stale_main_rows(spark, sample.folder), expected)


def test_header_drift(spark, sample):
    targets = by_hand.get_target_files(sample["drive_files"])
    header_history = defaultdict(list)
    expected = []
    for (source, file_id, kind), columns in by_hand.extract_headers(
        sample["sheet_rows"]
    ).items():
        field_names = {name for name, is_used in columns if is_used}
        if field_names and (source, file_id) in targets:
            header_history[source, kind].append(
                (targets[source, file_id]["source_yyyymm"], file_id, field_names)
            )
    for (source, kind), tabs in header_history.items():
        for (_, previous_file_id, previous_fields), (
            month,
            file_id,
            current_fields,
        ) in pairwise(sorted(tabs)):
            base_row = dict(
                zip(UNIT_KEY, (source, file_id, kind)),
                source_yyyymm=month,
                previous_file_id=previous_file_id,
            )
            expected += [
                base_row
                | {
                    "field_name": name,
                    "change_type": "added" if name in current_fields else "removed",
                }
                for name in previous_fields ^ current_fields
            ]
    assert_same_rows(auditing.header_drift(spark, sample.folder), expected)


def test_column_type_profile(spark, sample):
    headers = by_hand.extract_headers(sample["sheet_rows"])
    counts_by_field = defaultdict(lambda: defaultdict(Counter))
    for row in sample["sheet_rows"]:
        for cell, (name, is_used) in zip(row["cells"], headers[get_unit_key(row)]):
            if (
                is_used
                and row["row_number"] > 1
                and by_hand.cell_value(cell) is not None
            ):
                counts_by_field[row["source"], row["sheet_kind"], name][
                    cell["t"] or "other"
                ][row["source_file_id"]] += 1
    expected = [
        dict(
            zip(("source", "sheet_kind", "field_name"), field_key),
            cell_tag=tag,
            cell_count=counts_by_file.total(),
            file_count=len(counts_by_file),
            cell_share=counts_by_file.total()
            / sum(other.total() for other in counts_by_tag.values()),
            is_dominant=tag
            == min(
                counts_by_tag, key=lambda other: (-counts_by_tag[other].total(), other)
            ),
        )
        for field_key, counts_by_tag in counts_by_field.items()
        for tag, counts_by_file in counts_by_tag.items()
    ]
    assert_same_rows(auditing.column_type_profile(spark, sample.folder), expected)


def test_reports_are_sorted(spark, odd):
    for query, sort_key in [
        (
            auditing.manifest_status_summary,
            itemgetter("source", "sheet_kind", "status"),
        ),
        (
            auditing.manifest_errors,
            itemgetter("source", "source_yyyymm", "sheet_kind", "source_file_name"),
        ),
        (
            auditing.main_counts_by_month,
            itemgetter("source", "source_yyyymm", "sheet_kind"),
        ),
        (
            validating.staging_row_counts,
            itemgetter("source_yyyymm", "source_file_name", "sheet_kind"),
        ),
        (
            validating.key_issue_report,
            lambda row: (*get_unit_key(row), row["issue_type"], -row["row_count"]),
        ),
    ]:
        actual = list(map(sort_key, collect_rows(query(spark, odd.folder))))
        assert actual == sorted(actual)
