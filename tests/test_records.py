"""Test headers, cells, records and hashes against row-by-row reference implementations."""

from collections import Counter

from orderloom.queries import normalizing
from orderloom.schemas import UNIT_KEY
from tests.support import by_hand
from tests.support.by_hand import UNREADABLE, cell_value, dump, get_unit_key
from tests.support.samples import assert_same_rows, select_fields, collect_rows
from tests.support.xlsx_by_hand import column_number


def describe_cell(cell) -> dict:
    value = cell_value(cell)
    if value is None or value is UNREADABLE:
        return {"value_type": "unreadable" if value else "empty", "cell_value": None}
    is_text = isinstance(value, str)
    return {
        "value_type": "text" if is_text else "boolean",
        "cell_value": value if is_text else dump(value),
    }


def test_normalizes_headers(spark, sample):
    expected = [
        dict(
            select_fields(row, *UNIT_KEY),
            column_number=number,
            header_text=cell and cell["v"],
            field_name=name,
            in_payload=in_payload,
        )
        for row in sample["sheet_rows"]
        if row["row_number"] == 1
        for number, (cell, (name, in_payload)) in enumerate(
            zip(row["cells"], by_hand.columns_of(row["cells"])), start=1
        )
    ]
    assert_same_rows(normalizing.normalize_headers(spark, sample.folder), expected)

    header_counts = Counter(row["header_text"] for row in expected).items()
    assert_same_rows(
        normalizing.snake_case_header(spark, sample.folder),
        [
            {
                "header_text": text,
                "column_count": n,
                "base_name": by_hand.base_name(text),
            }
            for text, n in header_counts
        ],
    )
    rows_with_base_name = [
        row | {"base_name": by_hand.base_name(row["header_text"])} for row in expected
    ]
    assert_same_rows(
        normalizing.dedupe_headers(spark, sample.folder),
        [
            select_fields(row, *UNIT_KEY, "column_number", "base_name", "field_name")
            for row in rows_with_base_name
            if row["base_name"] != row["field_name"]
        ],
    )


def test_canonicalizes_cells(spark, sample):
    expected = [
        select_fields(row, *UNIT_KEY, "row_number")
        | {"column_number": number}
        | describe_cell(cell)
        for row in sample["sheet_rows"]
        if row["row_number"] > 1
        for number, cell in enumerate(row["cells"], start=1)
    ]
    assert_same_rows(normalizing.canonical_cells(spark, sample.folder), expected)


def test_reports_values_changed_by_canonicalization(spark, sample):
    cells = (
        cell
        for row in sample["sheet_rows"]
        if row["row_number"] > 1
        for cell in row["cells"]
        if cell
    )
    expected = [
        dict(
            describe_cell({"t": t, "v": v, "raw": raw}),
            cell_tag=t,
            cell_text=v,
            stored_text=raw,
            cell_count=count,
        )
        for (t, v, raw), count in Counter(
            tuple(cell.values()) for cell in cells
        ).items()
    ]
    changed_rows = [row for row in expected if row["cell_value"] != row["cell_text"]]
    assert_same_rows(normalizing.canonical_value(spark, sample.folder), changed_rows)


def test_recovers_error_cells(spark, sample):
    headers = by_hand.extract_headers(sample["sheet_rows"])
    expected = []
    for row in sample["sheet_rows"]:
        names = {
            index: name for index, (name, _) in enumerate(headers[get_unit_key(row)])
        }
        for index, cell in enumerate(row["cells"]):
            if cell and (cell["t"], cell["v"]) == ("string", "#VALUE!"):
                text = cell["v"] if cell["raw"] is None else cell["raw"]
                cell_fields = {
                    "field_name": names.get(index),
                    "cell_text": text,
                    "recovered": text != cell["v"],
                }
                expected.append(
                    select_fields(row, *UNIT_KEY)
                    | {"cell_ref": [index + 1, row["row_number"]]}
                    | cell_fields
                )
    actual = collect_rows(normalizing.recover_error_cells(spark, sample.folder))
    for row in actual:
        row["cell_ref"] = [
            column_number(row["cell_ref"]),
            int("".join(filter(str.isdigit, row["cell_ref"]))),
        ]
    assert_same_rows(actual, expected)


def test_drops_blank_rows_and_attaches_lineage(spark, sample):
    data_rows = [row for row in sample["sheet_rows"] if row["row_number"] > 1]
    non_blank_rows = [
        row for row in data_rows if set(map(cell_value, row["cells"])) - {None}
    ]
    assert_same_rows(
        normalizing.drop_blank_rows(spark, sample.folder),
        [
            select_fields(row, *UNIT_KEY, "row_number")
            | {"cell_count": len(row["cells"])}
            for row in non_blank_rows
        ],
    )
    targets = by_hand.get_target_files(sample["drive_files"])
    assert_same_rows(
        normalizing.attach_lineage(spark, sample.folder),
        [
            dict(
                targets[by_hand.get_file_key(row)],
                sheet_kind=row["sheet_kind"],
                source_row_number=row["row_number"],
            )
            for row in non_blank_rows
            if by_hand.get_file_key(row) in targets
        ],
    )


def test_converts_grid_to_records(spark, sample):
    expected = [
        dict(
            zip(UNIT_KEY, unit_key), source_row_number=number, raw_payload=dump(payload)
        )
        for unit_key, payloads in by_hand.extract_payloads(sample["sheet_rows"]).items()
        for number, payload in (payloads or {}).items()
    ]
    assert_same_rows(normalizing.grid_to_records(spark, sample.folder), expected)


def test_stages_sheet_rows(spark, sample):
    expected = by_hand.stage(
        sample["sheet_rows"], by_hand.get_target_files(sample["drive_files"])
    )
    assert_same_rows(normalizing.stage_sheet_rows(spark, sample.folder), expected)


def test_payload_is_null_only_for_rows_with_unreadable_cells(spark, odd):
    null_payload_rows = collect_rows(
        normalizing.staging_envelope(spark, odd.folder).filter("raw_payload IS NULL")
    )
    row_keys = {
        (row["source_file_id"], row["sheet_kind"], row["source_row_number"])
        for row in null_payload_rows
    }
    assert row_keys == {
        ("Feb", "shipping", 3),
        ("mar", "shipping", 2),
        ("unexported", "order", 3),
    }
