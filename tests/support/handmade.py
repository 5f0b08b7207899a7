"""A small dataset of edge cases. All data, including the malformed text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from orderloom import schemas
from orderloom.config import SHEET_TITLES, SPREADSHEET_MIME_TYPE
from tests.support import by_hand
from tests.support import xlsx_builder as xlsx
from tests.support.by_hand import dump

# The second shop's name is unsafe in paths, in SQL and in JSON.
SHOP = "north"
ODD_SHOP = " _店/a=b%20\"'\\ "
EXPORTER = "exporter"
JUNE = datetime(2026, 6, 2, tzinfo=UTC)
DAY = timedelta(days=1)
FULFILLMENT_DATE_FIELD = "lineitem_last_successful_fulfillment_date"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CELLS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in ("t", "v", "raw")]))


def _table(
    rows: list[dict], names: list[str] | None = None, **types: pa.DataType
) -> pa.Table:
    def infer_type(name: str) -> pa.DataType:
        if name.endswith(("_at", "_time")):
            return _TIMESTAMP_TYPE
        return (
            pa.int64()
            if name.endswith(("_number", "_count", "sheet_id"))
            else pa.string()
        )

    return pa.Table.from_pylist(
        rows, pa.schema([(n, types.get(n) or infer_type(n)) for n in names or rows[0]])
    )


def cell(value):
    """Build a string cell from text, or a typed cell from ``(tag, text)`` or ``(tag, text, raw)``."""
    parts = ("string", value) if isinstance(value, str) else value
    return parts and dict(zip(("t", "v", "raw"), (*parts, None)))


def _make_file_row(
    file_id,
    name,
    source=SHOP,
    time=JUNE,
    mime_type=SPREADSHEET_MIME_TYPE,
    trashed=False,
):
    name = f"monthly_order_{name}" if name[0].isdigit() else name
    values = (file_id, source, name, mime_type, time, trashed)
    return dict(
        zip(
            ("file_id", "source", "file_name", "mime_type", "modified_time", "trashed"),
            values,
        )
    )


FILES = [
    _make_file_row("jan", "202601", time=JUNE + timedelta(microseconds=120)),
    *[_make_file_row("feb", "202602")] * 3,
    _make_file_row("Feb", "202602"),
    _make_file_row("mar", "202603"),
    _make_file_row("may", "202605"),
    _make_file_row("old", "202204"),
    _make_file_row("m13", "202513"),
    _make_file_row("wide", "２０２６０４"),
    _make_file_row("tabless", "202511"),
    _make_file_row("refused", "202510"),
    _make_file_row("unexported", "202509"),
    _make_file_row("odd", "202601", ODD_SHOP, JUNE + 40 * DAY),
    _make_file_row("copy", "202601_作業用"),
    _make_file_row("newline", "202604\n"),
    _make_file_row("upper", "Monthly_Order_2026041_202603"),
    _make_file_row("csv", "202604", mime_type="text/csv"),
    _make_file_row("binned", "202512", trashed=True),
]

_KEY_HEADERS = ["Order Name", " LINEITEM-id "]
_TEXT_WITH_ESCAPES = '\x1b\\u001B\n".'
_TRUE_CELL = ("bool", "true")
_LONG_ID_CELL = ("string", "#VALUE!", " 16729635193057")
_ZONED_TIME_CELL = ("datetime", "2026-03-08T02:30:00.5+09:00")


def _make_order_grid(*order_numbers):
    return [_KEY_HEADERS, *[[f"#{number}", ("int", "1")] for number in order_numbers]]


# Rows of each tab, starting at row 1; ``None`` marks a missing row.
GRIDS = {
    ("jan", "order"): [
        [
            *_KEY_HEADERS,
            "Created At",
            "a",
            "a",
            "a_2",
            "注文",
            None,
            "Source",
            "Raw Payload",
            "İK",
            "Row Hash",
            "Gift",
        ],
        [
            "#1",
            ("float", "1.0"),
            _ZONED_TIME_CELL,
            "x",
            ("other", "lost"),
            "z",
            "\u3000全角\xa0",
            "",
            "s",
            "p",
            _TEXT_WITH_ESCAPES,
        ],
        [" ", (None, None), None],
        None,
        [
            "#2",
            _LONG_ID_CELL,
            ("date", "2026-01-02"),
            ("decimal", "1200"),
            "",
            ("float", "1.0E-5"),
        ],
        [
            "#3",
            ("int", "+007"),
            "#VALUE!",
            "true",
            "",
            "😀",
            "a\u2028b",
            *[None] * 5,
            _TRUE_CELL,
            ("other", "extra"),
        ],
    ],
    ("jan", "shipping"): [_KEY_HEADERS],
    ("jan", "cancel"): [
        [*_KEY_HEADERS, "Updated At"],
        *[["#1", "1", _ZONED_TIME_CELL]] * 2,
        ["#2", "1", "2026/01/05"],
    ],
    ("jan", "expired"): [
        [*_KEY_HEADERS, "Updated At"],
        ["#1", "1", "2026-1-5 1:02:03"],
        ["#1", "1", "2026-01-05 01:02:03"],
        ["#2", "1", ("date", "2026-01-05")],
    ],
    ("feb", "order"): _make_order_grid(1, 10, 11),
    ("feb", "shipping"): [*_make_order_grid(1, 1, 2), ["", "1"], [None, "1"]],
    ("feb", "cancel"): [None, ["#1", "1"]],
    ("feb", "expired"): [[], [], ["beyond the header"]],
    ("Feb", "order"): _make_order_grid(1, 12),
    ("Feb", "shipping"): [*_make_order_grid(1), ["#2", ("int", "1.5")]],
    ("mar", "order"): _make_order_grid(11, 20),
    ("mar", "shipping"): [
        [*_KEY_HEADERS, "Note"],
        ["#1", "1", ("datetime", "2026-02-30T00:00:00")],
    ],
    ("may", "order"): [*_make_order_grid(20, 30), ["#31", "1", ("other", "09:00:00")]],
    ("old", "order"): _make_order_grid(*range(40, 50)),
    ("m13", "order"): _make_order_grid(*range(40, 50)),
    ("wide", "order"): _make_order_grid(30),
    ("copy", "order"): _make_order_grid(*range(40, 51)),
    ("refused", "order"): _make_order_grid(60),
    ("unexported", "order"): [*_make_order_grid(1), ["#61", (None, "untagged")]],
    ("odd", "order"): _make_order_grid(1, 2),
}


def _get_source(file_id):
    return ODD_SHOP if file_id == "odd" else SHOP


def _make_sheet_rows():
    return [
        dict(
            zip(schemas.UNIT_KEY, (_get_source(file_id), file_id, kind)),
            row_number=row_number,
            cells=list(map(cell, row)),
        )
        for (file_id, kind), rows in GRIDS.items()
        for row_number, row in enumerate(rows, start=1)
        if row is not None
    ]


def _make_sheet_tabs():
    titles = {file_id: list(SHEET_TITLES.values()) for file_id, _ in GRIDS}
    titles["may"] = ["注文", "注文 ", "ｷｬﾝｾﾙ", " キャンセル\u3000", "メモ"]
    titles["refused"] = ["注文"]
    return [
        dict(source=_get_source(file_id), source_file_id=file_id, title=title)
        | dict(sheet_id=i or None, row_count=9, column_count=None)
        for file_id, file_titles in titles.items()
        for i, title in enumerate(file_titles)
    ]


def staged(file_id, month, kind, row_number, payload, source=SHOP, **overrides):
    """Build a staging row. ``payload`` is raw text, or a dict that uses short aliases for the key fields."""
    if isinstance(payload, dict):
        aliases = {
            "o": "order_name",
            "l": "lineitem_id",
            "u": "updated_at",
            "c": "created_at",
            "sku": "lineitem_sku",
        }
        payload = dump(
            {
                aliases.get(name, name): value
                for name, value in ({"l": "1"} | payload).items()
            }
        )
    values = (
        payload,
        source,
        kind,
        file_id,
        f"monthly_order_{month}",
        month,
        row_number,
        JUNE,
        "",
        JUNE,
        None,
    )
    row = dict(zip(schemas.STAGING.names, values)) | overrides
    parsed = by_hand.parse_json(payload)
    return row | {
        "row_hash": row["row_hash"]
        or by_hand.compute_row_hash(parsed if isinstance(parsed, dict) else {}, row)
    }


T1 = "2026-01-05 01:02:03"
T2 = "2026-02-04 01:02:03"
T3 = "2026-03-31 23:59:59"

STAGED_ROWS = [
    staged(
        "a",
        "202601",
        "order",
        2,
        {"o": "#1", "c": T1, "sku": "A"},
        drive_modified_time=JUNE + DAY,
    ),
    staged("a", "202601", "order", 3, {"o": "#2", "c": T3, "sku": {"code": "A"}}),
    staged(
        "a", "202601", "order", 5, {"o": "#90", "l": 7, "c": "2026-01-05", "sku": "[A]"}
    ),
    staged(
        "b",
        "202602",
        "order",
        2,
        {"o": "#1", "c": T1, "sku": "B", "gift": True},
        drive_modified_time=None,
    ),
    staged("b", "202602", "order", 3, {"o": "#90", "l": "7", "sku": "B"}),
    staged(
        "B",
        "202602",
        "order",
        2,
        ' {"order_name" : "#1",\n"lineitem_id":"1", "\\u6ce8":"\\u001B\\/"}',
    ),
    # Different rows with the same hash: only the first row in each consecutive run causes a change.
    *[
        staged(
            f"h{i}",
            "202603",
            "order",
            2,
            {"o": "#echo", "sku": f"S{i}"},
            row_hash=digest,
        )
        for i, digest in enumerate("xyxx")
    ],
    *[
        staged(
            f"k{i}", "202603", "order", 2, {"o": "#same", "sku": f"S{i}"}, row_hash="z"
        )
        for i in range(2)
    ],
    *[staged("twice", "202603", "order", 2, {"o": "#5"})] * 2,
    staged("blank", "202603", "order", 2, {"o": ""}),
    staged("blank", "202603", "order", 3, {"o": None}),
    staged("blank", "202603", "order", 4, None),
    staged(
        "blank", "202603", "order", 5, '{"order_name":"#6","lineitem_id":"1"} trailing'
    ),
    staged("blank", "202603", "order", 6, '[{"order_name":"#6"}]'),
    staged(
        "a",
        "202601",
        "shipping",
        2,
        {"o": "#1", FULFILLMENT_DATE_FIELD: T2, "shipping_lines_ids": "9"},
    ),
    staged(
        "b",
        "202602",
        "shipping",
        2,
        {"o": "#1", FULFILLMENT_DATE_FIELD: "2026-02-04 01:02:04"},
    ),
    staged("b", "202602", "shipping", 3, {"o": "#2", FULFILLMENT_DATE_FIELD: T1}),
    staged("a", "202601", "cancel", 2, {"o": "#1", "u": T1, "cancelled_at": T1}),
    staged("a", "202601", "cancel", 3, {"o": "#1", "u": T1, "cancelled_at": "soon"}),
    staged("b", "202602", "cancel", 2, {"o": "#1", "u": T1, "cancelled_at": T2}),
    staged(
        "b",
        "202602",
        "cancel",
        3,
        {"o": "#1", "u": "2026-01-05T01:02:03", "cancelled_at": T1},
    ),
    staged("a", "202601", "expired", 2, {"o": "#1", "u": "2026-1-5 1:2:3"}),
    staged("a", "202601", "expired", 3, {"o": "#1", "u": T1}),
    staged("a", "202601", "expired", 4, {"o": "#1", "u": "2026-02-30 00:00:00"}),
    staged("b", "202602", "expired", 4, {"o": "#1", "u": "2026-02-30 00:00:00"}),
    staged("odd", "202601", "order", 2, {"o": "#1", "c": T2, "sku": "A"}, ODD_SHOP),
    staged("jan", "202601", "returns", 2, {"o": "#1", "sku": "A"}, ""),
]


_EDGE_CASE_FIELDS = {
    "source": "shadowed",
    "": "x",
    "a b": "",
    "a": "\x0b",
    "😀": None,
    "ｱ": True,
}


def _make_sale_payload(
    order_name,
    lineitem_id,
    created_at,
    sku,
    price="100",
    quantity="1",
    subtotal="100",
    **overrides,
):
    sale_fields = {
        "lineitem_price": price,
        "lineitem_quantity": quantity,
        "subtotal": subtotal,
        "currency": "JPY",
    }
    return (
        {
            "o": order_name,
            "l": lineitem_id,
            "c": created_at,
            "sku": sku,
            "customer_id": "c1",
        }
        | sale_fields
        | overrides
    )


def _make_main_rows():
    rows = [
        STAGED_ROWS[1],
        staged("a", "202601", "order", 2, {"o": "#1", "c": T1, "sku": "A"}),
        staged(
            "jan",
            "202601",
            "order",
            2,
            _make_sale_payload("#1", "1", "2025-11-30 23:59:59", "A", note="old"),
        ),
        staged("k9", "202603", "order", 2, {"o": "#same", "sku": "kept"}, row_hash="z"),
        staged(
            "k9",
            "202603",
            "order",
            2,
            {"o": "#same", "sku": "replaced"},
            ingested_at=JUNE - DAY,
        ),
        *[
            staged(
                "feb",
                "202602",
                "order",
                4,
                _make_sale_payload("#12", "1", T2, "a", "12.5", "2", "25.00"),
            )
        ]
        * 2,
        staged(
            "feb",
            "202602",
            "order",
            5,
            _make_sale_payload("#13", "1", T2, "B", "1.2E+3", currency=None),
        ),
        staged(
            "feb",
            "202602",
            "order",
            6,
            _make_sale_payload("#14", "1", T3, "B", "999999999999.99", "-999999"),
        ),
        staged(
            "m13",
            "202513",
            "order",
            7,
            _make_sale_payload("#14", "2", T3, None, subtotal="7", customer_id=None),
        ),
        staged(
            "wide",
            "２０２６０４",
            "order",
            2,
            _make_sale_payload("#15", "1", None, "B", shipping_lines_codes="air"),
        ),
        staged("mar", "202603", "order", 8, _make_sale_payload(None, "1", T3, "B")),
        *[
            staged(
                "mar",
                "202603",
                "order",
                10 + 10 * order + line,
                _make_sale_payload(f"#b{order}", f"{line}", T1, f"K{line}"),
            )
            for order, line_count in enumerate([10, 10, 9, 2])
            for line in range(line_count)
        ],
        staged("jan", "202601", "shipping", 2, {"o": "#1", FULFILLMENT_DATE_FIELD: T1}),
        staged(
            "Feb", "202602", "shipping", 2, {"o": "#12", FULFILLMENT_DATE_FIELD: T1}
        ),
        *[
            staged(
                "mar",
                "202603",
                "shipping",
                2 + order,
                {"o": f"#b{order}", FULFILLMENT_DATE_FIELD: time},
            )
            for order, time in enumerate([T1, T2, T3, "?"])
        ],
        staged(
            "a",
            "202601",
            "cancel",
            2,
            {"o": "#1", "u": T1, "cancelled_at": T1},
            drive_modified_time=None,
        ),
        staged("a", "202601", "cancel", 7, {"o": "#1", "u": T1, "cancelled_at": T1}),
        staged("a", "202601", "cancel", 8, {"o": "#1", "u": T1, "cancelled_at": T1}),
        staged("gone", "202601", "cancel", 2, {"o": "#1", "l": "nine"}),
        staged("a", "202601", "expired", 4, {"o": "#1", "u": "2026-02-30 00:00:00"}),
        staged("binned", "202512", "expired", 2, {"o": "#13", "u": T2}),
        staged("jan", "202601", "expired", 2, None, ODD_SHOP),
        staged("odd", "202601", "order", 2, {"o": "#1"} | _EDGE_CASE_FIELDS, ODD_SHOP),
        staged(
            "odd",
            "202601",
            "order",
            3,
            '{ "order_name": "#7", "lineitem_id": "1" }',
            ODD_SHOP,
        ),
        staged("odd", "202601", "order", 4, {"o": "#8", "count": 1}, ODD_SHOP),
        staged("odd", "202601", "order", 5, "{}", ODD_SHOP),
        staged(
            "odd", "202601", "order", 6, '{"a":"1","a":"2","source":null}', ODD_SHOP
        ),
        staged("w1", "202601", "order", 2, {"o": "#1"}, EXPORTER),
    ]
    return [by_hand.typed(row) for row in rows]


def _make_manifest():
    def make_entry(
        file_id,
        kind,
        status="success",
        modified_time=JUNE + DAY,
        loaded_at=JUNE + DAY,
        source=SHOP,
        **overrides,
    ):
        unit = dict(
            zip(schemas.UNIT_KEY, (source, file_id, kind)),
            source_file_name="as it was",
            source_yyyymm="202601",
        )
        state = dict(
            drive_modified_time=modified_time,
            status=status,
            row_count=2,
            last_ingested_at=loaded_at,
        )
        return (
            unit
            | state
            | dict(created_manifest_at=JUNE - DAY, updated_manifest_at=loaded_at)
            | overrides
        )

    return [
        make_entry(
            "jan", "order", modified_time=JUNE, sheet_title="by hand", sheet_id=4
        ),
        make_entry("jan", "shipping", "SUCCESS", row_count=None, last_ingested_at=None),
        make_entry("jan", "cancel", modified_time=None),
        *[make_entry("feb", "order"), make_entry("feb", "order", "running")] * 2,
        make_entry("feb", "shipping", modified_time=JUNE - DAY, row_count=8),
        make_entry("mar", "order", "error", loaded_at=JUNE, error_message="earlier"),
        make_entry(
            "mar",
            "order",
            modified_time=JUNE,
            last_ingested_at=JUNE - timedelta(milliseconds=1),
        ),
        make_entry("mar", "cancel"),
        make_entry("mar", "cancel", modified_time=JUNE - DAY),
        make_entry("may", "cancel", "error", error_message="never cleared"),
        make_entry("refused", "order"),
        make_entry("unexported", "shipping"),
        make_entry("gone", "cancel"),
        make_entry("binned", "expired"),
        make_entry("copy", "order"),
        make_entry("jan", "expired", source=ODD_SHOP),
        make_entry("w1", "shipping", source=EXPORTER),
        make_entry("w3", "order", source=EXPORTER),
    ]


def _make_file_polls():
    polls = [
        ("jan", "202601", "2026-06-01T15:00:00Z", 1),
        ("jan", "202601", "2026-06-02T00:00:00.000+09:00", 2),
        ("feb", "202601", "2026-06-05T00:00:00Z", 2),
        ("jan", "202601", "2026-06-01T14:59:59.999999Z", 0),
        ("jan", "202601", "2026-06-03T19:00:00-05:00", 3),
        ("mar", "202603", "2026-06-01T00:00:00Z", 3),
        ("jan", "202601", "2026-06-01T15:00:00Z", 3),
        ("jan", "202601", "2026-06-01T15:00:00Z", 20),
        ("jan", "202601", "2026-06-01T15:00:00Z", 20),
        ("feb", "202602", "2026-06-05T00:00:00Z", 4),
        ("feb", "202602_old", "2026-06-09T00:00:00Z", 9),
        ("may", "202605", "2026-06-05T00:00:00", 4),
        ("may", "202605", "2026-13-05T00:00:00Z", 4),
        ("odd", "202601", "2026-06-05T00:00:00Z", 4),
        ("deleted", "202601", "2026-06-05T00:00:00Z", 4),
    ]
    return [
        _make_file_row(file_id, name, _get_source(file_id), time)
        | {"polled_at": JUNE + days * DAY}
        for file_id, name, time, days in polls
    ]


def _make_value_grids():
    responses = [
        json.dumps(
            {
                "values": [
                    ["Total", "", "Total"],
                    [],
                    ["1,200", " ", "TRUE"],
                    [" "],
                    ["x"],
                ]
            },
            indent=1,
        ),
        '{"range":"A1"}',
        '{"values":null}',
        '{"values":[]}',
        '{"values":[[]]}',
        '{"values":[["a"],["b"',
        '{"values":[["a"]]} and more',
        '{"values":["a"]}',
        '{"values":[["a"],null]}',
        '{"values":""}',
        '{"values":{"a":[]}}',
        '[{"values":[["a"]]}]',
        "null",
        "",
        None,
    ]
    unit_keys = [
        (SHOP, file_id, kind)
        for file_id in ("jan", "feb", "mar", "copy")
        for kind in SHEET_TITLES
    ]
    return [
        dict(zip(schemas.UNIT_KEY, key), response=text)
        for key, text in zip(unit_keys, [*responses, responses[0]])
    ]


def to_json_line(row: dict, **overrides) -> str:
    timestamps = {
        name: by_hand.format_iso(value)
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    payload = {"raw_payload": by_hand.parse_json(row["raw_payload"])}
    return json.dumps(row | timestamps | payload | overrides, ensure_ascii=False)


def _make_staging_lines():
    valid_line, base_row = to_json_line(STAGED_ROWS[0]), staged(
        "spare", "202604", "order", 2, {"o": "#1"}
    )
    invalid_lines = [
        valid_line[:-9],
        valid_line + valid_line,
        f"[{valid_line}]",
        "\t",
        valid_line.replace('"', "'"),
        to_json_line(
            {name: value for name, value in base_row.items() if name != "source"}
        ),
        *[
            to_json_line(base_row, source_row_number=number)
            for number in ("2", 2.0, True, 2**63)
        ],
        *[
            to_json_line(base_row, source_yyyymm=month)
            for month in (None, 202604, ["202604"])
        ],
        *[
            to_json_line(base_row, drive_modified_time=time)
            for time in ("yesterday", "2026-06-01T00:00:00", "", 0)
        ],
        to_json_line(base_row, extra=None),
    ]
    files = {
        "_first 1+1%.jsonl.gz": [
            valid_line,
            "",
            "  ",
            to_json_line(STAGED_ROWS[2], ingested_at="2026-06-01T09:00:00.5+09:00"),
        ],
        "注文/"
        * 40: [
            to_json_line(
                STAGED_ROWS[3],
                raw_payload={
                    "order_name": "#1",
                    "note": "a\u2028\x1f",
                    "lineitem_id": "1",
                },
            )
        ],
        "same unit": [to_json_line(STAGED_ROWS[1]).replace(", ", ",\r ")],
        "no objects": [
            to_json_line(base_row, raw_payload=value)
            for value in (None, '{"a":1}', [1, {"b": 2, "a": 1}], {})
        ],
        "blank": [""],
        **{
            f"fault {index}": [to_json_line(STAGED_ROWS[4]), line]
            for index, line in enumerate(invalid_lines)
        },
    }
    return [
        {"jsonl_name": name, "line_number": line_number, "line_text": text}
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def _make_workbooks():
    shared_strings = (
        "<si><r><t>Order </t></r><r><rPr><b/></rPr><t>Name</t></r></si><si><t>Lineitem ID</t></si>"
        '<si><t xml:space="preserve"> 東京 </t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si><si><t/></si>'
    )
    orders_xml = xlsx.build_sheet_xml(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="str"><f>X</f><v>Created At</v></c><c r="AB1" t="s"><v>2</v></c></row>'
        f'<row r="2"><c r="A2" t="inlineStr"><is><t>#1</t></is></c><c r="B2"><v>1</v></c>'
        f'<c r="C2" s="{xlsx.CUSTOM_DATE}"><v>44712.75162037037</v></c><c t="b"><v>1</v></c>'
        f'<c r="F2" s="{xlsx.YEN}"><v>1.5E3</v></c><c r="AB2" t="e"><v>#N/A</v></c><c r="AC2" s="1"/></row>'
        '<row r="3"><c r="A3" s="1"/><c r="B3"><f>X</f><v/></c></row>'
        f'<row r="7"><c r="A7" t="s"><v>2</v></c><c r="B7" s="{xlsx.DATE}"><v>16729635193057</v></c>'
        f'<c r="C7" s="{xlsx.JAPANESE_DATE}"><v>59.999999999</v></c><c r="D7" s="{xlsx.DATE}"><v>-1.25</v></c>'
        '<c r="E7" t="s"><v>3</v></c></row>',
        "A1:AC7",
    )
    time_only_xml = xlsx.build_text_sheet_xml(["Slot"], ["early"]).replace(
        "</sheetData>",
        f'<row r="3"><c r="A3" s="{xlsx.CLOCK}"><v>0.5</v></c></row></sheetData>',
    )
    text_xml = xlsx.build_text_sheet_xml(["Order Name", "Lineitem ID"], ["#1", "1"])
    tabs = {
        "メモ": xlsx.build_sheet_xml("", "A1"),
        "注文": orders_xml,
        "出荷": text_xml,
        "キャンセル": text_xml[:-9],
        "期限切れ": time_only_xml,
    }
    full_workbook = xlsx.build_workbook(tabs, shared_strings)
    exports = [
        ("w1", "202601", EXPORTER, full_workbook),
        (
            "W1",
            "202601",
            EXPORTER,
            xlsx.build_workbook(
                {
                    "注文": orders_xml,
                    "出荷 ": text_xml,
                    "期限切れ": xlsx.build_sheet_xml(""),
                },
                shared_strings,
                True,
            ),
        ),
        ("w3", "202602", EXPORTER, full_workbook[:-30]),
        ("w4", "202603", EXPORTER, b""),
        ("../w5", "202604", ODD_SHOP, xlsx.build_workbook({"注文": text_xml})),
        ("w6", "202604_確認中", EXPORTER, full_workbook),
    ]
    return [
        _make_file_row(file_id, name, source) | {"content": content}
        for file_id, name, source, content in exports
    ]


def tables() -> dict[str, pa.Table]:
    listing_columns = ["file_id", "source", "file_name", "mime_type", "modified_time"]
    extra_columns = [
        "trashed",
        "url",
        "md5_checksum",
        "sha1_checksum",
        "sha256_checksum",
    ]
    failures = [
        ("refused", "inspect", "拒否😀" * 3000),
        ("unexported", "export", "busy"),
        ("csv", "export", ""),
    ]
    return {
        "drive_files": _table(
            FILES, [*listing_columns, *extra_columns], trashed=pa.bool_()
        ),
        "listing_polls": _table(
            _make_file_polls(),
            [*listing_columns, "polled_at"],
            modified_time=pa.string(),
        ),
        "fetch_failures": _table(
            [dict(zip(("source_file_id", "stage", "message"), row)) for row in failures]
        ),
        "sheet_tabs": _table(_make_sheet_tabs()),
        "sheet_rows": _table(_make_sheet_rows(), cells=_CELLS_TYPE),
        "value_grids": _table(_make_value_grids()),
        "workbook_exports": _table(
            _make_workbooks(),
            [*listing_columns[:3], "modified_time", "content"],
            content=pa.binary(),
        ),
        "staging_lines": _table(_make_staging_lines()),
        "staging_rows": _table(STAGED_ROWS),
        "main_rows": _table(_make_main_rows()),
        "load_manifest": _table(_make_manifest(), schemas.MANIFEST.names),
    }
