"""Pure Python, row-by-row reference implementation of the load, used to verify the Spark jobs."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from decimal import Context, Decimal
from hashlib import sha256
from operator import itemgetter

from orderloom import schemas
from orderloom.config import SHEET_TITLES, SPREADSHEET_MIME_TYPE
from tests.support.samples import select_fields

NOW = datetime(2026, 7, 1, 22, tzinfo=UTC)

get_unit_key = itemgetter(*schemas.UNIT_KEY)
get_file_key = itemgetter(*schemas.FILE_KEY)

# Business key columns per sheet kind, in addition to order_name and lineitem_id; ``None`` is the default entry.
LOAD_KEY_PARTS = {
    "cancel": ["updated_at", "source_row_number"],
    "expired": ["updated_at"],
    None: [],
}
DEFAULT_KEY_PARTS = {"cancel": ["cancelled_at"], "expired": ["updated_at"], None: []}
FALLBACK_KEY_PARTS = {
    "shipping": ["shipping_lines_ids", "source_row_number"],
    "cancel": ["updated_at", "source_row_number"],
    None: ["lineitem_sku", "source_row_number"],
}

UNREADABLE = object()


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def dump(value) -> str:
    return json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), ensure_ascii=False
    ).encode(value)


def _number(text: str) -> str:
    if not re.fullmatch(r"[0-9.eE+-]+", text):
        raise ValueError(text)
    return text


def _format_float(text: str) -> str:
    number = float(_number(text))
    return f"{math.floor(number)}" if number == math.floor(number) else repr(number)


_FORMATTERS = {
    "int": lambda text: f"{int(_number(text))}",
    "float": _format_float,
    "decimal": lambda text: f"{Context(prec=999).normalize(Decimal(_number(text)))}",
    "bool": lambda text: {"true": True, "false": False}[text],
    "date": lambda text: f"{date.fromisoformat(text)}",
    "datetime": lambda text: datetime.fromisoformat(
        f"{text[:10]}T{text[11:]}"
    ).isoformat(" ")[:19],
}


def cell_value(cell):
    """Return the cell's normalized value: a string, a boolean, ``None`` or ``UNREADABLE``."""
    if cell is None or cell["v"] is None:
        return None
    if cell["t"] == "string":
        use_raw = cell["v"] == "#VALUE!" and cell["raw"] is not None
        return cell["raw" if use_raw else "v"].strip() or None
    try:
        return _FORMATTERS[cell["t"]](cell["v"])
    except (LookupError, ValueError, ArithmeticError):
        return UNREADABLE


def base_name(header: str | None) -> str:
    return "_".join(re.findall("[a-z0-9]+", (header or "").lower())) or "unnamed"


def columns_of(header_cells: list) -> list[tuple[str, bool]]:
    """Return each column's field name and whether it is included in the payload."""
    bases = [base_name(cell and cell["v"]) for cell in header_cells]
    names = [
        base + (f"_{bases[: i + 1].count(base)}" if base in bases[:i] else "")
        for i, base in enumerate(bases)
    ]
    return [
        (name, name not in names[i + 1 :] + schemas.STAGING.names[1:])
        for i, name in enumerate(names)
    ]


def extract_headers(grid: list[dict]) -> dict[tuple, list[tuple[str, bool]]]:
    return defaultdict(
        list,
        {
            get_unit_key(row): columns_of(row["cells"])
            for row in grid
            if row["row_number"] == 1
        },
    )


def extract_payloads(grid: list[dict]) -> dict[tuple, dict[int, dict] | None]:
    """Return each unit's payloads keyed by row number, or ``None`` for an unreadable unit."""
    headers = extract_headers(grid)
    payloads_by_unit = defaultdict(dict)
    for row in grid:
        values = dict(enumerate(map(cell_value, row["cells"])))
        if row["row_number"] > 1 and set(values.values()) - {None}:
            columns = enumerate(headers[get_unit_key(row)])
            payloads_by_unit[get_unit_key(row)][row["row_number"]] = {
                name: values.get(i) for i, (name, included) in columns if included
            }
    for unit_key, payloads in payloads_by_unit.items():
        if any(UNREADABLE in payload.values() for payload in payloads.values()):
            payloads_by_unit[unit_key] = None
    return payloads_by_unit


def format_iso(timestamp: datetime | None) -> str | None:
    return (
        timestamp and timestamp.astimezone(UTC).replace(tzinfo=None).isoformat() + "Z"
    )


def instant(text) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo and "T" in text else None


def compute_row_hash(payload: dict, row: dict) -> str:
    lineage = {
        name: str(row[name]).strip() or None for name in schemas.STAGING.names[1:7]
    }
    lineage["drive_modified_time"] = format_iso(row["drive_modified_time"])
    return sha256(dump(payload | lineage).encode()).hexdigest()


def get_target_files(files: list[dict]) -> dict[tuple, dict]:
    return {
        (file["source"], file["file_id"]): {
            "source": file["source"],
            "source_file_id": file["file_id"],
            "source_file_name": file["file_name"],
            "source_yyyymm": file["file_name"][-6:],
            "drive_modified_time": file["modified_time"],
        }
        for file in files
        if not file.get("trashed")
        and file.get("mime_type", SPREADSHEET_MIME_TYPE) == SPREADSHEET_MIME_TYPE
        and file["file_name"][:-6] == "monthly_order_"
        and file["file_name"][-6:].isdecimal()
    }


def build_staging_rows(
    target: dict, sheet_kind: str, payloads: dict[int, dict] | None
) -> list[dict]:
    rows = []
    for row_number, payload in (payloads or {}).items():
        row = target | {
            "sheet_kind": sheet_kind,
            "source_row_number": row_number,
            "raw_payload": dump(payload),
        }
        rows.append(
            row
            | {
                "row_hash": compute_row_hash(payload, row),
                "ingested_at": NOW,
                "updated_ingestion_at": None,
            }
        )
    return rows


def stage(grid: list[dict], targets: dict) -> list[dict]:
    units = extract_payloads(grid).items()
    return [
        row
        for key, payloads in units
        if key[:2] in targets
        for row in build_staging_rows(targets[key[:2]], key[2], payloads)
    ]


def parse_json(text: str | None, **options):
    try:
        return json.loads(text, parse_constant=int, **options)
    except (TypeError, ValueError):
        return None


def extract_fields(payload: str | None) -> dict[str, str | None]:
    parsed = parse_json(payload, parse_int=str, parse_float=str)
    return {
        name: (
            dump(value)
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )
        for name, value in (parsed.items() if isinstance(parsed, dict) else [])
    }


def parse_sheet_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def with_texts(row: dict) -> dict:
    fields = extract_fields(row["raw_payload"])
    return row | {name: fields.get(name) for name in schemas.PROMOTED.names}


def typed(row: dict) -> dict:
    row = with_texts(row)
    return row | {
        name: parse_sheet_time(row[name])
        for name in ("created_at", "updated_at", "cancelled_at")
    }


def get_business_key(row: dict, keys: dict) -> tuple:
    return tuple(
        row[column]
        for column in [
            "order_name",
            "lineitem_id",
            *keys.get(row["sheet_kind"], keys[None]),
        ]
    )


def get_key_error(rows: list[dict], keys: dict = LOAD_KEY_PARTS) -> str | None:
    key_counts = Counter(get_business_key(with_texts(row), keys) for row in rows)
    issue_count = sum(
        (None in key or "" in key) + (count > 1) for key, count in key_counts.items()
    )
    return (
        f"primary key validation failed: {issue_count} issue rows"
        if issue_count
        else None
    )


def filter_accepted_rows(staged: list[dict], keys: dict = LOAD_KEY_PARTS) -> list[dict]:
    return [
        row
        for rows in group_by(staged, get_unit_key).values()
        if not get_key_error(rows, keys)
        for row in rows
    ]


def merge(
    main: list[dict], rows: list[dict], now: datetime = NOW, keys: dict = LOAD_KEY_PARTS
) -> list[dict]:
    def get_merge_key(row):
        return row["source"], row["sheet_kind"], *get_business_key(row, keys)

    rows_by_key = group_by(map(dict, main), get_merge_key)
    for row in sorted(
        map(typed, rows), key=itemgetter(*schemas.LOAD_ORDER, "row_hash")
    ):
        existing_rows = rows_by_key[get_merge_key(row)]
        if not existing_rows or None in get_merge_key(row):
            existing_rows.append(
                row | {"ingested_at": now, "updated_ingestion_at": None}
            )
            continue
        for match in existing_rows:
            if match["row_hash"] != row["row_hash"]:
                match.update(
                    row, ingested_at=match["ingested_at"], updated_ingestion_at=now
                )
    return [row for existing_rows in rows_by_key.values() for row in existing_rows]


def filter_written_rows(main: list[dict]) -> list[dict]:
    return [
        row for row in main if NOW in (row["ingested_at"], row["updated_ingestion_at"])
    ]


def update_manifest(
    manifest: list[dict], outcomes: list[dict], now: datetime = NOW
) -> list[dict]:
    rows_by_unit = group_by(map(dict, manifest), get_unit_key)
    for outcome in outcomes:
        unit_rows = rows_by_unit[get_unit_key(outcome)]
        if not unit_rows:
            unit_rows.append(
                dict.fromkeys(schemas.MANIFEST.names) | {"created_manifest_at": now}
            )
        for row in unit_rows:
            row.update(
                select_fields(
                    outcome, *schemas.UNIT_KEY, *schemas.FILE_DETAILS, "error_message"
                )
            )
            row.update(status="error", updated_manifest_at=now)
            if outcome["error_message"] is None:
                row.update(
                    status="success",
                    row_count=outcome["row_count"],
                    last_ingested_at=now,
                )
    return [row for unit_rows in rows_by_unit.values() for row in unit_rows]


def expected_staged_outcomes(staged: list[dict]) -> list[dict]:
    return [
        select_fields(rows[0], *schemas.UNIT_KEY)
        | {
            name: max({row[name] for row in rows} - {None}, default=None)
            for name in schemas.FILE_DETAILS
        }
        | {"row_count": len(rows), "error_message": get_key_error(rows)}
        for rows in group_by(staged, get_unit_key).values()
    ]


def _is_current(unit_rows: list[dict], modified_time: datetime) -> bool:
    """Return whether all of a unit's latest manifest rows record a successful load of this file version or a newer one."""
    latest_rows = [
        row
        for row in unit_rows
        if row["updated_manifest_at"]
        == max(r["updated_manifest_at"] for r in unit_rows)
    ]
    return bool(latest_rows) and all(
        row["status"] == "success"
        and row["drive_modified_time"]
        and row["drive_modified_time"] >= modified_time
        for row in latest_rows
    )


class IngestionRun:
    """A simulated ingestion run, exposing its ``report`` and the resulting ``main`` and ``manifest`` tables."""

    def __init__(
        self,
        targets,
        tabs,
        grid,
        failures,
        main,
        manifest,
        *,
        now=NOW,
        full=False,
        check_keys=True,
    ):
        broken_by_tab = {
            (*get_file_key(tab), tab["title"]): tab.get("broken") for tab in tabs
        }
        fetch_errors = {
            (row["source_file_id"], row["stage"]): row["message"] for row in failures
        }
        manifest_by_unit = group_by(manifest, get_unit_key)
        payloads = extract_payloads(grid)
        self.report, self.staged = [], []
        for target in targets:
            file_id = target["source_file_id"]
            for sheet_kind, title in SHEET_TITLES.items():
                unit_key = (*get_file_key(target), sheet_kind)
                outcome = "ERROR"
                error = None
                rows = None
                if (file_id, "inspect") in fetch_errors:
                    error = (
                        "failed to inspect spreadsheet: "
                        + fetch_errors[file_id, "inspect"]
                    )
                elif (*unit_key[:2], title) not in broken_by_tab:
                    outcome = "MISS"
                elif not full and _is_current(
                    manifest_by_unit[unit_key], target["drive_modified_time"]
                ):
                    outcome = "SKIP"
                elif (file_id, "export") in fetch_errors:
                    error = (
                        "failed to export spreadsheet: "
                        + fetch_errors[file_id, "export"]
                    )
                elif payloads[unit_key] is None or broken_by_tab[*unit_key[:2], title]:
                    error = "unreadable cell"
                else:
                    rows = build_staging_rows(target, sheet_kind, payloads[unit_key])
                    error = get_key_error(rows) if check_keys else None
                    if not error:
                        outcome = "OK" if check_keys else "DRY"
                        self.staged += rows
                row_count = len(rows) if outcome in ("OK", "DRY") else None
                result = {
                    "outcome": outcome,
                    "row_count": row_count,
                    "error_message": error and error[:8000],
                }
                self.report.append(target | {"sheet_kind": sheet_kind} | result)
        self.main = merge(main, self.staged, now)
        self.manifest = update_manifest(
            manifest,
            [row for row in self.report if row["outcome"] in ("OK", "ERROR")],
            now,
        )


def simulate_daily_run(sample, months=("", "\U0010ffff"), **overrides) -> IngestionRun:
    targets = get_target_files(sample["drive_files"]).values()
    defaults = {
        "targets": [
            target
            for target in targets
            if months[0] <= target["source_yyyymm"] <= months[1]
        ],
        "tabs": sample["sheet_tabs"],
        "grid": sample["sheet_rows"],
        "failures": sample["fetch_failures"],
        "main": sample["main_rows"],
        "manifest": sample["load_manifest"],
    }
    return IngestionRun(**defaults | overrides)


def parse_line(text: str) -> dict | None:
    """Parse a JSON line into a staging row, or return ``None`` if it is malformed or violates the schema."""
    parsed = parse_json(text)
    if not isinstance(parsed, dict) or set(parsed) - set(schemas.STAGING.names):
        return None
    row = {
        "raw_payload": (
            None if parsed.get("raw_payload") is None else dump(parsed["raw_payload"])
        )
    }
    for field in schemas.STAGING.fields[1:]:
        value = parsed.get(field.name)
        row[field.name] = {
            "string": value if type(value) is str else None,
            "bigint": (
                value if type(value) is int and -(2**63) <= value < 2**63 else None
            ),
            "timestamp": instant(value),
        }[field.dataType.simpleString()]
        if row[field.name] is None and (value is not None or not field.nullable):
            return None
    return row


def load_lines(lines: list[dict]) -> list[dict]:
    lines_by_file = group_by(
        (line for line in lines if line["line_text"].strip(" ")),
        itemgetter("jsonl_name"),
    )
    parsed_files = [
        [parse_line(line["line_text"]) for line in file_lines]
        for file_lines in lines_by_file.values()
    ]
    return [row for rows in parsed_files if None not in rows for row in rows]
