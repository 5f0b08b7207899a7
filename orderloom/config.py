"""Naming conventions and business keys for order spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# The four tabs of an order spreadsheet: sheet kind and exact tab title.
SHEET_TITLES = {
    "order": "注文",
    "shipping": "出荷",
    "cancel": "キャンセル",
    "expired": "期限切れ",
}

# The full file name pattern (capturing the month) and MIME type of an order spreadsheet.
FILE_NAME_PATTERN = r"monthly_order_(\p{Nd}{6})"
SPREADSHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"

# Error messages recorded in the manifest, and their maximum stored length in code points.
INSPECT_FAILED = "failed to inspect spreadsheet: "
EXPORT_FAILED = "failed to export spreadsheet: "
READ_FAILED = "failed to read tab: "
UNREADABLE_CELL = "unreadable cell"
KEY_ISSUES = "primary key validation failed: %d issue rows"
MAX_ERROR_LENGTH = 8000


@dataclass(frozen=True)
class Conventions:
    """Naming conventions for shops' files, tabs and columns.

    ``name_pattern`` is a Java regular expression that must match the entire file name; its first
    group captures the month label. ``header_aliases`` maps a stripped header, such as ``注文番号``, to
    its canonical header.
    """

    name_pattern: str = FILE_NAME_PATTERN
    mime_type: str = SPREADSHEET_MIME_TYPE
    titles: Mapping[str, str] = field(default_factory=lambda: dict(SHEET_TITLES))
    header_aliases: Mapping[str, str] = field(default_factory=dict)


DEFAULT_CONVENTIONS = Conventions()

LINE_FIELDS = ("order_name", "lineitem_id")


@dataclass(frozen=True)
class KeySpec:
    """The business key of each sheet kind: order and line item, plus the columns specified here.

    Each extra column is a typed column of the main table or ``source_row_number``. Kinds missing
    from ``by_kind`` use ``otherwise``. Keys are validated as strings but matched on parsed timestamps.
    With ``strict``, the parsed values are validated too, so a tab with an unparsable key timestamp is
    rejected rather than reinserted on every reload.
    """

    by_kind: Mapping[str, tuple[str, ...]]
    otherwise: tuple[str, ...] = ()
    strict: bool = False

    @property
    def parts(self) -> tuple[str, ...]:
        """The distinct key columns across all sheet kinds."""
        extra_cols = [
            name
            for key_cols in (*self.by_kind.values(), self.otherwise)
            for name in key_cols
        ]
        return tuple(dict.fromkeys([*LINE_FIELDS, *extra_cols]))


# Natural keys: events on the same order line are distinguished by timestamp.
DEFAULT_KEYS = KeySpec({"cancel": ("cancelled_at",), "expired": ("updated_at",)})

# Wider keys for tabs with duplicate natural keys. They include the source row number, so a row that
# moves within its tab is reinserted and its old copy remains.
FALLBACK_KEYS = KeySpec(
    {
        "shipping": ("shipping_lines_ids", "source_row_number"),
        "cancel": ("updated_at", "source_row_number"),
    },
    otherwise=("lineitem_sku", "source_row_number"),
)

# Keys used by the jobs. A line can have two refunds with the same timestamp, so cancellations use the fallback key.
LOAD_KEYS = KeySpec({**DEFAULT_KEYS.by_kind, "cancel": FALLBACK_KEYS.by_kind["cancel"]})
