"""DOM-based reference XLSX parser, used to verify the streaming scans."""

import re
from datetime import datetime, timedelta
from io import BytesIO
from xml.dom.minidom import parseString
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from orderloom.config import SHEET_TITLES

SHEET_KINDS_BY_TITLE = {title: kind for kind, title in SHEET_TITLES.items()}


def _find_elements(node, tag_name):
    return node.getElementsByTagName(tag_name)


def _extract_text(nodes) -> str:
    return "".join(
        child.data
        for node in nodes
        if node.parentNode.tagName != "rPh"
        for child in node.childNodes
    )


def column_number(cell_ref: str) -> int:
    letters = re.match("[A-Z]*", cell_ref)[0]
    return letters and column_number(letters[:-1]) * 26 + ord(letters[-1]) - 64 or 0


def _parse_cell_value(
    cell_type: str, text: str, is_date_format: bool, epoch: datetime
) -> tuple[str, str] | None:
    if cell_type in ("s", "str", "e", "inlineStr"):
        return "string", text
    if not text:
        return None
    if cell_type == "b":
        return "bool", ["false", "true"][int(text)]
    if not is_date_format:
        return "int" if text.lstrip("-").isdigit() else "float", text
    serial = float(text)
    if 0 <= serial < 1:
        return "other", text
    days = serial // 1 + (epoch.year == 1899 and 0 < serial < 60)
    try:
        timestamp = epoch + timedelta(days, milliseconds=round(serial % 1 * 86_400_000))
    except OverflowError:
        return "string", text
    return "datetime", timestamp.isoformat(timespec="milliseconds")


class ParsedWorkbooks:
    """The ``catalog``, ``raw_cells`` and typed ``grid`` parsed from a table of workbook exports."""

    def __init__(self, exports: list[dict]):
        self.catalog = []
        self.raw_cells = []
        self.grid = []
        self.tabs = []
        self.failures = []
        for export in exports:
            try:
                self._read(export, ZipFile(BytesIO(export["content"])))
            except BadZipFile:
                self._list(export, 0, None, None, None)
                self.failures.append(
                    {
                        "source_file_id": export["file_id"],
                        "stage": "inspect",
                        "message": "",
                    }
                )

    def _list(self, export, position, title, sheet_id, dimension_match):
        self.catalog.append(
            {
                "source": export["source"],
                "file_id": export["file_id"],
                "tab_position": position,
                "readable": position > 0,
                "title": title,
                "sheet_id": sheet_id,
                "row_count": dimension_match and int(dimension_match[2]),
                "column_count": dimension_match and column_number(dimension_match[1]),
            }
        )

    def _read(self, export, archive):
        def parse_part(name):
            return parseString(
                archive.read(f"xl/{name}")
                if f"xl/{name}" in archive.namelist()
                else "<none/>"
            )

        workbook = parse_part("workbook.xml")
        styles = parse_part("styles.xml")
        relationships = _find_elements(
            parse_part("_rels/workbook.xml.rels"), "Relationship"
        )
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
            for rel in relationships
        }
        self._strings = [
            _extract_text(_find_elements(item, "t"))
            for item in _find_elements(parse_part("sharedStrings.xml"), "si")
        ]
        format_codes = {
            node.getAttribute("numFmtId"): node.getAttribute("formatCode")
            for node in _find_elements(styles, "numFmt")
        }
        format_ids = [
            node.getAttribute("numFmtId")
            for node in _find_elements(_find_elements(styles, "cellXfs")[0], "xf")
        ]
        self._dated = [
            "yy" in format_codes.get(format_id, "") or 14 <= int(format_id) <= 36
            for format_id in format_ids
        ]
        is_1904 = (
            _find_elements(workbook, "workbookPr")[0].getAttribute("date1904") == "1"
        )
        self._epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

        for position, tab in enumerate(_find_elements(workbook, "sheet"), start=1):
            title = tab.getAttribute("name")
            xml = archive.read("xl/" + targets[tab.getAttribute("r:id")])
            dimension_match = re.search(
                r'<dimension ref="(?:\w+:)?([A-Z]+)(\d+)"', xml.decode(errors="replace")
            )
            self._list(
                export,
                position,
                title,
                int(tab.getAttribute("sheetId")),
                dimension_match,
            )
            self.tabs.append(
                {
                    "source": export["source"],
                    "source_file_id": export["file_id"],
                    "title": title,
                }
            )
            try:
                self._read_rows(export, title, _find_elements(parseString(xml), "row"))
            except ExpatError:
                self.tabs[-1]["broken"] = True

    def _read_rows(self, export, title, rows):
        for row in rows:
            cells, column = {}, 0
            for node in _find_elements(row, "c"):
                cell_ref = node.getAttribute("r")
                cell_type = node.getAttribute("t")
                column = column_number(cell_ref) or column + 1
                if not _find_elements(node, "v") + _find_elements(node, "is"):
                    continue
                text = _extract_text(
                    _find_elements(node, "v") + _find_elements(node, "t")
                )
                text = self._strings[int(text)] if cell_type == "s" else text
                if cell_ref:
                    location = {
                        "file_id": export["file_id"],
                        "title": title,
                        "cell_ref": cell_ref,
                    }
                    self.raw_cells.append(location | {"raw_value": text})
                if parsed := _parse_cell_value(
                    cell_type,
                    text,
                    self._dated[int(node.getAttribute("s") or 0)],
                    self._epoch,
                ):
                    cells[column] = {"t": parsed[0], "v": parsed[1], "raw": None}
            if cells and title in SHEET_KINDS_BY_TITLE:
                unit_key = {
                    "source": export["source"],
                    "source_file_id": export["file_id"],
                    "sheet_kind": SHEET_KINDS_BY_TITLE[title],
                }
                row_cells = [
                    cells.get(column_number)
                    for column_number in range(1, max(cells) + 1)
                ]
                self.grid.append(
                    unit_key
                    | {"row_number": int(row.getAttribute("r")), "cells": row_cells}
                )
