"""Builds small XLSX workbooks from literal XML."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style indexes for a cell's ``s`` attribute, and their corresponding number formats.
GENERAL, DATE, CUSTOM_DATE, YEN, CLOCK, JAPANESE_DATE = range(6)
_FORMAT_IDS = [0, 14, 164, 165, 21, 31]
_CUSTOM_FORMATS = {
    164: 'yyyy"年"m"月"d"日" h:mm',
    165: '#,##0" yen";[Red]\\-#,##0" yen"',
}


def build_sheet_xml(rows_xml: str, dimension: str | None = None) -> str:
    dimension_xml = f'<dimension ref="{dimension}"/>' if dimension else ""
    return f'<worksheet xmlns="{SPREADSHEET_NS}">{dimension_xml}<sheetData>{rows_xml}</sheetData></worksheet>'


def build_text_sheet_xml(*rows: list[str]) -> str:
    """Build worksheet XML in which every cell is an inline string."""

    def build_cells_xml(row_number: int, values: list[str]) -> str:
        return "".join(
            f'<c r="{chr(65 + column)}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in enumerate(values)
        )

    return build_sheet_xml(
        "".join(
            f'<row r="{n}">{build_cells_xml(n, values)}</row>'
            for n, values in enumerate(rows, start=1)
        )
    )


def build_workbook(
    tabs: dict[str, str], shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX file from a mapping of titles to sheet XML. Parts are deliberately numbered in reverse tab order."""
    parts = {
        title: f"worksheets/sheet{len(tabs) - index}.xml"
        for index, title in enumerate(tabs)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(t)} sheetId="{i + 11}" r:id="r{i}"/>'
        for i, t in enumerate(tabs)
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{"/xl/" * (i % 2)}{part}"/>'
        for i, part in enumerate(parts.values())
    )
    formats_xml = "".join(
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
        for i, code in _CUSTOM_FORMATS.items()
    )
    styles_xml = "".join(f'<xf numFmtId="{i}"/>' for i in _FORMAT_IDS)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>',
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
            )
        for title, xml in tabs.items():
            archive.writestr(f"xl/{parts[title]}", xml)
    return buffer.getvalue()
