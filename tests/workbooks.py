"""Build small .xlsx files for the tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_XMLNS_ATTRIBUTES = f'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NS}"'

DATE_STYLE = 1
CUSTOM_DATE_STYLE = 2
DAYS_STYLE = 3


def text_cell(text: str, place: str = "") -> str:
    ref_attr = f' r="{place}"' if place else ""
    return f'<c{ref_attr} t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def text_row(*texts: str) -> str:
    return "".join(map(text_cell, texts))


def _links(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def workbook(*rows: str, shared: str = "", properties: str = "") -> bytes:
    """Build a workbook whose first sheet (stored as sheet2.xml) contains `rows`, each a string of cell XML."""

    def build_sheet_xml(*sheet_rows: str) -> str:
        return f"<worksheet {_XMLNS_ATTRIBUTES}><sheetData>{''.join(f'<row>{row}</row>' for row in sheet_rows)}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_XMLNS_ATTRIBUTES}><workbookPr {properties}/><sheets>
            <sheet name="Tests" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(text_row("notes")),
        "xl/worksheets/sheet2.xml": build_sheet_xml(*rows),
        "xl/sharedStrings.xml": f"<sst {_XMLNS_ATTRIBUTES}>{shared}</sst>",
        "xl/styles.xml": f"""<styleSheet {_XMLNS_ATTRIBUTES}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def table_workbook(header: list[str], records: list[dict]) -> bytes:
    """Build a workbook of text cells with a header row and one row per record, in header column order."""
    return workbook(
        text_row(*header),
        *(text_row(*(record.get(name) or "" for name in header)) for record in records),
    )
