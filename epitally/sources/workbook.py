"""Read the first sheet of an .xlsx workbook as rows of text, using only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The ids of the built-in date formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_MAX_COLUMNS = 16_384

# Guard against zip bombs that would exhaust a task's memory. A member never decompresses beyond its declared size.
MAX_MEMBER_BYTES = 1 << 30


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Yield the non-empty rows of the first sheet in workbook order. Missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if any(member.file_size > MAX_MEMBER_BYTES for member in archive.infolist()):
            raise ValueError("workbook too large")
        workbook_part = _related_parts(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _related_parts(archive, workbook_part)
        cell_reader = _CellReader(archive, workbook, parts)
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        for row in _elements(archive, parts[rel_id], "row"):
            values: list[str | None] = []
            for cell in row.iterfind("{*}c"):
                column = _column_index(cell.get("r")) if cell.get("r") else len(values)
                values.extend([None] * (column + 1 - len(values)))
                values[column] = cell_reader.text(cell)
            if any(values):
                yield values


class _CellReader:
    """Converts cells to text using the workbook's shared strings, date styles and date system."""

    def __init__(
        self, archive: zipfile.ZipFile, workbook: Element, parts: dict[str, str]
    ):
        strings = parts.get("sharedStrings")
        styles = parts.get("styles")
        self._strings = (
            [_rich_text(item) for item in _elements(archive, strings, "si")]
            if strings
            else []
        )
        self._date_styles = (
            _date_styles(ElementTree.fromstring(archive.read(styles)))
            if styles
            else set()
        )
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )

    def text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_rich_text, cell.iterfind("{*}is")))
        value = cell.findtext("{*}v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return value.partition("T")[0]
        if cell_type != "n":
            return value
        number = float(value)
        if int(cell.get("s", 0)) in self._date_styles and (
            parsed_date := self._date(number)
        ):
            return parsed_date.isoformat()
        return str(int(Decimal(value))) if number.is_integer() else value

    def _date(self, serial: float) -> date | None:
        # The 1900 date system wrongly treats 1900 as a leap year, which shifts serials after February 1900 by a day.
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return epoch + timedelta(days=serial // 1)
        except OverflowError:
            return None


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that `part` references, keyed by both relationship id and relationship type."""
    folder, name = posixpath.split(part)
    related = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        related[rel.attrib["Id"]] = related[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return related


def _elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _rich_text(item: Element) -> str:
    runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    # Control characters, and underscores that would start an escape sequence, are escaped as _xHHHH_.
    return (
        re.sub("_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = re.sub(_FORMAT_LITERALS, "", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            "d" in code or "y" in code
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_index(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError("cell outside the sheet")
    return number - 1
