"""Test parsing of workbook cells into strings."""

import pytest

from epitally.sources.workbook import first_sheet_rows
from tests.workbooks import (
    CUSTOM_DATE_STYLE,
    DATE_STYLE,
    DAYS_STYLE,
    text_cell,
    text_row,
    workbook,
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (text_cell(" 007 <é>\n"), " 007 <é>\n"),
        (text_cell("a_x000D_b_x005F_x000D_"), "a\rb_x000D_"),
        ('<c t="s"><v>1</v></c>', "rich text"),
        ('<c t="str"><f>A1</f><v>0042</v></c>', "0042"),
        ("<c><v>1001</v></c>", "1001"),
        ("<c><v>1.0010E3</v></c>", "1001"),
        ("<c><v>123456789012345678</v></c>", "123456789012345678"),
        ("<c><v>0.5</v></c>", "0.5"),
        (f'<c s="{DATE_STYLE}"><v>43891.99</v></c>', "2020-03-01"),
        (f'<c s="{DATE_STYLE}"><v>1</v></c>', "1900-01-01"),
        (f'<c s="{DATE_STYLE}"><v>99999999</v></c>', "99999999"),
        (f'<c s="{CUSTOM_DATE_STYLE}"><v>61</v></c>', "1900-03-01"),
        (f'<c s="{DAYS_STYLE}"><v>61</v></c>', "61"),
        ('<c t="d"><v>2020-03-01T10:00:00</v></c>', "2020-03-01"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="e"><v>#N/A</v></c>', None),
        ("<c/>", None),
    ],
)
def test_parses_cell_as_text(cell, text):
    shared_strings = "<si><t>plain</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>"
    assert list(
        first_sheet_rows(workbook(text_cell("x") + cell, shared=shared_strings))
    ) == [["x", text]]


def test_supports_1904_date_system():
    content = workbook(f'<c s="{DATE_STYLE}"><v>1</v></c>', properties='date1904="1"')
    assert list(first_sheet_rows(content)) == [["1904-01-02"]]


def test_pads_missing_cells_and_skips_empty_rows():
    content = workbook(
        "",
        text_row("", ""),
        text_cell("b", "B3") + text_cell("c") + text_cell("far", "AB3"),
        "<c/>",
    )
    assert list(first_sheet_rows(content)) == [[None, "b", "c", *[None] * 24, "far"]]
