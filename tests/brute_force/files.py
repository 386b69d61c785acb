"""Reference readers for workbooks (using the XML DOM) and feed files (using standard library parsers)."""

import csv
import io
import json
import re
import zipfile
from string import ascii_uppercase, digits
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force import phones

FIELDS = ("link", "name", "category", "number")
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


def inner_text(node):
    return "".join(
        child.data if hasattr(child, "data") else inner_text(child)
        for child in node.childNodes
    )


def read_sheet_cells(content):
    """Return the first sheet as ``{(row, column): (text, is_numeric)}``, or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagNameNS("*", tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(node, tag):
        text = "".join(map(inner_text, node.getElementsByTagNameNS("*", tag)))
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part = next(
        node.getAttribute("Target")
        for node in relationships
        if node.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells, row_no = {}, 0
    for row in find_elements(part[1:] if part.startswith("/") else f"xl/{part}", "row"):
        row_no = int(row.getAttribute("r") or row_no + 1)
        column_no = 0
        for cell in row.getElementsByTagNameNS("*", "c"):
            address = cell.getAttribute("r")
            cell_type = cell.getAttribute("t")
            value = extract_text(cell, "v")
            column_no = (
                COLUMN_LETTERS.index(address.rstrip(digits)) + 1
                if address
                else column_no + 1
            )
            text_by_type = {
                "inlineStr": extract_text(cell, "t"),
                "b": "TRUE" if value == "1" else "FALSE",
                "e": "",
            }
            if text := (
                shared_strings[int(value)]
                if cell_type == "s"
                else text_by_type.get(cell_type, value)
            ):
                cells[row_no, column_no] = text, cell_type in ("", "n")
    return cells


def header(cells):
    return {
        column: text for (row, column), (text, _) in sorted(cells.items()) if row == 1
    }


def get_data_rows(cells):
    """Return each data row as ``{header: (text, is_numeric)}``. Duplicate headers use the leftmost column."""
    last_row = max((row for row, _ in cells), default=1)
    columns = list(reversed(header(cells).items()))
    return [
        {name: cells.get((row, column), (None, False)) for column, name in columns}
        for row in range(2, last_row + 1)
    ]


def get_sheet_ads(cells):
    return [
        tuple(row.get(name, [None])[0] for name in FIELDS)
        for row in get_data_rows(cells)
    ]


def is_usable(cells):
    return cells is not None and "number" in header(cells).values()


def get_cleaned_rows(workbook):
    cells = read_sheet_cells(workbook.file_bytes)
    ads = get_sheet_ads(cells) if is_usable(cells) else []
    rows = [(*ad, phone or None) for ad in ads for phone in phones.pieces(ad[3])]
    return [
        (workbook.workbook_id, row_index, *row) for row_index, row in enumerate(rows)
    ]


def get_latest_usable_workbooks(workbooks):
    """Return the latest usable workbook for each file path."""
    oldest_first = sorted(
        workbooks, key=lambda workbook: (workbook.modified_at, workbook.workbook_id)
    )
    return {
        book.file_path: book
        for book in oldest_first
        if is_usable(read_sheet_cells(book.file_bytes))
    }.values()


def try_parse(text, feed_format):
    try:
        return (
            minidom.parseString(text).documentElement
            if feed_format == "xml"
            else json.loads(text)
        )
    except (ValueError, ExpatError):
        return None


def parse_json_item(item):
    return tuple(
        item.get(name) if isinstance(item.get(name), str) else None for name in FIELDS
    )


def parse_xml_item(item):
    return tuple(
        next((inner_text(node) for node in item.getElementsByTagName(name)), "") or None
        for name in FIELDS
    )


def parse_csv_records(text):
    start, in_quotes = 0, False
    for position, character in enumerate(text):
        in_quotes ^= character == '"'
        if character == "\n" and not in_quotes:
            yield next(
                csv.reader(io.StringIO(text[start : position + 1], newline=""))
            ) or [""]
            start = position + 1


def parse_feed_items(text, feed_format):
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    if feed_format == "csv":
        names, *records = list(parse_csv_records(text)) or [[]]
        valid_records = [
            dict(zip(names, record))
            for record in records
            if len(record) == len(names) and record != names
        ]
        return [
            tuple(record.get(name) or None for name in FIELDS)
            for record in valid_records
        ]
    if feed_format == "xml":
        root = try_parse(text, "xml")
        return (
            [
                parse_xml_item(node)
                for node in root.childNodes
                if node.nodeName == "item"
            ]
            if root
            else []
        )
    values = {
        "jsonlines": [try_parse(line, "json") for line in text.split("\n")],
        "json": try_parse(text, "json"),
    }
    return [
        parse_json_item(item)
        for item in values.get(feed_format) or []
        if isinstance(item, dict)
    ]


def find_json_spans(text):
    depth = 0
    start = 0
    in_string = False
    escaped = False
    for position, character in enumerate(text):
        if in_string:
            in_string = escaped or character != '"'
            escaped = not escaped and character == "\\"
        elif character == '"':
            in_string = True
        elif character == "{":
            depth, start = depth + 1, start if depth else position
        elif character == "}" and depth:
            depth -= 1
            if not depth:
                yield text[start : position + 1]
    if depth:
        yield from find_json_spans(text[start + 1 :])


def salvage_items(text, feed_format):
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    if feed_format not in ("json", "xml") or try_parse(text, feed_format) is not None:
        return []
    spans = (
        find_json_spans(text)
        if feed_format == "json"
        else re.findall("(?s)(?=(<item>.*?</item>))", text)
    )
    items = [try_parse(span, feed_format) for span in spans]
    return [
        parse_json_item(item) if feed_format == "json" else parse_xml_item(item)
        for item in items
        if item is not None
    ]


def read_feed_folder(folder, feed_format):
    return [
        item
        for file in folder.rglob("part-*")
        for item in parse_feed_items(file.read_bytes().decode(), feed_format)
    ]


def get_sheet_texts(cells):
    """Return the header and data rows as tuples of cell text."""
    last_row = max(row for row, _ in cells)
    last_column = max(header(cells))
    return [
        tuple(
            cells.get((row, column), [None])[0] for column in range(1, last_column + 1)
        )
        for row in range(1, last_row + 1)
    ]


def read_workbook_folder(folder):
    return {
        file: get_sheet_texts(read_sheet_cells(file.read_bytes()))
        for file in sorted(folder.rglob("*"))
        if file.is_file()
    }
