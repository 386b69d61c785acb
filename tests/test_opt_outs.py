"""Test opt-out tracing against a Python reference and a worked example. All phone numbers and files are synthetic."""

from collections import Counter
from html.parser import HTMLParser

from adsift.functions.markup import extract_texts_and_comments
from adsift.plans.opt_outs import trace_opt_outs
from tests.brute_force import files, pages, phones
from tests.odd_rows import (
    SITE,
    START,
    make_fetch_row,
    timestamp_at_minute,
    record,
    workbook,
)
from tests.support import assert_same_rows, collect_rows

SCHEMA = "source string, source_id bigint, phone_key string, mentions bigint, requested_at timestamp, after_request boolean"


def extract_page_texts(html):
    tree = pages.TreeBuilder()
    comments = []
    comment_parser = HTMLParser()
    comment_parser.handle_comment = comments.append
    for parser in (tree, comment_parser):
        parser.feed(html or "")
        parser.close()
    return [node.text for node in tree.root.walk() if node.text] + comments


def iter_source_texts(tables):
    for row in set(tables["ad_records"]):
        yield "record", row.record_id, row.scraped_at, [row.number]
    for row in set(tables["page_fetches"]):
        yield "page", row.fetch_id, row.fetched_at, extract_page_texts(row.html)
    for row in tables["feed_files"]:
        items = files.parse_feed_items(
            row.file_text, row.feed_format
        ) + files.salvage_items(row.file_text, row.feed_format)
        yield "feed", row.feed_id, row.written_at, [item[3] for item in items]
    for row in tables["workbooks"]:
        cells = files.read_sheet_cells(row.file_bytes) or {}
        texts = [
            text
            for (row_no, column), (text, _) in cells.items()
            if row_no > 1 and (1, column) in cells
        ]
        yield "workbook", row.workbook_id, row.modified_at, texts


def test_findings_match_brute_force_search(spark, tables):
    requests = sorted(
        tables["opt_outs"], key=lambda row: row.requested_at, reverse=True
    )
    opt_out_times = {
        key: row.requested_at for row in requests for key in phones.keys(row.phone)
    }

    def find_opted_out_keys(source, text):
        numeric_matches = {
            key
            for key in opt_out_times
            if source == "workbook" and text == key.lstrip("0")
        }
        return opt_out_times.keys() & phones.keys(text) | numeric_matches

    expected = [
        (
            source,
            source_id,
            key,
            mentions,
            opt_out_times[key],
            source_time > opt_out_times[key],
        )
        for source, source_id, source_time, texts in iter_source_texts(tables)
        for key, mentions in Counter(
            key for text in texts for key in find_opted_out_keys(source, text)
        ).items()
    ]
    assert expected
    assert_same_rows(trace_opt_outs(spark, str(tables)), expected, SCHEMA)


def test_text_extraction_decodes_entities_and_ignores_attributes():
    html = '<!DOCTYPE html><title>a&amp;</title><a href="no">b&#49;<!-- c --><SCRIPT>d&amp;<p></script>e<?f><a x="no'
    assert sorted(extract_texts_and_comments(html)) == [
        "<!-- c -->",
        "<?f>",
        "a&",
        "b1",
        "d&amp;<p>",
        "e",
    ]


def test_trace_opt_outs_end_to_end(spark, new_tables, output):
    body = '<a href="tel:0001234567">000 123&#160;45&#54;7</a><!-- 0001234567 -->'
    body += "<script>0001234567</script>000<b>1234567"
    sheet = workbook(
        ["note", None, "number"],
        ["1234567", "0001234567", "000-123-4567, 0001234567"],
        ["01234567"],
    )
    truncated_json = (
        '[{"number": "0001234567"}, {"name": "0001234567"}, {"number": "0001234567"'
    )
    new_tables.add(
        opt_outs=[
            (1, "(000) 123-4567", timestamp_at_minute(9)),
            (2, "0001234567", timestamp_at_minute(5)),
            (3, "stop", START),
        ],
        ad_records=[record(1, "ad", number="0001234567", at=timestamp_at_minute(5))] * 2
        + [record(2, "x", number="1234567")],
        page_fetches=[make_fetch_row(1, SITE, body, 404, at=timestamp_at_minute(6))] * 2
        + [make_fetch_row(2, SITE)],
        feed_files=[
            (1, "cut.json", "json", START, truncated_json),
            (2, "b.yaml", "yaml", START, "0001234567"),
        ],
        workbooks=[
            (1, "a.xlsx", timestamp_at_minute(7), sheet),
            (2, "b.xlsx", START, b"0001234567"),
        ],
    )
    input_snapshot = {
        file: file.read_bytes()
        for file in new_tables.folder.rglob("*")
        if file.is_file()
    }
    expected = [
        ("record", 1, False),
        ("page", 3, True),
        ("feed", 1, False),
        ("workbook", 2, True),
    ]
    assert_same_rows(
        trace_opt_outs(spark, str(new_tables), str(output)),
        [
            (source, 1, "0001234567", mentions, timestamp_at_minute(5), after_request)
            for source, mentions, after_request in expected
        ],
    )
    assert {row[2] for row in collect_rows(output / "findings")} == {
        "ad",
        SITE,
        "cut.json",
        "a.xlsx",
    }
    assert {row[2:] for row in collect_rows(output / "incomplete")} == {
        ("cut.json", "malformed_document"),
        ("b.yaml", "unknown_format"),
        ("a.xlsx", "cells_without_header"),
        ("b.xlsx", "unreadable"),
    }
    assert_same_rows(output / "unusable_requests", [(3, "stop", START)])
    assert input_snapshot == {
        file: file.read_bytes()
        for file in new_tables.folder.rglob("*")
        if file.is_file()
    }
