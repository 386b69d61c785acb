"""Small test tables covering edge cases. All names, phone numbers, pages and corrupt files are synthetic."""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from html import escape

START = datetime(2025, 4, 14, 22, tzinfo=UTC)
SITE = "https://ads.example"
PINNED_AD_URL = f"{SITE}/pinned-adv0.html"
SWITCHBOARD_PHONE = "000-000-0100"

TEXTS = [
    *(
        None,
        "",
        " ",
        "\N{NO-BREAK SPACE}",
        "NA",
        "null",
        "=1+1",
        "0001",
        " padded ",
        'a,"b"',
        "<&>]]>",
        "\\",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "bell\x07",
        "_x0041_",
        "_x0041\x0b",
        "#1",
        "{brace}",
        "Əli",
        "house 🏠",
    ),
]
NAMES = [
    *(
        "Marta Lind",
        "Marta Lund",
        "Marta Linda",
        "Mrata Lind",
        "Marta Lin",
        "Marta Linn",
        " Marta Lind\n",
    ),
    *(
        "Marta Li🏠d",
        "Märta Lind",
        "Ma\N{COMBINING DIAERESIS}rta Lind",
        "Anna",
        "Anne",
        "Annas",
    ),
]
PHONE_NUMBER_SAMPLES = [
    "0000000107 or 0000000108 / 12, 0000000107",
    *(
        None,
        "",
        ",",
        "call us",
        "000 12",
        "0" * 16,
        "000-000-0101;000-000-0102",
        "０００１２３４５６７",
    ),
    *(
        "000-000-0101,",
        ",000-000-0102",
        " 0000000103 , (000) 000-0103 ",
        "0000000104,\N{NO-BREAK SPACE}\x1c0000000105",
    ),
    "0000000105,\N{ZERO WIDTH SPACE}0000000106,,x",
]
EDGE_CASE_URLS = [
    *(
        "",
        " ",
        "/relative",
        "mailto:a@ads.example",
        "http://[bad",
        "https:///nohost",
        "https://a b.example/",
    ),
    *(
        "https://notads.example/x",
        "https://ads.example@other.test/",
        "https://guest@M.ads.example:8080/x y",
    ),
    *(
        f" {PINNED_AD_URL}#top\n",
        "HTTPS://ADS.EXAMPLE",
        f"{SITE}/f%c3%bcr?b=2&a&&b=1",
        f"{SITE}/für?a=&b=1&b=2",
        f"{SITE}/5%",
    ),
]


def timestamp_at_minute(minutes):
    return START + timedelta(minutes=minutes)


def anchors(hrefs):
    return "".join(
        f'<li><a class="x title_synopsis_adv" href="{escape(href)}">ad</a>'
        for href in hrefs
    )


def build_listing_html(hrefs, next_href=None, head=""):
    pager = (
        ""
        if next_href is None
        else f'<a href="{next_href}"><span class="pageoff">&raquo;</span></a>'
    )
    return f"<html><head>{head}</head><body><ul>{anchors(hrefs)}</ul>{pager}"


def build_ad_html(name, category, *phone_numbers, similar=()):
    def build_span(attribute, text):
        return "" if text is None else f"<span {attribute}>{escape(text)}</span>"

    seller = build_span("itemprop=name", name) + build_span(
        'style="color: #777"', category
    )
    phones = "".join(
        build_span("itemprop=telephone", number) for number in phone_numbers
    )
    return f"<table><tr><td class=name_adder>{seller}<td>{phones}</table><ul>{anchors(similar)}</ul>"


def make_fetch_row(
    fetch_id,
    url,
    html=None,
    status=200,
    location=None,
    at=START,
    delay=1,
    host="ads.example",
    elapsed=5,
):
    return (
        fetch_id,
        host,
        url,
        html,
        status,
        location,
        elapsed,
        at,
        at + timedelta(minutes=delay),
    )


def record(
    record_id,
    link,
    name="Marta",
    category="(Shop)",
    number=SWITCHBOARD_PHONE,
    at=START,
    run_date=date(2025, 1, 6),
):
    return record_id, run_date, link, name, category, number, at, at


def generate_site_pages(rng):
    """Return (url, html, status, location) tuples for sites covering pagination and redirect failure modes."""
    ad_urls = [
        f"{SITE}/{rng.choice(['', '', 'old/', 'private/', 'private/open/'])}item-adv{n}.html"
        for n in range(40)
    ]
    pages = [
        (
            url,
            build_ad_html(
                rng.choice(NAMES), "(Shop)", *rng.sample(PHONE_NUMBER_SAMPLES, 2)
            ),
        )
        for url in ad_urls[4:]
    ]
    pages += [
        (url, build_ad_html("Gone", None), rng.choice([404, 410, 503]))
        for url in ad_urls[2:8]
    ]
    pages += [
        (f"{url}?ref=a&ref=b&lang={n % 2}", html)
        for n, (url, html) in enumerate(pages[:3])
    ]
    pages += [
        (f"{url}?lang={n % 2}", html[n:]) for n, (url, html) in enumerate(pages[:4])
    ]
    pages += [(url, build_ad_html("Stray", "", "1")) for url in EDGE_CASE_URLS] + [
        (f"{SITE}/empty", None, 204)
    ]
    pages += [
        (
            f"{SITE}/hop/{n}",
            None,
            301,
            f"{n + 1}" if n < 21 else f"../{ad_urls[9][20:]}#x",
        )
        for n in range(22)
    ]
    redirects = {
        "loop": "loop",
        "out": "//notads.example/x",
        "hidden": "/private/x",
        "lost": "/no",
        "mail": "mailto:a",
    }
    pages += [
        (f"{SITE}/{path}", None, 302, target)
        for path, target in {**redirects, "nowhere": ""}.items()
    ]
    pages += [
        ("https://other.test/in", None, 307, f"{SITE}/b?page=1"),
        ("https://other.test/", build_listing_html(ad_urls[:9], "in")),
    ]
    pages += [
        (
            f"{SITE}/row-adv{n}.html",
            build_ad_html("Row", None, similar=[f"row-adv{n + 1}.html", PINNED_AD_URL]),
        )
        for n in range(4)
    ]
    hrefs = [
        *ad_urls,
        *EDGE_CASE_URLS,
        *(
            f"/{path}"
            for path in [
                *redirects,
                "nowhere",
                "hop/1",
                "hop/2",
                "empty",
                "row-adv0.html",
            ]
        ),
    ]
    last_href_by_search = {
        "a": "?page=3",
        "b": "/a?page=5",
        "c": "",
        "d": "/lost",
        "e": ad_urls[2],
        "f": "?page=7",
        "g": "/out",
    }
    for search, last_href in last_href_by_search.items():
        for page_no in range(1, 8):
            ad_hrefs = [PINNED_AD_URL, *rng.sample(hrefs, 5)]
            head = f'<base href="/old/../{search}">' if page_no == 2 else ""
            next_href = f"?page={page_no + 1}" if page_no < 7 else last_href
            pages.append(
                (
                    f"{SITE}/{search}?page={page_no}",
                    build_listing_html(ad_hrefs, next_href, head),
                )
            )
    unlinked_queries = [
        "page=0",
        "page=0012",
        "page=20000",
        "page=1&page=9",
        "page=1234567890",
        "page=3&q=x",
    ]
    return pages + [
        (f"{SITE}/c?{query}", build_listing_html([ad_urls[-1]]))
        for query in unlinked_queries
    ]


def page_fetches(rng):
    pages = generate_site_pages(rng)
    pages += [
        (
            PINNED_AD_URL,
            build_ad_html("Pinned", None, rng.choice([SWITCHBOARD_PHONE, None]))
            + rng.choice("ab"),
        )
        for _ in range(80)
    ]
    pages += [
        (f"{SITE}/flaky{n % 4}", "busy", rng.choice([200, 404, 429, 503, 503]))
        for n in range(24)
    ]
    rows = [
        make_fetch_row(
            n,
            *page,
            at=timestamp_at_minute(
                rng.randrange(6) * 15 + rng.choice([0] * 6 + [0.25, 0.5, 106, 3000])
            ),
            delay=rng.choice([0, 1, 1, 1, 1, 1, 60, 61]),
            host=rng.choice(["ads.example"] * 6 + ["ADS.example", ""]),
            elapsed=rng.choice([None, *range(9)]),
        )
        for n, page in enumerate(pages)
    ]
    robots_fetches = [
        (
            f"{SITE}/robots.txt",
            "User-agent: *\nDisallow: /old\nDisallow: /*=2$\nDisallow: /*d/",
            200,
            15,
        ),
        (f"{SITE}/robots.txt", "User-agent: *\nDisallow: /", 500, 45),
        (f"{SITE}/robots.txt", "User-agent: *\nDisallow: /", 200, 60),
        (
            f"{SITE}/robots.txt#",
            "User-agent: AdBot\rDisallow: /private/ # no\r\nAllow: /private/open",
            200,
            60,
        ),
        (
            "https://m.ads.example:8080/robots.txt",
            "User-agent: *\nDisallow: /x y",
            200,
            0,
        ),
        ("https://guest@other.test/robots.txt", "User-agent: *\nDisallow: /", 200, 0),
        ("https://notads.example/robots.txt", None, 200, 0),
    ]
    return rows + [
        make_fetch_row(1000 + n, url, text, status, at=timestamp_at_minute(minute))
        for n, (url, text, status, minute) in enumerate(robots_fetches)
    ]


def ad_records(rng):
    run_dates = [date(2025, 1, 6), date(2025, 1, 7), date(2025, 2, 3), date(2025, 3, 3)]
    links = (
        [PINNED_AD_URL] * 20
        + EDGE_CASE_URLS[:6]
        + [f"{SITE}/item-adv{n}.html" for n in range(36)]
    )
    chained_phones = [
        f"0000002{n * 7 % 30:02d}, 0000002{(n + 1) * 7 % 30:02d}" for n in range(25)
    ]
    rows = []
    for record_id in range(-5, 300):
        values = [
            rng.choice(NAMES + TEXTS),
            rng.choice(["(Shop)"] * 30 + [" (SHOP) "] * 9 + TEXTS),
            rng.choice(PHONE_NUMBER_SAMPLES + chained_phones),
        ]
        values = (
            values
            if rng.random() < 0.6
            else ["Marta Lind", "(Shop)", SWITCHBOARD_PHONE]
        )
        event_time = timestamp_at_minute(rng.randrange(40) / 6)
        rows.append(
            (
                record_id,
                rng.choice(run_dates),
                rng.choice(links),
                *values,
                event_time,
                timestamp_at_minute(rng.randrange(900)),
            )
        )
    return [*rows, record(400, "", None, "", None, run_date=date(2025, 1, 20))]


def workbook(*rows, shared=()):
    """Build a minimal XLSX file. Each row is raw XML or a list of cell strings; the first tab is sheet2.xml."""

    def build_row_xml(row):
        cells = (
            f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' if text else "<c/>"
            for text in row
        )
        return row if isinstance(row, str) else f"<row>{''.join(cells)}</row>"

    def build_relationships_xml(*relationships):
        return (
            "<Relationships>"
            + "".join(
                f'<Relationship Id="r{n}" Type="urn:x/{rel_type}" Target="{target}"/>'
                for n, (rel_type, target) in enumerate(relationships)
            )
            + "</Relationships>"
        )

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet><sheetData>{build_row_xml(['number'])}{build_row_xml(['wrong sheet'])}</sheetData></worksheet>",
        "xl/sheet2.xml": f'<worksheet xmlns="urn:main"><sheetData>{"".join(map(build_row_xml, rows))}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f"<sst>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbooks():
    text_xlsx = workbook(
        ["link", "name", "number"],
        [PINNED_AD_URL, "NA", f"{SWITCHBOARD_PHONE}, ,0001"],
        [],
        [" x", "=1+1", None],
        [],
    )
    typed_xlsx = workbook(
        ["note", None, "number", "number", "link"],
        '<row r="3"><c r="C3"><v>1.2E+7</v></c><c><v>2</v></c><c t="s"><v>0</v></c></row>',
        '<row><c t="b"><v>0</v></c><c r="C4" t="b"><v>1</v></c></row>',
        '<row><c t="str"><f>A1</f><v>saved</v></c><c r="C5" t="e"><v>#N/A</v></c></row>',
        '<row r="8"><c r="B8" t="s"><v>1</v></c></row>',
        shared=[
            "<r><t>ri</t></r><r><rPr/><t>ch_x000D__x005F_x0041_</t></r>",
            "<t>no header</t>",
        ],
    )
    files = [
        ("a.xlsx", 1, typed_xlsx),
        ("a.xlsx", 2, text_xlsx),
        ("a.xlsx", 3, text_xlsx[:200]),
        ("b.xlsx", 1, text_xlsx),
        ("b.xlsx", 1, workbook(["number"])),
        ("../c d.xlsx", 5, typed_xlsx),
        ("../c d.xlsx", 4, text_xlsx),
        ("e.xlsx", 1, workbook(["Number", "number "], ["1", "2"])),
        ("f.xlsx", 1, b""),
        ("", 1, workbook()),
        ("g.xlsx", 1, workbook([], ["number"], ["1"])),
    ]
    return [
        (n, path, timestamp_at_minute(saved_minute), content)
        for n, (path, saved_minute, content) in enumerate(files)
    ]


def feed_files():
    items = [
        json.dumps({"number": "0001", "name": text, "extra": {"name": "}"}})
        for text in TEXTS
    ]
    json_array = f"[{', '.join(items)}, 7, {{}}]"
    xml = "<items><item><name> a&amp;b </name><link/><x>1</x></item><other/><item><number>01</number></item></items>"
    csv_text = (
        'name,x,link\r\n"a,""b""\nc",1,\r\n,,\ntoo,few\n\nname,x,link\n"",2,"l\r"\r\n'
    )
    mixed_type_item = '{"link": 5, "name": ["a"], "category": null, "number": ""}'
    samples_by_format = {
        "jsonlines": [
            "\r\n".join(items),
            f'{mixed_type_item}\n\n[{{}}]\n{{}} x\n{{}}{{}}\n{{}}]\n{{}}}}\n {{}} \n"a"\n{items[3][:20]}',
        ],
        "json": [
            json_array,
            json_array[:-40],
            json_array + json_array,
            f"[{mixed_type_item}]",
            items[0],
            json_array[:30] + json_array,
        ],
        "xml": [
            f'<?xml version="1.0" encoding="utf-8"?>{xml}',
            xml[:-12],
            xml + xml,
            xml[:-20] + xml,
        ],
        "csv": [
            csv_text,
            csv_text + "cut,off,here",
            csv_text + '"open,\n1,2,3\n',
            "name",
            "name\n\nx\n",
        ],
        "yaml": ["- name: a"],
    }
    feeds = [
        (feed_format, text)
        for feed_format, samples in samples_by_format.items()
        for text in [*samples, "", "\N{ZERO WIDTH NO-BREAK SPACE}" + samples[0]]
    ]
    return [
        (n, f"feeds/{n}", feed_format, timestamp_at_minute(n * 20), text)
        for n, (feed_format, text) in enumerate(feeds)
    ]


def field_selectors():
    def make_step(tag=None, class_token=None, attr_name=None, attr_value=None):
        return {
            "tag": tag,
            "class_token": class_token,
            "attr_name": attr_name,
            "attr_value": attr_value,
        }

    return [
        ("a.`b", "HREF", [make_step("UL"), make_step(), make_step("A", "x")]),
        ("text", None, [make_step(), make_step(attr_name="ItemProp")]),
        ("TEXT", None, [make_step("span", None, "itemprop", "Name")]),
        ("none", None, []),
    ]


def generate_article_pages():
    links = '<nav><a href="/a">1</a><p><a href="/a#x">2</a><a href="//example.org:81/ü">3</a><a>4</a></nav><a href=/b>'
    article = '<h1>no</h1><div class="x ad"></div><article><h1>A <b>b&amp;</b>c<!-- d --></h1><footer>e<p>f'
    urls = [
        "https://a.example.org/x#y",
        "https://a.example.org/x#y",
        "https://notexample.org/",
        None,
        "nonsense",
    ]
    pages = [(url, links + article) for url in urls] + [
        (urls[0], None),
        (urls[2], f'<base href="//b.example.org">{links}'),
    ]
    return [(n, *page) for n, page in enumerate(pages)]


def generate_all_tables(seed=1):
    """Return rows by table name. Log tables are shuffled, contain duplicates and are skewed (one key on a third of rows)."""
    rng = random.Random(seed)

    def duplicate_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    fetches = page_fetches(rng)
    records = ad_records(rng)
    unfetched_urls = [
        f"https://{subdomain}ads.example/new{n}"
        for subdomain in ("", "a.", "b.")
        for n in range(len(subdomain) + 2)
    ]
    urls = [row[2] for row in fetches] + unfetched_urls
    seed_urls = [f"{SITE}/{search}?page=1" for search in "acdefg"] + [
        f"{SITE}/a?page=6",
        f"{SITE}/f?page=7#x",
    ]
    seed_urls += [
        "https://other.test/",
        "https://other.test/in",
        f"{SITE}/out",
        *EDGE_CASE_URLS,
    ]
    start_urls = [(url, spider) for spider in ("main", "Main") for url in seed_urls] + [
        (url, "links") for url in seed_urls[3:]
    ]
    hrefs = [url.replace(SITE, rng.choice([SITE, "", ".."])) for url in urls]
    return {
        "page_fetches": duplicate_and_shuffle(fetches),
        "start_urls": duplicate_and_shuffle(
            start_urls + [(url, "content") for url in urls[::2]]
        ),
        "crawl_requests": duplicate_and_shuffle(
            [
                (
                    n,
                    url,
                    rng.choice(["ad", "Ad", "listing"]),
                    *[timestamp_at_minute(rng.randrange(-5, 12) * 15)] * 2,
                )
                for n, url in enumerate(urls)
            ]
        ),
        "link_records": duplicate_and_shuffle(
            [
                (
                    n,
                    rng.choice([*seed_urls[:3], "junk"]),
                    rng.choice([None, None, "/old/", "http://[", ""]),
                    href,
                    timestamp_at_minute(-n),
                )
                for n, href in enumerate(hrefs)
            ]
        ),
        "ad_records": duplicate_and_shuffle(records),
        "workbooks": workbooks(),
        "feed_files": feed_files(),
        "match_labels": [
            (n, rng.randrange(310), rng.randrange(310), rng.choice([True, False, None]))
            for n in range(60)
        ],
        "opt_outs": [
            (n, phone, START)
            for n, phone in enumerate(
                [None, "", "stop", "(000) 000 0101, 0000000105", "0000000101"]
            )
        ],
        "allowed_domains": [
            ("ads.example",),
            ("ADS.example",),
            ("m.ads.example",),
            ("",),
            (" other.test",),
        ],
        "field_selectors": field_selectors(),
        "pages": generate_article_pages(),
    }
