"""Small test cases with hand-computed expected results, for jobs that are otherwise only compared against SQL."""

import hashlib
import math
from datetime import date

import pytest

from adsift.cli import JOBS
from tests.odd_rows import SITE, make_fetch_row, timestamp_at_minute, record
from tests.support import assert_same_rows

RUN_1, RUN_2, RUN_3 = (date(2025, 1, day) for day in (6, 13, 20))
P, Q, R = "0000001", "0000002", "0000003"
A, B, C = (f"{SITE}/{name}" for name in "abc")
MINUTES_PER_DAY = 24 * 60

# Ad A's phone number changes and then reverts, B is missing from the second run, and C appears only in the second run.
THREE_RUN_TABLES = {
    "ad_records": [
        record(1, A, "Ann", "(Shop)", P, timestamp_at_minute(1), RUN_1),
        record(2, B, " Bob", " (SHOP)", f"{P}, {Q}", timestamp_at_minute(2), RUN_1),
        record(3, A, "Ann", "(Shop)", R, timestamp_at_minute(3), RUN_2),
        record(4, C, None, None, "x,", timestamp_at_minute(4), RUN_2),
        record(5, A, "Ann", "(Shop)", P, timestamp_at_minute(5), RUN_3),
        *[record(6, B, " Bob", " (SHOP)", f"{P}, {Q}", timestamp_at_minute(6), RUN_3)]
        * 2,
    ]
}
REQUEST_TABLES = {
    "crawl_requests": [
        *[(1, f"{A}?y=1&x=2#top", "ad", timestamp_at_minute(2), timestamp_at_minute(9))]
        * 2,
        (
            2,
            "HTTPS://ADS.example/a?x=2&y=1",
            "ad",
            timestamp_at_minute(1),
            timestamp_at_minute(9),
        ),
        (3, f"{A}?x=2&y=1", "listing", timestamp_at_minute(3), timestamp_at_minute(9)),
        (
            4,
            "https://notads.example/ü",
            "ad",
            timestamp_at_minute(4),
            timestamp_at_minute(9),
        ),
        (
            5,
            "mailto:a@ads.example",
            "ad",
            timestamp_at_minute(5),
            timestamp_at_minute(9),
        ),
    ],
    "allowed_domains": [("ADS.example",), ("ads.example",)],
}
# Page A succeeds and then fails three times, B returns a 404 between two retryable errors, and C recovers.
FETCH_TABLES = {
    "page_fetches": [
        make_fetch_row(
            n,
            url,
            "ü" if status == 200 else None,
            status,
            at=timestamp_at_minute(n),
            elapsed=n or None,
        )
        for n, (url, status) in enumerate(
            [
                (A, 200),
                (A, 500),
                (A, 429),
                (f"{A}#x", 503),
                (B, 503),
                (B, 404),
                (B, 408),
                (C, 500),
                (C, 301),
            ]
        )
    ]
    * 2
}

EXAMPLES = {
    "phone_directory": (
        THREE_RUN_TABLES,
        [
            (P, "Ann", "(SHOP)", 2, 2, timestamp_at_minute(6)),
            (Q, "Bob", "(SHOP)", 1, 1, timestamp_at_minute(6)),
        ],
    ),
    "top_advertisers": (
        THREE_RUN_TABLES,
        [
            (run, "(shop)", *ranking)
            for run in (RUN_1, RUN_3)
            for ranking in [(1, P, 2), (2, Q, 1)]
        ]
        + [(RUN_2, "(shop)", 1, R, 1)],
    ),
    "phone_cohorts": (
        THREE_RUN_TABLES,
        [
            (RUN_1, RUN_1, 2, 2, 1.0),
            (RUN_1, RUN_2, 2, 0, 0.0),
            (RUN_1, RUN_3, 2, 2, 1.0),
        ]
        + [(RUN_2, RUN_2, 1, 1, 1.0), (RUN_2, RUN_3, 1, 0, 0.0)],
    ),
    "advertiser_clusters": (
        THREE_RUN_TABLES,
        [(P, P, 2, 2), (Q, P, 2, 2), (R, R, 1, 1)],
    ),
    "ad_contact_history": (
        THREE_RUN_TABLES,
        [
            (A, 1, "Ann", "(Shop)", P, timestamp_at_minute(1), timestamp_at_minute(3)),
            (A, 2, "Ann", "(Shop)", R, timestamp_at_minute(3), timestamp_at_minute(5)),
            (A, 3, "Ann", "(Shop)", P, timestamp_at_minute(5), None),
            (B, 1, " Bob", " (SHOP)", f"{P}, {Q}", timestamp_at_minute(2), None),
            (C, 1, None, None, "x,", timestamp_at_minute(4), None),
        ],
    ),
    "crawl_run_diff": (
        THREE_RUN_TABLES,
        [
            (RUN_2, A, "changed", P, R),
            (RUN_2, B, "removed", f"{P}, {Q}", None),
            (RUN_2, C, "added", None, "x,"),
        ]
        + [
            (RUN_3, A, "changed", R, P),
            (RUN_3, B, "added", None, f"{P}, {Q}"),
            (RUN_3, C, "removed", "x,", None),
        ],
    ),
    "ad_survival": (
        {
            "ad_records": [
                record(n, link, run_date=run)
                for n, (link, run) in enumerate(
                    [
                        ("a", RUN_1),
                        ("b", RUN_1),
                        ("b", RUN_2),
                        ("c", RUN_1),
                        ("c", RUN_3),
                        ("d", RUN_3),
                    ]
                )
            ]
        },
        [
            ("(shop)", 1, 4, 1, 0.75),
            ("(shop)", 2, 2, 1, 0.375),
            ("(shop)", 3, 1, 0, 0.375),
        ],
    ),
    "category_summary": (
        THREE_RUN_TABLES,
        [
            (run, category, 2, 2, 2, 2)
            for run in (RUN_1, RUN_3)
            for category in ("(shop)", None)
        ]
        + [
            (RUN_2, "(shop)", 1, 1, 1, 1),
            (RUN_2, "", 1, 1, 0, 0),
            (RUN_2, None, 2, 2, 1, 1),
        ]
        + [
            (None, "(shop)", 5, 2, 2, 3),
            (None, "", 1, 1, 0, 0),
            (None, None, 6, 3, 2, 3),
        ],
    ),
    "review_sample": (
        {"ad_records": [record(n, f"{n % 50}", "N", None, None) for n in range(100)]},
        [
            (50 + n, RUN_1, "", f"{n}", "N", None, 2.5)
            for n in sorted(
                range(50), key=lambda n: hashlib.sha256(b"%d" % n).digest()
            )[:20]
        ],
    ),
    "stream_phone_registry": (
        THREE_RUN_TABLES,
        [
            (P, timestamp_at_minute(1), A, timestamp_at_minute(6), B, " Bob"),
            (Q, timestamp_at_minute(2), B, timestamp_at_minute(6), B, " Bob"),
            (R, timestamp_at_minute(3), A, timestamp_at_minute(3), A, "Ann"),
        ],
    ),
    "validate_ad_records": (
        {
            "ad_records": [
                record(1, A),
                record(2, "a", " "),
                record(3, A, "NA", "", f"{P},x"),
                record(4, A, number=""),
            ]
        },
        [
            (1, (), True),
            (2, ("bad_link", "no_name"), False),
            (3, ("no_category", "bad_piece"), True),
        ]
        + [(4, ("no_phone",), False)],
    ),
    "normalize_phones": (
        {
            "ad_records": [record(1, A, number="(000) 00-01,, 12 ")] * 2
            + [record(2, A, number=None)]
        },
        [(1, 0, "(000) 00-01", P), (1, 2, "12 ", None)],
    ),
    "reset_row_index": (
        {"ad_records": [record(9, A, number="a, b,"), record(3, A, number=None)] * 2},
        [(0, 3, 0, None), (1, 9, 0, "a"), (2, 9, 1, "b"), (3, 9, 2, "")],
    ),
    "recover_missed_phones": (
        {
            "ad_records": [
                record(1, A, number=f"{P}, {P};{Q} or {R}"),
                record(2, A, number="０００００01, 12"),
            ]
        },
        [(1, Q), (1, R), (2, P)],
    ),
    "canonical_url": (
        REQUEST_TABLES,
        [(n, f"{A}?x=2&y=1") for n in (1, 2, 3)]
        + [(4, "https://notads.example/%C3%BC"), (5, None)],
    ),
    "dedup_urls": (
        REQUEST_TABLES,
        [
            (
                "ad",
                f"{A}?x=2&y=1",
                "HTTPS://ADS.example/a?x=2&y=1",
                2,
                2,
                timestamp_at_minute(1),
            ),
            ("listing", f"{A}?x=2&y=1", f"{A}?x=2&y=1", 1, 1, timestamp_at_minute(3)),
            (
                "ad",
                "https://notads.example/%C3%BC",
                "https://notads.example/ü",
                1,
                1,
                timestamp_at_minute(4),
            ),
        ],
    ),
    "filter_allowed_domains": (
        REQUEST_TABLES,
        [(*row[:2], "ads.example") for row in REQUEST_TABLES["crawl_requests"][1:4]],
    ),
    "seed_urls": (
        {
            "start_urls": [
                (SITE, "main"),
                (SITE, "main"),
                (f" {SITE}/#", "main"),
                (SITE, "Main"),
                ("/a", "main"),
            ]
        },
        [("main", f"{SITE}/", f" {SITE}/#", 3), ("Main", f"{SITE}/", SITE, 1)],
    ),
    "page_scan": (
        FETCH_TABLES,
        [
            (A, 3, f"{A}#x", 503, None, timestamp_at_minute(3), None),
            (B, 6, B, 408, None, timestamp_at_minute(6), None),
        ]
        + [(C, 8, C, 301, None, timestamp_at_minute(8), None)],
    ),
    "retry_candidates": (
        FETCH_TABLES,
        [
            (A, 503, 3, timestamp_at_minute(1), True, timestamp_at_minute(0)),
            (B, 408, 1, timestamp_at_minute(6), False, None),
        ],
    ),
    "fetch_status_rollup": (
        FETCH_TABLES,
        [
            (*grain, 9, 1, 1, 7, 2, 4.5)
            for grain in [
                ("host_day", "ads.example", date(2025, 4, 14)),
                ("host", "ads.example", None),
            ]
            + [("all", None, None)]
        ],
    ),
    "search_page_gaps": (
        {
            "page_fetches": [
                make_fetch_row(n, f"{A}?{query}", status=404 if "5" in query else 200)
                for n, query in enumerate(
                    [
                        "page=3",
                        "page=004",
                        "page=5",
                        "page=7",
                        "q=1&page=1",
                        "page=9&page=9",
                    ]
                )
            ]
        },
        [(A, 1, 2), (A, 5, 6)],
    ),
    "ignorable_url_parameters": (
        {
            "page_fetches": [
                make_fetch_row(n, *page)
                for n, page in enumerate(
                    [
                        (A, "1"),
                        (f"{A}?ref=x", "1"),
                        (f"{A}?ref=y", "2"),
                        (f"{B}?ref&id=1", "3"),
                    ]
                )
            ]
        },
        [("ref", 3, 2, 1, 0.5), ("id", 1, 0, 0, None)],
    ),
    # Page A changes once across two one-day intervals, and the fetch log ends three days after its last fetch.
    "recrawl_priorities": (
        {
            "page_fetches": [
                make_fetch_row(n, A, body, at=timestamp_at_minute(n * MINUTES_PER_DAY))
                for n, body in enumerate("xxy")
            ]
            + [make_fetch_row(9, B, "z", at=timestamp_at_minute(5 * MINUTES_PER_DAY))]
        },
        [(A, 3.0, math.log(2.5 / 1.5), 1 - 0.6**3)],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(spark, new_tables, job):
    inputs, expected = EXAMPLES[job]
    assert_same_rows(JOBS[job](spark, str(new_tables.add(**inputs))), expected)
