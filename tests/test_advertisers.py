"""Test fuzzy matching of advertiser names against a brute-force pairwise comparison."""

import unicodedata
from collections import defaultdict
from itertools import combinations, product

from adsift.plans.advertisers import similar_advertiser_names
from tests.brute_force import phones
from tests.odd_rows import record
from tests.support import assert_same_rows

WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_similar_advertiser_names(spark, tables):
    phones_by_name = defaultdict(set)
    for row in tables["ad_records"]:
        phones_by_name[
            unicodedata.normalize("NFC", (row.name or "").strip(WHITESPACE_CHARS))
        ].update(phones.keys(row.number))
    pairs = combinations(sorted(name for name in phones_by_name if len(name) >= 5), 2)
    expected = [
        (a, b, len(phones_by_name[a] & phones_by_name[b]))
        for a, b in pairs
        if is_one_edit_apart(a, b)
    ]
    assert expected
    assert_same_rows(
        similar_advertiser_names(spark, str(tables)),
        expected,
        "name_a string, name_b string, shared_phones bigint",
    )


def test_long_names_are_compared_without_truncation(spark, new_tables):
    base_name = "".join(f"ə{n}" for n in range(1500))
    names = [
        base_name,
        f"{base_name}a",
        f"{base_name}🏠",
        f"{base_name}xy",
        f"x{base_name}z",
    ]
    new_tables.add(ad_records=[record(n, "link", name) for n, name in enumerate(names)])
    expected = [(*pair, 1) for pair in combinations(names[:3], 2)]
    assert_same_rows(similar_advertiser_names(spark, str(new_tables)), expected)


def test_finds_all_pairs_in_dense_cluster_of_similar_names(spark, new_tables):
    names = sorted(
        "".join(letters)
        for length in (5, 6)
        for letters in product("aə🏠", repeat=length)
    )[::3]
    new_tables.add(
        ad_records=[
            record(n, "link", name, number=None) for n, name in enumerate(names)
        ]
    )
    expected = [(a, b, 0) for a, b in combinations(names, 2) if is_one_edit_apart(a, b)]
    assert_same_rows(similar_advertiser_names(spark, str(new_tables)), expected)
