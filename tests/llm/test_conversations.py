"""Test conversation repair against exhaustive search and a left-to-right reference. All chat turns are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adsift.llm import conversations
from adsift.llm.conversations import (
    ParseChart,
    ConversationRepair,
    find_best_repair,
    repaired_conversations,
)
from tests.llm.corpora import CLASHING_COLUMNS, inject_task_failures
from tests.llm.plain_repair import (
    REPORT_SCHEMA,
    find_min_cost_edits,
    build_expected_reports,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

INTERNAL_COLUMN_NAMES = (
    "digest opening ending partition row_no position edit audit cost".split()
)

EDGE_CASE_ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why?"),
    (1, 2, "assistant", "Because! \n"),
    (2, 0, "user", "Hello."),
    (2, 0, "user", "Hello."),
    (2, 5, "user", "cut off"),
    (2, None, None, None),
    (2, None, "tool", "Done."),
    (3, None, "assistant", ""),
    (3, None, "assistant", " \t\r\n\x0b\x0c"),
    (4, 7, "", "No role."),
    (4, 7, "admin", "é" * 300_000 + "?"),
    (4, -2, "User", "😀. "),
    (5, 0, "system", "Alone."),
    (6, 0, "user", "a:b."),
    (6, 1, "user:a", "b."),
    (6, 2, "user", "a:b."),
    (None, 1, "assistant", "Hello."),
    (None, 0, "user", "Hello."),
]


def table(spark, rows):
    fields = zip(
        ("conv_id", "turn", "role", "text"),
        (pa.int64(), pa.int64(), pa.string(), pa.string()),
    )
    columns = {
        name: pa.array([row[n] for row in rows], dtype)
        for n, (name, dtype) in enumerate(fields)
    }
    clashing = dict.fromkeys(
        [*CLASHING_COLUMNS, *INTERNAL_COLUMN_NAMES],
        pa.array(["clash"] * len(rows), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | clashing))


def enumerate_repairs(terminals, max_inserts):
    """Yield the cost, audit string and role initials of every edit script with at most ``max_inserts`` insertions."""
    if not terminals:
        yield 0, "", ""
    if max_inserts:
        for (cost, audit, roles), role in product(
            enumerate_repairs(terminals, max_inserts - 1), "ua"
        ):
            yield cost + 3, "I" + audit, role + roles
    if terminals:
        first = terminals[0]
        penalty = 3 * terminals[0].isupper()
        edits = [
            (4, "D", ""),
            (penalty, "K", first.lower()),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        for edit, rest in product(
            edits[: 1 if first == "-" else 4],
            enumerate_repairs(terminals[1:], max_inserts),
        ):
            yield tuple(head + tail for head, tail in zip(edit, rest))


@pytest.mark.parametrize("length", [1, 2, 3])
def test_chart_parser_finds_min_cost_edit_script(length):
    for terminals in map("".join, product("suaxSUA-", repeat=length)):
        valid = [
            repair[:2]
            for repair in enumerate_repairs(terminals, 3)
            if re.fullmatch("(s?(ua)+)?", repair[2])
        ]
        assert (
            find_best_repair(ParseChart().parse(terminals))
            == min(valid)
            == find_min_cost_edits(terminals)
        )


@settings(max_examples=150, deadline=None)
@given(st.text("suuaaxSUAX-", min_size=1, max_size=90))
def test_stacked_charts_preserve_optimal_repair(terminals):
    assert find_best_repair(ParseChart().parse(terminals)) == find_min_cost_edits(
        terminals
    )


def test_long_conversation_chart_stores_one_cell_per_subchart():
    rng = random.Random(3)
    segments = [
        "".join(
            rng.choices(["ua", "ua", "uA", "--"], k=conversations.SEGMENT_ROWS // 2)
        )
        for _ in range(16)
    ]
    chart = ParseChart(zip(segments, map(ParseChart().parse, segments)))
    assert find_best_repair(chart.parse(segments)) == find_min_cost_edits(
        "".join(segments)
    )
    assert len(chart) == len(segments) + 3


def test_repairs_edge_case_rows(spark):
    repair = ConversationRepair(table(spark, EDGE_CASE_ROWS))
    expected_ids_df = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    assert_same_rows(
        repair.report(expected_ids_df),
        build_expected_reports(EDGE_CASE_ROWS, also=[9]),
        REPORT_SCHEMA,
    )
    assert sorted(collect_rows(repair.messages().filter("conv_id IN (1, 2)"))) == [
        (1, 0, 0, "system", "Be brief.", "K"),
        (1, 1, 1, "user", "Why?", "K"),
        (1, 2, 2, "assistant", "Because! \n", "K"),
        (2, 0, 0, "user", "Hello.", "K"),
        (2, 1, 5, "assistant", "cut off", "R"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(ConversationRepair(table(spark, [])).report(), [], REPORT_SCHEMA)


@pytest.mark.parametrize("segment_rows", [1, 5, conversations.SEGMENT_ROWS])
def test_skewed_conversation_is_parsed_in_segments(
    spark, like_a_cluster, monkeypatch, segment_rows
):
    monkeypatch.setattr(conversations, "SEGMENT_ROWS", segment_rows)
    rng = random.Random(segment_rows)
    rows = [
        (
            rng.choice([0, rng.randrange(150)]),
            rng.choice([None, *[rng.randrange(900)] * 30]),
            rng.choice(["user", "assistant"] * 5 + ["system", None]),
            rng.choice(["", "Again.", f"cut {n}", *[f"Line {n}."] * 9]),
        )
        for n in range(2500)
    ]
    report_df = ConversationRepair(table(spark, rows)).report()
    assert_same_rows(report_df, build_expected_reports(rows), REPORT_SCHEMA)
    assert not re.search(
        "Window|SinglePartition|CartesianProduct", get_physical_plan(report_df)
    )


def test_long_conversation_repair_tolerates_task_failures(spark):
    rng = random.Random(8)
    roles = [
        rng.choice([("user", "assistant")[n % 2]] * 8 + ["user", "system"])
        for n in range(20_000)
    ]
    rows = [
        (1, n, role, rng.choice([f"Line {n}."] * 8 + ["", f"cut {n}"]))
        for n, role in enumerate(roles)
    ]
    assert_same_rows(
        ConversationRepair(inject_task_failures(table(spark, rows))).report(),
        build_expected_reports(rows),
        REPORT_SCHEMA,
    )


def test_repaired_sample_conversations_have_valid_role_order(spark, sample_corpus):
    repaired_df = repaired_conversations(spark, str(sample_corpus))
    initials = {}
    for conv_id, position, _, role, _, _ in sorted(collect_rows(repaired_df)):
        assert position == len(initials.get(conv_id, ""))
        initials[conv_id] = initials.get(conv_id, "") + role[0]
    assert initials and all(
        re.fullmatch("s?(ua)+", roles) for roles in initials.values()
    )
