"""Pure-Python reference for conversation repair, using left-to-right dynamic programming instead of a grammar."""

import hashlib
from itertools import pairwise

REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)

# Maps the last emitted role to the roles that may follow it.
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_min_cost_edits(terminals):
    def select_best_per_role(candidates):
        return dict(
            sorted(candidates, key=lambda candidate: candidate[1], reverse=True)
        )

    def apply_insertions(best):
        for _ in range(2):
            inserts = [
                (r, (c + 3, a + "I"))
                for last, (c, a) in best.items()
                for r in _ALLOWED_NEXT_ROLES[last]
                if r != "s"
            ]
            best = select_best_per_role([*best.items(), *inserts])
        return best

    best = apply_insertions({"": (0, "")})
    for terminal in terminals:
        candidates, truncation_cost = [], 3 * terminal.isupper()
        for last, (cost, audit) in best.items():
            candidates.append((last, (cost + 4, audit + "D")))
            for role in _ALLOWED_NEXT_ROLES[last] if terminal != "-" else "":
                if role == terminal.lower():
                    candidates.append((role, (cost + truncation_cost, audit + "K")))
                elif role != "s":
                    candidates.append((role, (cost + truncation_cost + 3, audit + "R")))
        best = apply_insertions(select_best_per_role(candidates))
    return min(best[""], best["a"])


def build_expected_reports(rows, also=()):
    """Build report rows from ``(conv_id, turn, role, text)`` tuples, plus any extra conversation ids in ``also``."""
    messages_by_id = {conv_id: [] for conv_id in also}
    for conv_id, turn, role, text in rows:
        messages_by_id.setdefault(conv_id, []).append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    return [
        (conv_id, *_build_report(messages))
        for conv_id, messages in messages_by_id.items()
    ]


def _build_report(messages):
    messages.sort(
        key=lambda message: (message[0] is not None, message[0] or 0, *message[1:])
    )
    defects, terminals, seen = [], "", set()
    for _, role, text in messages:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        defect = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else last_char not in ".!?" and "truncated"
            )
        )
        terminals += {False: initial, "truncated": initial.upper()}.get(defect, "-")
        defects.append(defect)
        seen.add((role, text))
    turns = {turn for turn, _, _ in messages if turn is not None}
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    cost, audit = find_min_cost_edits(terminals)

    lines, message_iter = [], iter(messages)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(message_iter)
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    counts = [defects.count(name) for name in ("blank", "duplicate", "truncated")]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        gaps,
        *counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
