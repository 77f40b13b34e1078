"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from claimrisk.errors import InputError
from claimrisk.llm import audits
from claimrisk.llm.audits import AuditTrail, Transition
from claimrisk.llm.conversations import repair_conversations
from claimrisk.llm.turn_edits import TurnEditor, route

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _brute_force_min_cost_edits(
    roles: str, faults: str, editor: TurnEditor
) -> tuple[int, str, str]:
    """Return the cost, audit and role initials of the cheapest repair, by exhaustive search.

    The search relies only on a regex for valid role sequences.
    """
    best = (editor.delete * len(roles), "D" * len(roles), "")

    def search(index: int, cost: int, audit: str, result: str) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", result):
            return
        if index == len(roles) and re.fullmatch("(s?(ua)+)?", result):
            best = min(best, (cost, audit, result))
        if index < len(roles):
            if faults[index] not in "bd":
                keep_cost = cost + editor.truncated * (faults[index] == "t")
                search(index + 1, keep_cost, audit + "K", result + roles[index])
                for role in "ua":
                    search(
                        index + 1, keep_cost + editor.rerole, audit + "R", result + role
                    )
            search(index + 1, cost + editor.delete, audit + "D", result)
        for role in "ua":
            search(index, cost + editor.insert, audit + "I", result + role)

    search(0, 0, "", "")
    return best


def reference_repair(rows: list[tuple], editor: TurnEditor = TurnEditor()) -> tuple:
    """Return the counts, audit and repaired turns for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, messages = "", [row[1:] for row in rows]
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "b": not last_char,
            "d": (role, text) in messages[:index],
            "t": last_char not in ".!?",
        }
        faults += next((fault for fault, detected in checks.items() if detected), "-")
    roles = "".join(role[:1] or " " for role, _ in messages)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)
    )

    cost, audit, result = _brute_force_min_cost_edits(roles, faults, editor)
    remaining = iter(messages)
    initials = iter(result)
    turns = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(remaining)
        if edit != "D":
            expected_role = {"u": "user", "a": "assistant"}.get(next(initials))
            turns.append((role if edit == "K" else expected_role, text))
    return gaps, *map(faults.count, "bdt"), illegal_transitions, cost, audit, turns


def _collect_conversations(repaired) -> dict:
    parts = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda row: row.part):
        parts[row.conv_id].append(row)
    for rows in parts.values():
        assert [(row.part, row.parts) for row in rows] == [
            (n, len(rows)) for n in range(len(rows))
        ]
    return {
        conv_id: (
            *(sum(row[name] for row in rows) for name in COUNT_COLUMNS),
            "".join(row.audit for row in rows),
            [tuple(turn) for row in rows for turn in row.turns],
        )
        for conv_id, rows in parts.items()
    }


def make_edge_case_turns(num_conversations: int = 60) -> list[tuple]:
    """Generate rows with nulls, unknown roles, tied or missing turn numbers, and duplicates."""
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "agent",
        "User",
        "\U0001f916",
        "\n",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\v",
        "Cut off",
        "Ça va?\r\n",
        "Yes. ",
        "word " * 20_000 + "end!",
    ]
    texts += [f"Line {number}." for number in range(12)]
    rows = [
        (
            conv_id,
            rng.choice([None, -3, *range(9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in (None, *range(num_conversations))
        for _ in range(rng.randint(1, 7))
    ]
    return rows + rows[:5]


@pytest.mark.parametrize("modulus", [1, 3, audits._MODULUS])
def test_audit_trails_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audits, "_MODULUS", modulus)
    rng = random.Random(modulus)
    trails = [AuditTrail(), AuditTrail()]
    for _ in range(250):
        trails.append(
            rng.choice(trails[-4:]).then(Transition(0, 0, 0, rng.choice("DKKK")))
        )
    trails_with_text = [(audit, str(audit)) for audit in trails]
    for (left, left_text), (right, right_text) in itertools.product(
        trails_with_text, repeat=2
    ):
        assert (left < right) == (left_text < right_text)


@pytest.mark.parametrize(
    "prices", [TurnEditor(), TurnEditor(1, 1, 1, 0), TurnEditor(3, 4, 1, 2)]
)
def test_whole_and_split_repairs_match_brute_force(prices):
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 4, 5, 6, 7] * 40:
        roles, faults = (
            "".join(rng.choices(alphabet, k=size))
            for alphabet in ("suuaax", "-----bdt")
        )
        cost, audit, _ = _brute_force_min_cost_edits(roles, faults, prices)
        assert prices.repair(roles, faults)[:2] == (cost, audit)

        parts = [
            (roles[start : start + 2], faults[start : start + 2])
            for start in range(0, max(size, 1), 2)
        ]
        best_path = route(prices.crossings(*part, part is parts[-1]) for part in parts)
        part_audits = [
            prices.repair(*part, *transition[:2]).audit
            for part, transition in zip(parts, best_path)
        ]
        assert (
            "".join(part_audits),
            sum(transition.cost for transition in best_path),
        ) == (audit, cost)


def test_repairs_long_conversation_with_many_cost_ties():
    assert TurnEditor().repair("u" * 10_001, "-" * 10_001)[:2] == (
        5_002,
        "D" + "KR" * 5_000,
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "user", "Hello.")]
    rows += [
        (3, "user", "Hi!"),
        (6, "assistant", " "),
        (7, "assistant", "I was about to"),
    ]
    repaired = repair_conversations(
        spark.createDataFrame([(1, *row) for row in rows], TURNS_SCHEMA)
    )
    expected_turns = [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert _collect_conversations(repaired) == {
        1: (2, 1, 1, 1, 3, 7, "KKRDDD", expected_turns)
    }


@pytest.mark.parametrize(
    ("prices", "part_bytes"),
    [(TurnEditor(), 2**22), (TurnEditor(), 600), (TurnEditor(3, 4, 1, 2), 900)],
)
def test_edge_case_conversations_match_reference(spark, prices, part_bytes):
    rows = make_edge_case_turns()
    rows_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(row)
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS part"
    )
    actual = _collect_conversations(repair_conversations(turns, prices, part_bytes))
    assert actual == {
        conv_id: reference_repair(conv_rows, prices)
        for conv_id, conv_rows in rows_by_conv_id.items()
    }


def test_splitting_skewed_conversation_preserves_result(spark):
    turns = spark.range(9_000).selectExpr(
        "if(id < 3000, 0, id div 6) AS conv_id",
        "id + id div 100 AS turn",
        "if(id % 2 = 0 OR pmod(hash(id), 9) = 0, 'user', 'assistant') AS role",
        "'Turn ' || id % 2500 || if(pmod(hash(id), 17) = 0, '', '.') AS text",
    )
    repaired_parts = repair_conversations(turns, part_bytes=50_000)
    assert repaired_parts.selectExpr(
        "max(length(audit)) < 200 AND max(parts) > 15"
    ).first()[0]
    assert _collect_conversations(repaired_parts) == _collect_conversations(
        repair_conversations(turns)
    )


def test_handles_gap_overflow_and_empty_input_and_rejects_zero_edit_cost(spark):
    boundary_rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    row = repair_conversations(
        spark.createDataFrame(boundary_rows, TURNS_SCHEMA)
    ).first()
    assert (row.gaps, row.audit) == (None, "KK")
    assert repair_conversations(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(InputError):
        TurnEditor(insert=0)
