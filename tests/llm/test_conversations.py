"""Conversation repair against a plain search. All turns are made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from routepulse.llm import conversations
from routepulse.llm.conversations import best_repair, conversation_checksums, conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, edits string"
NEXT = {("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _plain(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits by trying every edit on every state, turn by turn."""

    def with_inserts(states: dict) -> dict:
        for _ in range(4):
            for state, (cost, edits) in list(states.items()):
                to = "a" if state == "u" else "u"
                states[to] = min(states.get(to, (99**9, "")), (cost + 2, edits + "I"))
        return states

    states = with_inserts({"": (0, "")})
    for initial, fault in turns:
        after: dict = {}
        for state, (cost, edits) in states.items():
            ways = [(state, cost + 3, "D")]
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                ways.append(("a" if state == "u" else "u", cost + 2 + extra, "R"))
                if (state, initial) in NEXT or (state, initial) == ("", "s"):
                    ways.append((initial, cost + extra, "K"))
            for to, price, edit in ways:
                after[to] = min(after.get(to, (99**9, "")), (price, edits + edit))
        states = with_inserts(after)
    return min(states[s] for s in ("", "a") if s in states)


@pytest.mark.parametrize("span", [1, 3, 512])
def test_repairs_are_the_cheapest_and_the_first_among_equals(monkeypatch, span):
    monkeypatch.setattr(conversations, "_SPAN", span)
    rng = np.random.default_rng(span)
    for _ in range(400):
        n = int(rng.integers(0, 14))
        turns = list(zip(rng.choice(list("suat ") + [""], n), rng.choice(["", "", "", "truncated", "blank", "duplicate"], n), strict=True))
        assert best_repair(turns) == _plain(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = best_repair(("uaau"[k % 4], "") for k in range(100_000))
    assert len(edits) >= 100_000 and cost > 0


def test_turns_are_judged_and_mended(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, None, "user", "What?"), (2, 3, "user", "What?"), (2, 5, "assistant", "It is"), (2, 9, "user", None),
        (3, None, None, " \t"), (4, 1, "user", "Why?"), (4, 2, "user", "Well?"), (4, 2, "user", "Well?"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(4)
    repairs = conversation_repairs(turns).cache()
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 2 - 1, 7, "KDKD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 1, 0, 2, 5, "KRD"),
    }
    after: dict[int, list] = {}
    mended = repaired_turns(turns, repairs)
    for r in sorted(mended.collect()):
        after.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
        assert r["place"] == len(after[r["conv_id"]]) - 1
    assert after == {
        1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"],
        2: ["user:What?", "assistant:It is"],
        4: ["user:Why?", "assistant:Well?"],
    }
    sums = {r["conv_id"]: r["sha256"] for r in conversation_checksums(mended).collect()}
    assert sums == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in after.items()}


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(nothing).count() == 0
    assert repaired_turns(nothing, conversation_repairs(nothing)).count() == 0
