"""Repairs of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from slaboard.llm import conversations
from slaboard.llm.conversations import Conversation, cheapest_edits, repair_conversations


def all_repairs(turns: list[tuple[str, int]], budget: int, end: str = "") -> list[tuple[int, str]]:
    """Cost and edits of every way to a sound conversation within ``budget``. Turns are given by their
    role's initial and 0 (sound), 1 (truncated) or 2 (to be deleted)."""
    found = [(0, "")] if not turns and end in ("", "a") else []
    wanted = "a" if end == "u" else "u"
    ways = [("I", 2, turns, wanted)]
    if turns:
        (initial, fault), rest = turns[0], turns[1:]
        ways.append(("D", 3, rest, end))
        if fault < 2:
            ways.append(("R", 2 + fault, rest, wanted))
            if initial == wanted or (initial == "s" and not end):
                ways.append(("K", fault, rest, initial))
    for edit, cost, rest, new_end in ways:
        if cost <= budget:
            found += [(cost + more, edit + edits) for more, edits in all_repairs(rest, budget - cost, new_end)]
    return found


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    dice = random.Random(1)
    for _ in range(400):
        turns = [(dice.choice("suat "), dice.choice([0, 0, 0, 1, 2])) for _ in range(dice.randint(0, 5))]
        cost, edits = cheapest_edits(turns)
        assert (cost, edits) == min(all_repairs(turns, cost))


def test_stretches_change_nothing():
    dice = random.Random(2)
    for _ in range(100):
        turns = sorted((dice.randrange(30), dice.choice(["user", "assistant", "system", "tool"]), dice.choice(["a.", "b", "c!", ""])) for _ in range(dice.randint(0, 40)))
        reports = []
        for stretch in (3, 7, conversations.STRETCH):
            conversation, seen = Conversation(True, stretch), set()
            for turn, role, text in turns:
                conversation.add(turn, role, text, (role, text) in seen)
                seen.add((role, text))
            reports.append(conversation.report())
        assert reports[0] == reports[1] == reports[2]


def test_faults_and_repairs(spark):
    long = [(9, k, "user" if k % 2 == 0 else "assistant", f"turn {k}.") for k in range(1200)]
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "cut of"),
        (2, None, None, None), (2, None, "assistant", " \n"), (3, 0, "system", "Be kind."), (3, 2, "user", "Why?"), (3, 3, "user", "So."), *long,
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, again string")
    known = spark.createDataFrame([(1,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, known, with_text=True).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    kept = "user:Hello.\nassistant:Yes?"
    assert got[1] == (2, 0, 1, 1, 1, 6, "KKDD", digest(kept), kept)
    assert got[2] == (0, 2, 0, 0, 1, 6, "DD", digest(""), "")
    assert got[3] == (1, 0, 0, 0, 1, 2, "KKR", digest(text := "system:Be kind.\nuser:Why?\nassistant:So."), text)
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest(""), "")
    assert got[9][5:7] == (0, "K" * 1200) and got[9][8].count("\n") == 1199


@pytest.mark.parametrize("with_text", [False, True])
def test_no_turns(spark, with_text):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), with_text=with_text).isEmpty()
