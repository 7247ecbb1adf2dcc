"""Conversation repair against a search through all short plans."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tavola.llm.conversation_repair import cheapest_edits, repair_plans, repair_report, repaired_turns

WHOLE = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying(marks, inserts=2):
    """Every sequence of edits with up to ``inserts`` new turns, on (initial, fault) rows."""
    best = None
    for added in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(marks) + 1), added):
            slots = [x for row in range(len(marks) + 1) for x in [None] * places.count(row) + ([row] if row < len(marks) else [])]
            choices = []
            for row in slots:
                if row is None:
                    choices.append([(5, "I", "u"), (5, "I", "a")])
                    continue
                initial, fault = marks[row]
                extra = 5 if fault == "3" else 0
                kept = [(extra, "K", initial), (1 + extra, "R", "u"), (1 + extra, "R", "a")] if fault in "03" else []
                choices.append([(2, "D", ""), *kept])
            for edits in itertools.product(*choices):
                if WHOLE.fullmatch("".join(e[2] for e in edits)):
                    found = (sum(e[0] for e in edits), "".join(e[1] for e in edits))
                    best = found if best is None or found < best else best
    return best


def test_plans_are_the_cheapest_and_first():
    pick = random.Random(3)
    for _ in range(150):
        marks = [(pick.choice("suaua-"), pick.choice("0000123")) for _ in range(pick.randint(0, 5))]
        assert cheapest_edits("".join(a + b for a, b in marks)) == cheapest_by_trying(marks), marks


@pytest.fixture(scope="module")
def conversations(spark):
    """Made-up chats, with a column whose name the job uses itself."""
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 1, "user", "What?"), (2, 1, "user", "What?"), (2, 4, "user", "An answer."), (2, 5, "assistant", " \n"),
        (3, None, None, None), (3, 2, "system", "Be kind."),
        (4, 1, "user", "A question without an end"), (4, 2, "assistant", "Yes.\t\n"),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, mark string")


def test_faults_plans_and_turns(spark, conversations):
    plans = repair_plans(conversations)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 1, 0, 2, 5, "KDRD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
    }
    turns = [tuple(r) for r in repaired_turns(conversations, plans).orderBy("conv_id", "position").collect()]
    assert turns == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (2, 0, "user", "What?"), (2, 1, "assistant", "An answer.")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(conversations).collect()}
    assert digests[2] == hashlib.sha256(b"user:What?\nassistant:An answer.").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()


def test_long_conversations_and_texts(spark):
    """Made-up turns: one conversation of thousands of rows, and one very long text."""
    rows = [(1, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(1, 5001)] + [(2, 1, "user", "x" * 2_000_000 + "."), (2, 2, "assistant", "y.")]
    got = {r.conv_id: r.audit for r in repair_plans(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: "K" * 5000, 2: "KK"}


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
