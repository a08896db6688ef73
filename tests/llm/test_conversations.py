"""Repairs against all possible edits; the conversations are made up for the tests."""

import hashlib
import random
import re

import pytest

from clicklens.llm import conversations as module
from clicklens.llm.conversations import conversation_digests, lightest_repairs, repair_summaries, repaired_turns
from clicklens.plans.workspace import materialize

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string, fault string"
BLANK = " \t\n\x0b\x0c\r"


def _cheapest(turns):
    """Try every sequence of edits of ``turns`` (initial, broken off, must go) that costs no more than deleting all."""
    best = [(4 * len(turns), "D" * len(turns))]

    def extend(at, cost, audit, roles):
        if cost > best[0][0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        for role in "ua":
            extend(at, cost + 3, audit + "I", roles + role)
        if at < len(turns):
            initial, broken, must_go = turns[at]
            extend(at + 1, cost + 4, audit + "D", roles)
            if not must_go:
                extend(at + 1, cost + 3 * broken, audit + "K", roles + initial)
                for role in "ua":
                    extend(at + 1, cost + 3 * broken + 3, audit + "R", roles + role)

    extend(0, 0, "", "")
    return best[0]


def test_agenda_finds_the_cheapest_and_first_repair():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suaux"), rng.random() < 0.3, rng.random() < 0.3) for _ in range(rng.randrange(0, 6))]
        marks = "".join("-" if gone else i.upper() if broken else i for i, broken, gone in turns)
        ways = lightest_repairs(marks, "")
        assert min(ways[end] for end in ("", "a") if end in ways) == _cheapest(turns)


def _expected(rows):
    """Faults, and the texts after the repair that ``audit`` spells, of one conversation's (turn, role, text)."""
    rows = sorted(((t, *(" " if v is None else v for v in texts)) for t, *texts in rows), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(BLANK)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[1][:1] for r in rows]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [(i or "x", f == "t", f in ("b", "d")) for i, f in zip(initials, faults)]
    return rows, turns, [gaps, *(faults.count(f) for f in ("b", "d", "t")), illegal]


def _text_after(rows, audit):
    lines, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            opened = len(lines) - (lines[0][0] == "s" if lines else 0)
            lines.append((role if edit == "K" else ("user", "assistant")[opened % 2]) + ":" + text)
    return "\n".join(lines)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    texts = ["Yes.", "Yes.", "No", "Why? \n", "", None, " \t", "One two.", "\xa0", "Ends!"]
    return {
        i: [
            (rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool"]), rng.choice(texts))
            for _ in range(rng.randrange(1, 6))
        ]
        for i in [None, *range(80)]
    }


def test_summaries_and_repaired_texts(spark, conversations):
    rows = [(i, *turn, 1, "x", "y") for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 500]], "conv_id long")
    summaries = materialize(repair_summaries(turns, ids))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, summaries)).collect()}
    found = {r.conv_id: r for r in summaries.collect()}
    assert found.keys() == {*conversations, 500} and summaries.count() == len(found)
    assert tuple(found[500]) == (500, 0, 0, 0, 0, 0, 0, "")
    for i, conversation in conversations.items():
        ordered, marks, faults = _expected(conversation)
        assert list(found[i][1:6]) == faults
        assert tuple(found[i][6:]) == _cheapest(marks)
        text = _text_after(ordered, found[i].audit)
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    assert repair_summaries(turns.limit(0)).count() == 0


def test_copies_go_and_the_first_of_equal_turns_stays(spark, monkeypatch):
    # a shuffle may deliver the rows in any order, here the copies first
    def copies_first(df):
        rows = materialize(df)
        return materialize(rows.coalesce(1).sortWithinPartitions(rows.fault.desc())) if "fault" in rows.columns else rows

    monkeypatch.setattr(module, "materialize", copies_first)
    turns = [(i, n, role, text) for i in range(20) for n, role, text in [(0, "user", "Why?"), (0, "user", "Why?"), (1, "assistant", "So.")]]
    found = repair_summaries(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.duplicate, r.cost, r.audit) for r in found] == [(1, 4, "KDK")] * 20


def test_long_conversation_is_repaired_in_parts(spark):
    # one conversation over many tasks: turn 100 is missing, every 50th text breaks off, also the last question
    turns = [(1, n, ("user", "assistant")[n % 2], f"Text {n}" + "." * (n % 50 > 0)) for n in range(3001) if n != 100]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(8)
    (row,) = repair_summaries(frame).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (1, 0, 0, 60, 1)
    # a question is put in before turn 101, and the last one goes
    assert row.cost == 59 * 3 + 3 + 4
    assert row.audit == "K" * 100 + "I" + "K" * 2899 + "D"
    lines = [r.role for r in repaired_turns(frame, repair_summaries(frame)).orderBy("place").collect()]
    assert lines == ["user", "assistant"] * 1500
