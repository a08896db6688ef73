"""Repair of damaged conversations with the cheapest edits.

A good conversation may open with a system turn, and then user and assistant take
turns, the assistant last.  A repair is a derivation: an item says that the turns up
to some place are repaired and which role spoke last, and each edit deduces another
item from it.  Knuth's algorithm takes items from an agenda, the lightest first; an
item taken is final, since no edit makes a repair lighter or changes the order of two.

A long conversation is cut into runs of turns that are repaired on their own, once for
each role that may have spoken before.  Runs are then joined by the roles between them,
so one conversation can be spread over many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; a turn kept as it is costs nothing
ROLES = {"u": "user", "a": "assistant"}
RUN_TURNS = 16
SALTS = 16  # parts of a conversation's equal turns while later copies are looked for

_BLANKS = r"\x20\x09-\x0D"
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # who must speak after whom
_LEGAL = {"su", "ua", "au"}
_ENDS = ("", "a")

_SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
_TURNS = "conv_id long, place long, role string, text string"


def _fits(role: str, after: str) -> bool:
    return role == _NEXT[after] or (role == "s" and after == "")


@lru_cache(maxsize=100_000)
def lightest_repairs(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The lightest repair (cost, audit) of ``turns`` after the role ``before``, for each role it can end with.

    ``turns`` has a letter a turn: its role's initial (``x`` for unknown ones), a capital
    if its text breaks off, or ``-`` if it must go.  The audit has the initial of each edit.
    """
    agenda = [(0, "", 0, before)]
    final = {}
    while agenda:
        cost, audit, at, role = heapq.heappop(agenda)
        if (at, role) in final:
            continue
        final[at, role] = cost, audit
        spoken = _NEXT[role]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, spoken))
        if at == len(turns):
            continue
        heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, role))
        if turns[at] != "-":
            kept = cost + UNFINISHED * turns[at].isupper()
            heapq.heappush(agenda, (kept + REROLE, audit + "R", at + 1, spoken))
            if _fits(turns[at].lower(), role):
                heapq.heappush(agenda, (kept, audit + "K", at + 1, turns[at].lower()))
    return {role: way for (at, role), way in final.items() if at == len(turns)}


class Run(NamedTuple):
    """What is known about some consecutive turns of a conversation."""

    low: int | None  #: smallest and largest turn number
    high: int | None
    numbers: int  #: distinct turn numbers
    first: str | None  #: initials of the first and last role
    last: str | None
    illegal: int  #: neighbours that may not follow each other
    faults: tuple[int, int, int]  #: blank, duplicate and truncated turns
    ways: dict[str, dict[str, tuple[int, str]]]  #: lightest repairs by the roles before and at the end


def _run(turns: list[tuple]) -> Run:
    """A run of a few turns (number, role's initial, fault)."""
    numbers = [n for n, _, _ in turns if n is not None]
    initials = [i for _, i, _ in turns]
    marks = ""
    for _, initial, fault in turns:
        mark = initial if initial in ("s", "u", "a") else "x"
        marks += "-" if fault in ("b", "d") else mark.upper() if fault == "t" else mark
    return Run(
        low=min(numbers, default=None),
        high=max(numbers, default=None),
        numbers=len(set(numbers)),
        first=initials[0] if turns else None,
        last=initials[-1] if turns else None,
        illegal=sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        faults=tuple(sum(f == fault for _, _, f in turns) for fault in "bdt"),
        ways={before: lightest_repairs(marks, before) for before in _NEXT},
    )


def _joined(a: Run, b: Run) -> Run:
    """Two runs that follow each other as one."""
    ways = {}
    for before, middle in a.ways.items():
        ends = ways[before] = {}
        for role, (cost, audit) in middle.items():
            for end, (more, edits) in b.ways[role].items():
                way = cost + more, audit + edits
                ends[end] = min(ends.get(end, way), way)
    between = a.last is not None and b.first is not None and a.last + b.first not in _LEGAL
    return Run(
        low=b.low if a.low is None else a.low,
        high=a.high if b.high is None else b.high,
        numbers=a.numbers + b.numbers - (a.high is not None and a.high == b.low),
        first=b.first if a.first is None else a.first,
        last=a.last if b.last is None else b.last,
        illegal=a.illegal + b.illegal + between,
        faults=tuple(x + y for x, y in zip(a.faults, b.faults)),
        ways=ways,
    )


def _all_joined(runs: list[Run]) -> Run:
    while len(runs) > 1:
        pairs = [_joined(a, b) for a, b in zip(runs[::2], runs[1::2])]
        runs = pairs + runs[len(pairs) * 2 :]
    return runs[0]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


_RUN_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("at", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
     ("numbers", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
     ("faults", pa.list_(pa.int64())), ("ways", pa.list_(pa.list_(pa.string())))]
)
_RUN_COLUMNS = (
    "conv_id long, at long, low long, high long, numbers long, first string, last string,"
    " illegal long, faults array<long>, ways array<array<string>>"
)
_SUMMARY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)
_TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _task_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns (conv_id, turn, initial, fault, part) of a task as one run for each conversation."""

    def runs() -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
            parts, at = [], None
            while some := list(islice(group, RUN_TURNS)):
                at = some[0][4] if at is None else at
                parts.append(_run([row[1:4] for row in some if row[2] is not None]))
            run = _all_joined(parts)
            ways = [[a, b, str(cost), audit] for a, ends in run.ways.items() for b, (cost, audit) in ends.items()]
            yield conv_id, at, *run[:6], list(run.faults), ways

    yield from _batches(runs(), _RUN_SCHEMA)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each conversation, in order, as its faults and lightest repair."""

    def read(row: tuple) -> Run:
        ways = {before: {} for before in _NEXT}
        for before, end, cost, audit in row[9]:
            ways[before][end] = int(cost), audit
        return Run(*row[2:8], tuple(row[8]), ways)

    def summaries() -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
            run = _all_joined([read(row) for row in group])
            gaps = 0 if run.low is None else run.high - run.low + 1 - run.numbers
            yield conv_id, gaps, *run.faults, run.illegal, *min(run.ways[""][end] for end in _ENDS if end in run.ways[""])

    yield from _batches(summaries(), _SUMMARY_SCHEMA)


def _faulty(turns: DataFrame) -> DataFrame:
    """The turns with their role's ``initial`` and first ``fault``: b(lank), d(uplicate), t(runcated) or none."""
    same = ["conv_id", "role", "text"]
    order = F.asc_nulls_first("turn")
    salt = F.pmod(F.xxhash64("turn"), F.lit(SALTS))
    later = F.row_number().over(Window.partitionBy(*same, salt).orderBy(order)) > 1
    rows = materialize(turns.withColumn("again", later))
    # only the first copies of each part still have to be compared
    first = rows.where(~F.col("again")).withColumn("again", F.row_number().over(Window.partitionBy(*same).orderBy(order)) > 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_BLANKS}]"), "b")
        .when(F.col("again"), "d")
        .when(~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), "t")
        .otherwise("")
    )
    return first.unionByName(rows.where("again")).select(
        "conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )


def _plain(turns: DataFrame) -> DataFrame:
    """The four columns of a conversation table; a null role or text is one blank."""
    blank: Column = F.lit(" ")
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"),
    )


def repair_summaries(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first, equal numbers by role and text.  A turn is
    ``blank``, ``duplicate`` (its role and text came before) or ``truncated`` (its text does
    not end in ``.``, ``!`` or ``?``); the first of these counts.  ``gaps`` are missing turn
    numbers, ``illegal`` the neighbours whose roles may not follow each other.  ``audit``
    spells the edits in order: Keep, Rerole, Delete, Insert; of repairs of equal ``cost`` the
    first in the alphabet is taken.

    Each ``conv_id`` of ``conversations``, if given, has a row also without turns: no faults,
    no edits.  Null ids form one conversation.  An empty table gives an empty result.
    """
    rows = _faulty(_plain(turns))
    if conversations is not None:
        absent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(absent, allowMissingColumns=True)
    # of equal rows the copies come after the one that stays, in whatever order a shuffle delivers them
    copy = F.coalesce(F.col("fault") == "d", F.lit(False))
    order = ["conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text"), copy]
    ordered = materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    runs = ordered.select("conv_id", "turn", "initial", "fault", F.spark_partition_id().cast("long").alias("part"))
    return (
        runs.mapInArrow(_task_runs, _RUN_COLUMNS)
        .repartition("conv_id").sortWithinPartitions("conv_id", "at")
        .mapInArrow(_summaries, _SUMMARY)
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit, which comes before its turns."""

    def turns() -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
            audit, before, place = next(group)[1], "", 0
            for edit in audit:
                role, text = (None, "") if edit == "I" else next(group)[2:]
                if edit == "D":
                    continue
                if edit != "K":
                    role = ROLES[_NEXT[before]]
                before = role[0]
                yield conv_id, place, role, text
                place += 1

    yield from _batches(turns(), _TURN_SCHEMA)


def repaired_turns(turns: DataFrame, summaries: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``place`` from 0, ``role``, ``text``) after the edits of their ``summaries``.

    A conversation's turns come in order, in one partition; they pass through a task
    one after the other.
    """
    rows = _plain(turns).unionByName(summaries.select("conv_id", "audit"), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text").mapInArrow(_repaired, _TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
            whole = hashlib.sha256()
            for _, place, role, text in group:
                whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, whole.hexdigest()

    yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, written as lines of ``role:text``."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
