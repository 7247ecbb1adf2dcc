"""Cheapest repair of damaged conversations.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns may be kept, given another role or deleted,
and empty turns may be put in; each edit has a cost.

The repair of a conversation's end, from some row on and with some turn just
before it, is an item of a weighted deduction system: an item and one more edit
in front of it make the next item. Items wait on an agenda and are popped
lightest first. No deduction makes an item lighter than what it comes from, so a
popped item is final, and the search ends when the whole conversation is popped.
Items have to be told apart by cost and first edit only: equal first edits lead
to the same, already final, rest. So no strings of edits are compared.

The plan of each conversation is made from a few numbers per row. Whole texts are
read once, in order, to carry the plans out, and are never gathered.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tavola.sources.tables import store_for

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

#: What stands just before an item: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Turns that may follow each of them, by initial.
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Before an empty rest only these make a whole conversation.
COMPLETE = (NOTHING, ASSISTANT)

#: A row's fault: none, blank, seen before, or without an end.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: Longer conversations are planned without remembering the plan for the next one like it.
REMEMBERED_ROWS = 64
#: Rows of one batch of results.
OUTPUT_ROWS = 1000


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the ASCII-least one of several.

    ``rows`` has two characters a row: the initial of its role and its fault.
    """
    count = len(rows) // 2
    final: dict[tuple[int, int], tuple[int, str, tuple[int, int] | None]] = {}
    agenda = [(0, 0, "", state, None) for state in COMPLETE]
    while agenda:
        cost, length, edit, before, rest = heapq.heappop(agenda)
        item = (length, before)
        if item in final:
            continue
        final[item] = (cost, edit, rest)
        if item == (count, NOTHING):
            break
        # Put one more edit in front: an empty turn, or what becomes of the row before.
        row = 2 * (count - length - 1)
        initial, fault = (rows[row], int(rows[row + 1])) if row >= 0 else ("", BLANK)
        if row >= 0:
            heapq.heappush(agenda, (cost + DELETE_COST, length + 1, DELETE, before, item))
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for earlier, turns in FOLLOWS.items():
            for turn, state in turns.items():
                if state != before:
                    continue
                if turn in ROLES:
                    heapq.heappush(agenda, (cost + INSERT_COST, length, INSERT, earlier, item))
                if fault in (BLANK, DUPLICATE):
                    continue
                if turn == initial:
                    heapq.heappush(agenda, (cost + extra, length + 1, KEEP, earlier, item))
                if turn in ROLES:
                    heapq.heappush(agenda, (cost + extra + REROLE_COST, length + 1, REROLE, earlier, item))
    edits, item = [], (count, NOTHING)
    cost = final[item][0]
    while item is not None:
        _, edit, item = final[item]
        edits.append(edit)
    return cost, "".join(edits)


_remembered = lru_cache(maxsize=1 << 14)(cheapest_edits)


def planned(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Count a conversation's faults and plan its repair, from (turn, two characters) per row."""
    marks, gaps, last = [], 0, None
    for turn, mark in rows:
        marks.append(mark)
        if turn is not None:
            gaps += 0 if last is None else max(turn - last - 1, 0)
            last = turn
    faults = [int(mark[1]) for mark in marks]
    illegal = sum(one[0] + other[0] not in ("su", "ua", "au") for one, other in itertools.pairwise(marks))
    plan = _remembered if len(marks) <= REMEMBERED_ROWS else cheapest_edits
    yield gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *plan("".join(marks))


def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Carry a plan out: the repaired turns (position, role, text). The plan comes first, then (role, text) per row."""
    rows = iter(rows)
    _, _, audit = next(rows)
    before, position = NOTHING, 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)[:2]
        if edit == DELETE:
            continue
        turn = role[0] if edit == KEEP else next(t for t in FOLLOWS[before] if t in ROLES)
        yield position, role if edit == KEEP else ROLES[turn], text
        before, position = FOLLOWS[before][turn], position + 1


def digested(rows: Iterable[tuple]) -> Iterator[tuple]:
    """SHA-256 of the repaired turns, written role:text and joined by line ends."""
    digest = hashlib.sha256()
    for position, role, text in edited(rows):
        digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def _per_conversation(rows: DataFrame, handle: Callable[[Iterable[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Stream each conversation's rows, in their order, through ``handle``; conv_id is the first column."""
    names = ["conv_id", *(column.split()[0] for column in columns.split(", "))]

    def handled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        conversations = itertools.groupby(stream, itemgetter(0))
        results = ((conv_id, *result) for conv_id, group in conversations for result in handle(row[1:] for row in group))
        while some := list(itertools.islice(results, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in some], schema=schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = to_arrow_schema(rows.sparkSession.createDataFrame([], f"conv_id {kind}, {columns}").schema)
    return rows.mapInArrow(handled, f"conv_id {kind}, {columns}")


def _in_order(conversations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows (conv_id, turn, role, text, head, print), NULL roles and texts as one space, and the columns to sort by."""
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return rows.withColumns({"head": F.substring("text", 1, 40), "print": F.xxhash64("role", "text")}), ["turn", "role", "head", "print"]


def repair_plans(conversations: DataFrame) -> DataFrame:
    """How to repair each conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).

    Rows stand in the order of their turn, NULL first; rows of one turn in that
    of role and text. ``gaps`` counts missing turn numbers; the next three count
    rows by their first fault: blank, role and text seen earlier, no closing mark
    at the end. ``illegal`` counts neighbours whose roles do not follow each
    other. ``audit`` has one letter per edit: K(eep), R(erole), D(elete),
    I(nsert). Repeated rows are duplicates. NULL roles and texts count as one
    space.
    """
    rows, order = _in_order(conversations)
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5)), -1, 1)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    marks = rows.select("conv_id", *order, initial.alias("initial"), last.alias("last")).repartition("conv_id")
    earlier = F.row_number().over(W.partitionBy("conv_id", "print").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", BLANK).when(earlier, DUPLICATE).when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    marks = marks.withColumn("mark", F.concat("initial", fault.cast("string"))).sortWithinPartitions("conv_id", *order)
    return _per_conversation(marks.select("conv_id", "turn", "mark"), planned, PLAN)


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its rows in order: (conv_id, role, text, audit)."""
    rows, order = _in_order(conversations)
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "role", "text", "audit")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text). ``plans`` is :func:`repair_plans` of the same rows."""
    return _per_conversation(_with_plans(conversations, plans), edited, "position long, role string, text string")


def turn_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: (conv_id, repaired_sha256), over its turns as role:text lines."""
    return _per_conversation(_with_plans(conversations, plans), digested, "repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` with the digest of each repaired conversation."""
    plans = store_for(conversations.sparkSession, "conversation-repair").write("plans", repair_plans(conversations))
    return plans.join(turn_digests(conversations, plans), "conv_id")
