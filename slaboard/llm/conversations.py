"""Repairs conversations whose turns were lost, repeated, cut or given to the wrong speaker.

A sound conversation starts with at most one system turn, followed by pairs of a user's and an
assistant's turn. The cheapest edits that make a conversation sound are found by iterative-deepening
A*: a depth-first search that tries edits in alphabetical order and gives up a path once its cost and
the least cost of the turns left exceed a bound. The bound grows until a path gets through, so the
first one found is both the cheapest and, among equally cheap ones, the first in the alphabet.

Turns stream through tasks in order. A long conversation is edited in stretches: for each way the
repaired part can end, the cheapest edits so far are kept, so memory doesn't grow with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slaboard.session import ship_package

STRETCH = 512  # turns that one search covers
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # of leaving a truncated turn in
_SOUND, _TRUNCATED, _UNWANTED = range(3)
_SPACE = " \t\n\v\f\r"
_LEGAL = ("su", "ua", "au")
_ENDS = ("", "a")  # a repaired conversation is empty, or an assistant has the last word
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_BATCH = 1_000


def least_costs(turns: list[tuple[str, int]]) -> list[int]:
    """For each place in ``turns`` (initial of the role, fault), a cost that the turns from there on
    need at least. Unwanted turns must be deleted. Between the others, no edit mends more than two
    illegal neighbourhoods, and none that mends any costs less than 2."""
    costs, follower = [0], ""
    for initial, fault in reversed(turns):
        if fault == _UNWANTED:
            costs.append(costs[-1] + COSTS[DELETE])
        else:
            costs.append(costs[-1] + (fault == _TRUNCATED) * TRUNCATED_COST + (follower != "" and initial + follower not in _LEGAL))
            follower = initial
    return costs[::-1]


def _steps(turn: tuple[str, int] | None, end: str, may_insert: bool) -> list[tuple[str, int, int, str]]:
    """The edits possible at a turn (None: after the last) if the repaired turns so far end with role
    ``end``: edit, cost, turns consumed and the new end, in alphabetical order."""
    wanted = "a" if end == "u" else "u"
    inserts = [(INSERT, COSTS[INSERT], 0, wanted)] if may_insert else []
    if turn is None:
        return inserts
    initial, fault = turn
    steps = [(DELETE, COSTS[DELETE], 1, end), *inserts]
    if fault != _UNWANTED:
        extra = TRUNCATED_COST if fault == _TRUNCATED else 0
        if initial == wanted or (initial == "s" and end == ""):
            steps.append((KEEP, COSTS[KEEP] + extra, 1, initial))
        if initial != wanted:
            steps.append((REROLE, COSTS[REROLE] + extra, 1, wanted))
    return steps


def cheapest_edits(turns: list[tuple[str, int]], start: str = "", ends: tuple[str, ...] = _ENDS, last: bool = True) -> tuple[int, str] | None:
    """The cost and the initials of the cheapest edits, first in the alphabet among equally cheap
    ones, that lead from a repaired part ending with role ``start`` to one of ``ends``; None if there
    are none. Only the ``last`` stretch of a conversation may get turns inserted after its end."""
    least = least_costs(turns)
    failed: dict[tuple[int, str], int] = {}  # the most that could be spent from there without success
    for bound in range(least[0], 4 * len(turns) + 6):  # deleting almost all turns costs less than that
        edits: list[str] = []
        path = [(0, start, bound, iter(()))]
        while path:
            place, end, left, steps = path[-1]
            if len(path) > len(edits):  # a new place
                edits.append("")
                if place == len(turns) and end in ends:
                    return bound - left, "".join(edits)
                path[-1] = (place, end, left, steps := iter(_steps(turns[place] if place < len(turns) else None, end, last or place < len(turns))))
            for edit, cost, taken, new_end in steps:
                rest = left - cost
                if rest >= least[place + taken] and failed.get((place + taken, new_end), -1) < rest:
                    edits[-1] = edit
                    path.append((place + taken, new_end, rest, iter(())))
                    break
            else:
                failed[place, end] = max(left, failed.get((place, end), -1))
                path.pop()
                edits.pop()
    return None


@dataclass
class Repair:
    """The cheapest edits of a conversation's turns so far, and what they make of them."""

    cost: int = 0
    audit: str = ""
    digest: object = field(default_factory=hashlib.sha256)
    lines: tuple[str, ...] | None = None
    begun: bool = False

    def extended(self, cost: int, edits: str, end: str, turns: list[tuple[str, str]]) -> Repair:
        """This repair and the ``edits`` of the next ``turns`` (role, text) after a turn of role ``end``."""
        lines, rest = [], iter(turns)
        for edit in edits:
            role, text = ("", "") if edit == INSERT else next(rest)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = "assistant" if end == "u" else "user"
            end = role[:1]
            lines.append(f"{role}:{text}")
        digest = self.digest.copy()
        if lines:
            digest.update(("\n" * self.begun + "\n".join(lines)).encode("utf-8", "surrogatepass"))
        return Repair(self.cost + cost, self.audit + edits, digest, None if self.lines is None else (*self.lines, *lines), self.begun or bool(lines))


class Conversation:
    """Takes a conversation's turns in order and reports their faults and cheapest repair."""

    def __init__(self, with_text: bool, stretch: int = STRETCH):
        self.repairs = {"": Repair(lines=() if with_text else None)}
        self.stretch = stretch
        self.turns: list[tuple[str, str]] = []
        self.facts: list[tuple[str, int]] = []
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.latest = self.initial = None

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if len(self.turns) == self.stretch:
            self._settle(last=False)
        words = text.strip(_SPACE)
        truncated = bool(words) and not again and words[-1] not in ".!?"
        self.blank += not words
        self.duplicate += bool(words) and again
        self.truncated += truncated
        if turn is not None and turn != self.latest:
            self.first = turn if self.latest is None else self.first
            self.latest = turn
            self.distinct += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in _LEGAL
        self.initial = role[:1]
        self.turns.append((role, text))
        self.facts.append((self.initial, _UNWANTED if again or not words else _TRUNCATED if truncated else _SOUND))

    def _settle(self, last: bool) -> None:
        """Find the cheapest edits up to here for each role that the repaired turns can end with. All
        edits but the last stretch's end with one of a turn, so none is the beginning of another, and
        the alphabetically first ones stay so whatever follows."""
        best: dict[str, tuple] = {}
        for start, repair in self.repairs.items():
            for ends in [_ENDS] if last else ["", "s", "u", "a"]:
                found = cheapest_edits(self.facts, start, ends if last else (ends,), last)
                if found:
                    key = (repair.cost + found[0], repair.audit + found[1])
                    end = "" if last else ends
                    if end not in best or key < best[end][0]:
                        best[end] = (key, repair, found, start)
        self.repairs = {end: repair.extended(*found, start, self.turns) for end, (_, repair, found, start) in best.items()}
        self.turns, self.facts = [], []

    def report(self) -> tuple:
        self._settle(last=True)
        repair = self.repairs[""]
        gaps = 0 if self.latest is None else self.latest - self.first + 1 - self.distinct
        found = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, repair.cost, repair.audit, repair.digest.hexdigest())
        return found if repair.lines is None else (*found, "\n".join(repair.lines))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, with_text: bool = False) -> DataFrame:
    """A row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text) and of ``conversations``:

    * gaps: turn numbers missing between the least and the greatest; null ones don't count
    * blank, duplicate, truncated: turns without text, that repeat an earlier one's role and text, and
      that don't end with ``.``, ``!`` or ``?``; each turn counts for its first fault
    * illegal: neighbours other than system-user, user-assistant and assistant-user
    * cost, audit: of the cheapest edits, and their initials (Delete, Insert, Keep, Rerole)
    * repaired_sha256: of the repaired conversation, a line ``role:text`` for each turn
    * repaired: that text itself, if asked for by ``with_text``

    Turns are taken by number, those without one first, then by role and text. A null role or text is
    one space. A conversation without turns has zeros and an empty text. A digest needs a conversation's
    turns one after the other, so they go through one task, which holds ``STRETCH`` of them at a time."""
    ship_package(turns.sparkSession)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    if conversations is not None:
        nothing = F.lit(None).cast("string")
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast("long"), nothing, nothing))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (
        rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "again").select("conv_id", "turn", "role", "text", "again")
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_REPORT}{', repaired string' if with_text else ''}"
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, conversation, key_type = [], None, None, None

        def flush() -> pa.RecordBatch:
            columns = [list(column) for column in zip(*done, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *map(pa.array, columns[1:])], names)

        for batch in batches:
            key_type = batch.column(0).type
            for conv_id, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        done.append((current, *conversation.report()))
                    current, conversation = conv_id, Conversation(with_text)
                    if len(done) >= _BATCH:
                        yield flush()
                if role is not None:
                    conversation.add(turn, role, text, again)
        if conversation is not None:
            done.append((current, *conversation.report()))
            yield flush()

    return ordered.mapInArrow(run, schema)
