"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation is empty, or alternates between user and
assistant, begins with the user, ends with the assistant and may open with a
system turn. Turns that are blank, repeated, cut off or out of order break
that form. Every turn is kept, given another role or deleted, and empty turns
are inserted, at the least total cost.

The search runs over a conversation's turns with one path for each role that
may stand last. A path's weight is a single integer: its high digits are the
cost, and below them stands one digit for each edit made, first edit first,
zero where no edit is yet. The least integer therefore is the cheapest path
and, among equally cheap ones, that whose edits come first in the alphabet.
Edits that all paths agree on are final and leave the integers, so these stay
short and turns flow through, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "keep", "rerole", "delete", "insert"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that was cut off adds where it stays.
CUT_OFF_COST = 1
#: Digits in the order of the edits' initials; zero is the end.
_EDITS = (None, DELETE, INSERT, KEEP, REROLE)
_DIGIT = {edit: i for i, edit in enumerate(_EDITS)}
_BITS = 3
#: The initials of the roles that may follow each; the empty one is the start.
_FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
_ENDS = ("", "a")
#: Two insertions and a deleted system turn let any path go on as any other does, so one that costs more than this on top is lost.
_MOST_APART = 2 * COSTS[INSERT] + COSTS[DELETE]

EDITS = "turn long, fault string, out_of_order boolean, edit string, cost int, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class CheapestEdits:
    """The cheapest edits of the turns given so far, for each role that may stand last."""

    def __init__(self, width: int = 64):
        self.width = width
        self.paths = {"": (0, 0)}  # weight and number of edits
        self._insert()

    def _try(self, paths: dict, last: str, path: tuple[int, int], edit: str, cost: int) -> None:
        weight, n = path
        weight += (cost << _BITS * self.width) + (_DIGIT[edit] << _BITS * (self.width - 1 - n))
        if last not in paths or weight < paths[last][0]:
            paths[last] = weight, n + 1

    def _insert(self) -> None:
        for _ in range(2):  # a third insertion in a row would only repeat the first
            for last, path in list(self.paths.items()):
                for role in _FOLLOWS[last]:
                    if role != "s":
                        self._try(self.paths, role, path, INSERT, COSTS[INSERT])

    def add(self, initial: str, must_go: bool, cut_off: bool) -> None:
        """Take in the next turn, given by its role's initial and its faults."""
        paths: dict = {}
        for last, path in self.paths.items():
            self._try(paths, last, path, DELETE, COSTS[DELETE])
            if not must_go:
                for role in _FOLLOWS[last]:
                    if role == initial:
                        self._try(paths, role, path, KEEP, COSTS[KEEP] + cut_off * CUT_OFF_COST)
                    if role != "s":
                        self._try(paths, role, path, REROLE, COSTS[REROLE] + cut_off * CUT_OFF_COST)
        self.paths = paths
        self._insert()

    def _read(self, weight: int, count: int) -> list[str]:
        return [_EDITS[weight >> _BITS * (self.width - 1 - k) & (1 << _BITS) - 1] for k in range(count)]

    def settled(self) -> list[str]:
        """The edits that every path begins with, once there is no room for more; they are forgotten here."""
        if max(n for _, n in self.paths.values()) < self.width - 4:
            return []
        size = _BITS * self.width
        least = min(weight >> size for weight, _ in self.paths.values())
        self.paths = {last: p for last, p in self.paths.items() if (p[0] >> size) - least <= _MOST_APART}
        letters = {last: weight & (1 << size) - 1 for last, (weight, _) in self.paths.items()}
        one, differ = next(iter(letters.values())), 0
        for other in letters.values():
            differ |= one ^ other
        same = min((size - differ.bit_length()) // _BITS, *[n for _, n in self.paths.values()])
        out = self._read(one, same)
        wider = 0 if 4 * same > self.width else self.width
        self.width += wider
        self.paths = {
            last: (((weight >> size) - least << _BITS * self.width) + ((letters[last] << _BITS * same & (1 << size) - 1) << _BITS * wider), n - same)
            for last, (weight, n) in self.paths.items()}
        return out

    def finished(self) -> list[str]:
        """The rest of the cheapest edits that leave a well-formed conversation."""
        return self._read(*min(self.paths[last] for last in _ENDS if last in self.paths))


class _Conversation:
    """The turns of one conversation whose edits are not settled yet."""

    def __init__(self, key):
        self.key, self.search, self.turns, self.before, self.last = key, CheapestEdits(), deque(), None, ""

    def add(self, turn, role, text, fault) -> list[tuple]:
        initial = (role or "")[:1]
        out_of_order = self.before is not None and initial not in (_FOLLOWS.get(self.before) or ())
        self.before = initial or "?"
        self.turns.append((turn, role, text, fault, out_of_order))
        self.search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
        return self.rows(self.search.settled())

    def rows(self, edits: list[str]) -> list[tuple]:
        out = []
        for edit in edits:
            turn, role, text, fault, out_of_order = (None, None, "", None, False) if edit == INSERT else self.turns.popleft()
            cost = COSTS[edit] + CUT_OFF_COST * (fault == "truncated" and edit != DELETE)
            if edit in (REROLE, INSERT):
                role = "assistant" if self.last == "u" else "user"
            if edit == DELETE:
                role = text = None
            else:
                self.last = role[:1]
            out.append((self.key, turn, fault, out_of_order, edit, cost, role, text))
        return out


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Every edit of the cheapest repair, in order: ``id_col`` and the columns of :data:`EDITS`.

    Turns are taken by number, those without one first and equal ones by role
    and text. A turn's first fault counts: ``blank`` (nothing but ASCII white
    space, or null), ``duplicate`` (role and text stood earlier) or
    ``truncated`` (does not end in a full stop, exclamation or question mark).
    Blank and duplicate turns must go. ``out_of_order`` marks a turn whose role
    cannot follow the one before. ``role`` and ``text`` are those after the
    repair, null for deleted turns; inserted turns are empty and have no
    number. A null or unknown role never stays.

    A conversation's edits lie in one partition in their order. One task reads
    them, as their order demands, but holds only turns not settled yet.
    """
    id_type = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).repartition("id")
    said = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    same = Window.partitionBy("id", "role", F.xxhash64("text")).orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("fault", fault).sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, current, out = ["id", *[c.split()[0] for c in EDITS.split(", ")]], None, []
        for b in batches:
            for key, turn, role, text, fault in zip(*[b[c].astype(object).where(b[c].notna(), None) for c in ("id", "turn", "role", "text", "fault")], strict=True):
                if current is None or current.key != key:
                    out += current.rows(current.search.finished()) if current else []
                    current = _Conversation(key)
                out += current.add(turn, role, text, fault)
            yield pd.DataFrame(out, columns=columns, dtype="object")
            out = []
        if current:
            yield pd.DataFrame(current.rows(current.search.finished()), columns=columns, dtype="object")

    return rows.mapInPandas(repair, f"id {id_type}, {EDITS}").withColumnRenamed("id", id_col)


class _Report:
    """Running totals over one conversation's edits."""

    def __init__(self, key):
        self.key, self.faults, self.illegal, self.cost, self.audit = key, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
        self.first = self.last = None
        self.numbers, self.lines, self.digest = 0, 0, hashlib.sha256()

    def add(self, turn, fault, out_of_order, edit, cost, role, text) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += out_of_order
        self.cost += cost
        self.audit.append(edit[0].upper())
        if edit != DELETE:
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """A row per conversation of :func:`repair_conversations`: ``id_col`` and the columns of :data:`REPORT`.

    ``gaps`` counts the missing turn numbers between the first and the last,
    ``audit`` has the edits' initials, and ``repaired_sha256`` digests the
    repaired ``role:text`` lines. ``edits`` must come as they were returned.
    """
    id_type = edits.schema[id_col].dataType.simpleString()

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, current = ["id", *[c.split()[0] for c in REPORT.split(", ")]], None
        for b in batches:
            out = []
            for key, *edit in zip(*[b[c].astype(object).where(b[c].notna(), None) for c in b.columns], strict=True):
                if current is None or current.key != key:
                    out += [current.row()] if current else []
                    current = _Report(key)
                current.add(*edit)
            yield pd.DataFrame(out, columns=columns, dtype="object")
        if current:
            yield pd.DataFrame([current.row()], columns=columns, dtype="object")

    return edits.mapInPandas(report, f"id {id_type}, {REPORT}").withColumnRenamed("id", id_col)
