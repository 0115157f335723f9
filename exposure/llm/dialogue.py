"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turn, ending
with the assistant. Each turn is kept, given another role or deleted, and empty turns may be
inserted. A Viterbi search keeps one cheapest path of edits for each state that the
conversation can be in. The paths form a tree of back pointers with reference counts. As soon
as all of them share a stretch, its edits are certain and go out, so memory holds only what is
still undecided. Of two equally cheap paths the one whose edits sort first survives.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.llm.batches import map_rows

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Added when a turn that was cut off stays in the conversation.
TRUNCATED_COST = 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANKS = r"\x20\x09-\x0D"
EDITS_DDL = "turn long, edit string, fault string, old_role string, role string, text string"
#: Undecided turns beyond this many bytes wait on disk.
WAITING_BYTES = 32 << 20


class Branch:
    """Edits that one or more surviving paths have in common, after those of the parent."""

    __slots__ = ("parent", "edits", "uses")

    def __init__(self, parent: Branch | None, edits: str = ""):
        self.parent, self.edits, self.uses = parent, bytearray(edits, "ascii"), 0
        if parent is not None:
            parent.uses += 1

    def release(self) -> None:
        """One user less; a branch that nobody uses gives up its parent."""
        branch = self
        while branch is not None:
            branch.uses -= 1
            if branch.uses:
                return
            branch = branch.parent

    def join_parents(self) -> Branch:
        """Take over parents that have no other user, all the way up; returns the top branch."""
        branch = self
        while (parent := branch.parent) is not None:
            if parent.uses == 1 and parent.parent is not None:
                parent.edits += branch.edits
                branch.edits, branch.parent = parent.edits, parent.parent
            elif parent.parent is None:
                return branch
            else:
                branch = parent
        return branch

    def line(self) -> list[Branch]:
        branches = [self]
        while branches[-1].parent is not None:
            branches.append(branches[-1].parent)
        return branches[::-1]


def sorts_first(a: Branch, a_edit: str, b: Branch, b_edit: str) -> bool:
    """Whether path ``a`` with one more edit sorts before path ``b`` with one more.

    From one state, each edit leads to a state of its own, so two paths differ in the first
    edit after they part. Their whole undecided rest is thus compared by that edit. Equally
    cheap paths to one state are never the beginning of each other, since an edit that takes
    no turn costs something.
    """
    left, right = a.line(), b.line()
    shared = 0
    while shared < min(len(left), len(right)) and left[shared] is right[shared]:
        shared += 1
    first = left[shared].edits[:1].decode() if shared < len(left) else a_edit
    second = right[shared].edits[:1].decode() if shared < len(right) else b_edit
    return first < second


class Search:
    """The surviving paths of one conversation."""

    def __init__(self):
        self.root = Branch(None)
        self.paths: dict[str, tuple[int, Branch]] = {EMPTY: (0, self.root)}
        self.root.uses += 1

    def _offer(self, paths: dict, state: str, cost: int, branch: Branch, edit: str) -> None:
        held = paths.get(state)
        if held is None or cost < held[0] or (cost == held[0] and sorts_first(branch, edit, held[1], held[2])):
            paths[state] = (cost, branch, edit)

    def _insert(self) -> None:
        """Let paths go on by inserted turns, and drop those that can no longer win."""
        for sources, target in (((EMPTY, SYSTEM, ASSISTANT), USER), ((USER,), ASSISTANT)):
            held = self.paths.get(target)
            offers = {target: (*held, "")} if held else {}
            for state in sources:
                if state in self.paths:
                    cost, branch = self.paths[state]
                    self._offer(offers, target, cost + COSTS["I"], branch, "I")
            if target in offers and offers[target][2]:
                cost, branch, edit = offers[target]
                self.paths[target] = (cost, grown := Branch(branch, edit))
                grown.uses += 1
                if held:
                    held[1].release()
        done = self.paths[ASSISTANT][0]
        # What may follow these states can also follow an assistant turn, at most for a deleted system turn.
        for state, lead in ((EMPTY, COSTS["D"]), (SYSTEM, 0)):
            if state in self.paths and self.paths[state][0] > done + lead:
                self.paths.pop(state)[1].release()

    def add(self, role: str, fault: str | None) -> str:
        """Take the next turn; returns the edits that are now certain."""
        self._insert()
        found: dict = {}
        for state, (cost, branch) in self.paths.items():
            self._offer(found, state, cost + COSTS["D"], branch, "D")
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
            wanted = ASSISTANT if state == USER else USER
            if role[:1] == wanted or (state == EMPTY and role[:1] == SYSTEM):
                self._offer(found, role[:1], stays + COSTS["K"], branch, "K")
            self._offer(found, wanted, stays + COSTS["R"], branch, "R")
        self._survive({state: (cost, Branch(branch, edit)) for state, (cost, branch, edit) in found.items()})
        return self._certain()

    def _survive(self, paths: dict) -> None:
        for _, branch in paths.values():
            branch.uses += 1
        for _, branch in self.paths.values():
            branch.release()
        self.paths = paths

    def _certain(self) -> str:
        tops = {id(top): top for top in (branch.join_parents() for _, branch in self.paths.values())}
        if len(tops) > 1 or self.root in tops.values():
            return ""
        (self.root,) = tops.values()
        self.root.parent = None
        edits, self.root.edits = self.root.edits.decode(), bytearray()
        return edits

    def end(self) -> str:
        """The remaining edits of the cheapest path to a sound conversation."""
        self._insert()
        ends = {}
        for state in (EMPTY, ASSISTANT):
            if state in self.paths:
                cost, branch = self.paths[state]
                self._offer(ends, "end", cost, branch, "")
        return b"".join(branch.edits for branch in ends["end"][1].line()).decode()


class Waiting:
    """Turns whose edit is undecided, first in, first out."""

    def __init__(self):
        self._file = SpooledTemporaryFile(max_size=WAITING_BYTES)
        self._next = self._end = 0

    def put(self, row: tuple) -> None:
        self._file.seek(self._end)
        pickle.dump(row, self._file)
        self._end = self._file.tell()

    def take(self) -> tuple:
        self._file.seek(self._next)
        row = pickle.load(self._file)
        self._next = self._file.tell()
        if self._next == self._end:
            self._next = self._end = 0
        return row


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of consecutive conversations, from (conversation, turn, role, text, fault) in order."""
    waiting, search, current, last = Waiting(), None, None, EMPTY

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal last
        for edit in edits:
            turn, role, text, fault = (None, None, "", None) if edit == "I" else waiting.take()
            new = None if edit == "D" else role if edit == "K" else ROLES[ASSISTANT if last == USER else USER]
            last = last if new is None else new[:1]
            yield current, turn, edit, fault, role, new, text

    for conversation, turn, role, text, fault in rows:
        if search is None or conversation != current:
            if search is not None:
                yield from apply(search.end())
            search, current, last = Search(), conversation, EMPTY
        waiting.put((turn, role, text, fault))
        yield from apply(search.add(role or "", fault))
    if search is not None:
        yield from apply(search.end())


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation, one row each, in order within a partition.

    ``turns`` has ``turn``, ``role`` and ``text``; turns of one number are ordered by role and
    text, and those without a number come first. ``edit`` is K (kept), R (new role), D (deleted)
    or I (inserted); ``role`` is the repaired one, NULL when deleted. ``fault`` is ``blank``
    (also a NULL text), ``duplicate`` (role and text stood earlier) or ``truncated`` (no mark at
    the end). A NULL or unknown role is never kept. Turns without a conversation form one.

    A conversation is read by one task, as one stream that it never holds: its edits depend on
    each other from end to end.
    """
    earlier = Window.partitionBy("id", "role", F.sha2("text", 256)).orderBy("turn")
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(f"[^{BLANKS}]")
    fault = (F.when(blank, "blank").when(F.col("_seen") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))
    # One shuffle: both orders lie within the partitions of the conversations.
    rows = (turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text").repartition("id")
            .withColumn("_seen", F.row_number().over(earlier)).withColumn("fault", fault)
            .sortWithinPartitions("id", "turn", "role", "text", "_seen").select("id", "turn", "role", "text", "fault"))
    return map_rows(rows, _edited, f"id {rows.schema['id'].dataType.simpleString()}, {EDITS_DDL}")


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its consecutive edits."""
    for conversation, rows in groupby(edits, key=itemgetter(0)):
        faults, turns, audit, text = Counter(), [None, None, 0], bytearray(), sha256()
        illegal = cost = 0
        before, first = None, True
        for _, turn, edit, fault, old_role, role, content in rows:
            audit += edit.encode()
            cost += COSTS[edit]
            if edit != "I":
                faults[fault] += 1
                initial = (old_role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != turns[1]:
                    turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            if edit != "D":
                cost += TRUNCATED_COST if fault == "truncated" else 0
                text.update(f"{'' if first else chr(10)}{role}:{content}".encode())
                first = False
        gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
        yield (conversation, gaps, *(faults[f] for f in ("blank", "duplicate", "truncated")), illegal, cost,
               audit.decode(), text.hexdigest())


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, its faults, the cheapest edits and a digest of the repaired text.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` turns whose
    role can't follow the one before. ``audit`` is the edits in order (see :func:`repair`), and
    ``repaired_sha256`` covers the lines ``role:text``.
    """
    edits = repair(turns, id_col)
    kind = edits.schema["id"].dataType.simpleString()
    return map_rows(edits, _reports, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired_sha256 string").withColumnRenamed("id", id_col)
