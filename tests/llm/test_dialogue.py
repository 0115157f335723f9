"""Conversation repair against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from exposure.llm.dialogue import Search, repair, repair_report

TURNS = "conv_id long, turn long, role string, text string, id string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair, from the last turn back to the first."""
    @cache
    def rest(i: int, state: str, inserted: int) -> tuple[int, str] | None:
        options = []
        wanted = "a" if state == "u" else "u"
        if i == len(turns):
            if state in ("", "a"):
                options.append((0, ""))
        else:
            role, fault = turns[i]
            later = [(4, "D", state)]
            if fault not in ("blank", "duplicate"):
                cut = 3 if fault == "truncated" else 0
                later.append((3 + cut, "R", wanted))
                if role[:1] == wanted or (state == "" and role[:1] == "s"):
                    later.append((cut, "K", role[:1]))
            for cost, edit, after in later:
                if (found := rest(i + 1, after, 0)) is not None:
                    options.append((cost + found[0], edit + found[1]))
        if inserted < 3 and (found := rest(i, wanted, inserted + 1)) is not None:
            options.append((3 + found[0], "I" + found[1]))
        return min(options, default=None)

    return rest(0, "", 0)


def run(turns) -> str:
    search = Search()
    return "".join(search.add(*t) for t in turns) + search.end()


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_the_cheapest_and_sort_first(seed):
    rnd = random.Random(seed)
    for _ in range(60):
        turns = [(rnd.choice(["user", "assistant", "system", "user", "tool", ""]), rnd.choice([None, None, None, "blank", "truncated"]))
                 for _ in range(rnd.randrange(12))]
        assert run(turns) == cheapest(turns)[1], turns


def test_long_undecided_conversations():
    """Two readings of users talking to themselves stay equally good to the end."""
    turns = [("user", None)] * 301
    assert run(turns) == cheapest(tuple(turns))[1]
    search = Search()
    emitted = sum(len(search.add("user" if i % 2 == 0 else "assistant", None)) for i in range(10_000))
    assert emitted > 9_990


def test_faults_repairs_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"), (1, 1, "assistant", "Hello!", "x"), (1, 4, "user", "cut o", "x"),
            (2, None, None, None, "x"), (2, 3, "system", "Be kind. \n", "x"), (2, 5, "user", " \t", "x"),
            (None, 1, "assistant", "Well.", "x"), (None, 0, "user", "So?", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.", "assistant:Hello!")),
        2: (1, 2, 0, 0, 1, 12, "DDD", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:So?", "assistant:Well.")),
    }
    edits = [tuple(r) for r in repair(turns).where("id = 1").collect()]
    assert edits[2] == (1, 1, "D", "duplicate", "assistant", None, "Hello!")
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_conversations_are_sound(spark, tiny):
    turns = spark.read.parquet(f"{tiny}/conversations.parquet").where("turn != 1")
    lines = {}
    for row in repair(turns).collect():
        if row.edit != "D":
            lines.setdefault(row.id, []).append(row.role[0])
    assert lines and all(SOUND.fullmatch("".join(roles)) for roles in lines.values())
