"""Secret scanning through an inverted trigram index.

Each rule is a regular expression. The trigrams that every match must contain are
derived from the expression itself as a Boolean query (any of several sets, all
trigrams of a set). The index lists, per trigram, the documents that hold it; a
rule's expression then runs only on documents whose postings satisfy its query.
Rules without a mandatory trigram run on every document. Everything is built-in
column functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and, where only a part of the match is the
    secret, the group holding that part and the length it must have."""

    kind: str
    pattern: str
    ignore_case: bool = False
    value_group: int = 0
    min_length: int = 1

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ignore_case=True, value_group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all trigrams of one set.

    Empty when some match needs no trigram at all.
    """
    def close(state: tuple[frozenset[str], str]) -> tuple[frozenset[str], str]:
        needed, run = state
        return needed | {run[i:i + 3] for i in range(len(run) - 2)}, ""

    def follow(items, states: set) -> set:
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                states = {(needed, run + chr(arg).lower()) for needed, run in states}
            elif name == "SUBPATTERN":
                states = follow(arg[3], states)
            elif name == "BRANCH":
                states = set().union(*(follow(branch, states) for branch in arg[1]))
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
                states = states | follow(arg[2], states)
            else:
                states = {close(state) for state in states}
        return states

    sets = {close(state)[0] for state in follow(regex_parser.parse(pattern), {(frozenset(), "")})}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The index: one row (trigram, id) for each document that holds the trigram, in either case."""
    lowered = F.lower(text_col)
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_lowered"), t))
    return (docs.select(F.col(id_col).alias("id"), lowered.alias("_lowered"))
            .select(F.explode(present).alias("trigram"), "id"))


def _satisfies(held: Column, query: list[frozenset[str]]) -> Column:
    met = F.lit(False)
    for trigrams in query:
        wanted = F.array(*map(F.lit, sorted(trigrams)))
        met = met | (F.size(F.array_intersect(held, wanted)) == len(trigrams))
    return F.coalesce(met, F.lit(False))


STRETCH = 256
_SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches as spans in code points, too short values dropped.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions. Adding a span copies those before it, so spans are
    gathered in stretches of ``STRETCH`` matches first.
    """
    pieces = F.arrays_zip(
        F.split(text, rule.expression, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.expression), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.expression), F.lit(rule.value_group)).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(piece["value"]) >= rule.min_length, F.array(span)).otherwise(F.array())
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans")).cast(
            f"struct<at:bigint,spans:array<{_SPAN}>>")

    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().alias("spans")).cast(f"struct<at:bigint,spans:array<{_SPAN}>>")

    def all_spans(found: Column) -> Column:
        def add_stretch(state: Column, number: Column) -> Column:
            stretch = F.aggregate(F.slice(found, number * STRETCH + 1, F.lit(STRETCH)), begin(state["at"]), add)
            return F.transform(F.array(stretch), lambda s: F.struct(
                s["at"].alias("at"), F.concat(state["spans"], s["spans"]).alias("spans")))[0]

        stretches = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / STRETCH).cast("int"))
        return F.aggregate(stretches, begin(F.lit(0)), add_stretch, lambda s: s["spans"])

    # As the element of an array the pieces are worked out once for all stretches.
    return F.when(text.rlike(rule.expression), F.transform(F.array(pieces), all_spans)[0])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret of every document: (id, secrets), an array of (start, rank, kind, end).

    One row per input row, repeated rows and null ids included. Positions count code
    points, ``end`` is exclusive; the array is ordered by start, then by the order of
    ``rules``. Null and empty texts have no secrets.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted(set().union(*(s for q in queries.values() for s in q)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    if trigrams:
        # Stored, so that the join below is planned by the true size of the candidates.
        postings = materialize(trigram_postings(docs, trigrams, id_col, text_col), "trigram-index")
        held = postings.groupBy(F.col("id").alias("_id")).agg(F.collect_set("trigram").alias("held"))
        texts = texts.join(held, F.col("id").eqNullSafe(F.col("_id")), "left")
    else:
        texts = texts.withColumn("held", F.lit(None).cast("array<string>"))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(F.col("body"), rule, rank)
        if queries[rule.kind]:
            spans = F.when(_satisfies(F.col("held"), queries[rule.kind]), spans)
        found.append(F.coalesce(spans, F.array().cast(f"array<{_SPAN}>")))
    return texts.select("id", F.array_sort(F.concat(*found)).alias("secrets"))
