"""Removal of long byte strings that occur more than once in a corpus.

No suffixes are sorted: strings of ``LENGTH`` bytes are compared by 64-bit fingerprints,
their buckets. Each position first has the bucket of its byte; the bucket of twice the
length follows from those at the position and at the offset behind it. Equal strings so
share a bucket in all parts of the corpus, which ranks from sorting one part would not give.

Only few buckets have to be compared across the corpus. Neighbouring positions whose
strings share the same least ``SEED``-byte bucket form a run. A run whose seed occurs
nowhere else holds no repeat, and one whose seed always stands in the same run is
repeated as a whole. Only the positions of the other runs, at the edges of repeated
passages, are looked up one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.hashing import mix
from exposure.llm.parts import count_parts, pack_parts, read_part, shard_bounds
from exposure.session import materialize

LENGTH, SEED = 200, 100
_SPAN = LENGTH - SEED + 1
_CHUNK = 1 << 18
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
ONCE, REPEATED, MIXED = 0, 1, 2
ASKED = "shard int, part int, keys binary, runs binary, states binary"
ANSWERS = "part int, step int, shard int, states binary"
KEPT = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from those at each position and ``offset`` bytes later."""
    longer = buckets[:-offset] * _FACTOR
    longer ^= longer >> np.uint64(32)
    longer += buckets[offset:]
    longer *= _FACTOR
    longer ^= longer >> np.uint64(29)
    return longer


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


class PartStrings:
    """The strings of ``LENGTH`` bytes in a part's texts, and their runs.

    Texts too short to hold one are left out; the others stand behind one another.
    ``buckets`` has an entry per string start; ``valid`` strings lie within one text.
    """

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(text) for text in texts], dtype=np.int64)
        self.long = self.sizes >= LENGTH
        self.begins = np.cumsum(np.where(self.long, self.sizes, 0)) - np.where(self.long, self.sizes, 0)
        buckets, starts, sizes, keys, marks, odd = [], [], [], [], [], []
        at, waiting = 0, []
        for text in [*(t for t, long in zip(texts, self.long, strict=True) if long), None]:
            if waiting and (text is None or sum(map(len, waiting)) + len(text) > _CHUNK):
                found = self._runs(waiting)
                buckets.append(found[0])
                for total, some in zip((starts, sizes, keys, marks, odd), found[1:], strict=True):
                    total.append(some)
                starts[-1] = starts[-1] + at
                at += len(found[0])
                waiting = []
            if text is not None:
                waiting.append(text)
        empty = np.empty(0, dtype=np.uint64)
        self.buckets, self.keys, self.marks = (np.concatenate(x) if x else empty for x in (buckets, keys, marks))
        self.starts, self.lengths = (np.concatenate(x) if x else empty.astype(np.int64) for x in (starts, sizes))
        self.odd = np.concatenate(odd) if odd else empty.astype(np.bool_)

    @staticmethod
    def _runs(texts: list[bytes]) -> tuple:
        """(buckets, run starts, run lengths, seeds, run fingerprints, whether a run may repeat itself)."""
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        seeds, reach = _BYTES[data], 1
        while 2 * reach <= SEED:
            seeds, reach = refine(seeds, reach), 2 * reach
        seeds = refine(seeds, SEED - reach)
        buckets = refine(seeds, LENGTH - SEED)
        least = _slide(seeds, _SPAN, np.minimum)
        ends = np.cumsum([len(text) for text in texts])
        valid = np.ones(len(data), dtype=np.bool_)
        for end in ends:
            valid[end - LENGTH + 1:end] = False
        valid = valid[:len(least)]
        change = np.ones(len(least), dtype=np.bool_)
        change[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
        starts = np.flatnonzero(change)
        lengths = np.diff(starts, append=len(least))
        starts, lengths = starts[valid[starts]], lengths[valid[starts]]
        keys = least[starts]
        marks = mix(mix(buckets[starts] * np.uint64(3) + buckets[starts + lengths - 1]) + lengths.astype(np.uint64))
        # A seed that comes twice within reach may mean that a run repeats its own strings.
        padded = np.concatenate([np.zeros(_SPAN - 1, np.uint64), least, np.zeros(_SPAN - 1, np.uint64)])
        places = np.flatnonzero(_slide(padded, _SPAN, np.maximum) == seeds)
        order = np.lexsort((places, seeds[places]))
        close = (np.diff(seeds[places][order]) == 0) & (np.diff(places[order]) <= 2 * LENGTH)
        odd = np.isin(keys, seeds[places][order][1:][close]) | (lengths > LENGTH)
        padding = np.zeros(len(data) - len(buckets), dtype=np.uint64)
        return np.concatenate([buckets, padding]), starts, lengths, keys, marks, odd

    def positions(self, runs: np.ndarray) -> np.ndarray:
        """All string starts of the chosen runs."""
        lengths = self.lengths[runs]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.repeat(self.starts[runs], lengths) + inside


def _combine(keys: np.ndarray, marks: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with a mark and the joint state of their entries, and each entry's place among them."""
    known, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    if not len(known):
        return known, marks, states, place
    order = np.argsort(place, kind="stable")
    starts = np.cumsum(count) - count
    low, high = np.minimum.reduceat(marks[order], starts), np.maximum.reduceat(marks[order], starts)
    state = np.maximum(np.maximum.reduceat(states[order], starts), np.where(count > 1, REPEATED, ONCE))
    return known, low, np.where(low != high, MIXED, state).astype(np.uint8), place


def _questions(part: int, shards: int, keys: np.ndarray, marks: np.ndarray, states: np.ndarray) -> pd.DataFrame:
    bounds = shard_bounds(keys, shards)
    rows = [(shard, part, keys[a:b].tobytes(), marks[a:b].tobytes(), states[a:b].tobytes())
            for shard, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
    return pd.DataFrame(rows, columns=["shard", "part", "keys", "runs", "states"])


def _ask_runs(shards: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        strings = PartStrings(read_part(rows)[2])
        marks = (strings.marks >> np.uint64(32)).astype(np.uint32)
        known, mark, state, _ = _combine(strings.keys, marks, np.where(strings.odd, MIXED, ONCE).astype(np.uint8))
        return _questions(key[0], shards, known, mark, state)
    return run


def _answer(step: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, marks, states = (np.frombuffer(b"".join(rows[name]), dtype=dtype) for name, dtype in (
            ("keys", np.uint64), ("runs", np.uint32), ("states", np.uint8)))
        _, _, state, place = _combine(keys, marks, states)
        ends = np.cumsum([len(data) // 8 for data in rows["keys"]])
        answers = np.split(state[place], ends[:-1])
        return pd.DataFrame({"part": rows["part"], "step": step, "shard": key[0], "states": [a.tobytes() for a in answers]})
    return run


def _states(answers: pd.DataFrame, step: int) -> np.ndarray:
    rows = answers[answers["step"] == step].sort_values("shard")
    return np.frombuffer(b"".join(rows["states"]), dtype=np.uint8)


def _run_states(strings: PartStrings, answers: pd.DataFrame) -> np.ndarray:
    return _states(answers, 1)[np.unique(strings.keys, return_inverse=True)[1]]


def _ask_strings(shards: int):
    def run(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        strings = PartStrings(read_part(rows)[2])
        mixed = strings.positions(_run_states(strings, answers) == MIXED)
        known, count = np.unique(strings.buckets[mixed], return_counts=True)
        return _questions(int(rows["part"].iloc[0]) if len(rows) else 0, shards, known,
                          np.zeros(len(known), np.uint32), np.where(count > 1, REPEATED, ONCE).astype(np.uint8))
    return run


def _remove(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    ids, _, texts = read_part(rows)
    strings = PartStrings(texts)
    states = _run_states(strings, answers)
    repeated = np.zeros(len(strings.buckets), dtype=np.bool_)
    repeated[strings.positions(states == REPEATED)] = True
    mixed = strings.positions(states == MIXED)
    repeated[mixed] = _states(answers, 2)[np.unique(strings.buckets[mixed], return_inverse=True)[1]] > ONCE
    out = []
    for doc_id, text, begin, long in zip(ids, texts, strings.begins, strings.long, strict=True):
        starts = repeated[begin:begin + len(text)] if long else repeated[:0]
        if not starts.any():
            out.append((doc_id, len(text), 0, 0, text))
            continue
        seen = np.cumsum(starts, dtype=np.int32)
        covered = seen.copy()
        covered[LENGTH:] -= seen[:-LENGTH]
        covered = covered > 0
        spans = int(covered[0]) + np.count_nonzero(covered[1:] & ~covered[:-1])
        kept = np.frombuffer(text, dtype=np.uint8)[~covered].tobytes()
        out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
    return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept), one row per row of ``docs``.

    Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in
    the same text or another, is removed; all copies go, and overlapping ones count. The
    texts are judged as they came in. ``kept`` holds the remaining UTF-8 bytes, which may
    break a character at a cut. A null text is empty.
    """
    parts = count_parts(docs, text_col)
    packed = pack_parts(docs, parts, id_col, text_col)
    runs = packed.groupBy("part").applyInPandas(_ask_runs(parts), ASKED)
    by_run = materialize(runs.groupBy("shard").applyInPandas(_answer(1), ANSWERS), "repeat-runs")
    strings = packed.groupBy("part").cogroup(by_run.groupBy("part")).applyInPandas(_ask_strings(parts), ASKED)
    by_string = materialize(strings.groupBy("shard").applyInPandas(_answer(2), ANSWERS), "repeat-strings")
    answers = by_run.unionByName(by_string)
    return packed.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(_remove, KEPT)
