"""Exact order statistics against a brute-force sort."""

from __future__ import annotations

import random
import statistics

from exposure.operators.stats import exact_median


def test_exact_median_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(-5_000_000, 9_000_000_000)) for _ in range(3000)]
    rows += [("small", v) for v in (5, -2, 7, 7)]
    rows += [("one", 42)]
    rows += [("wide", rnd.randint(-(2**40), 2**40)) for _ in range(501)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for group in ("hot", "small", "one", "wide"):
        values = [v for g, v in rows if g == group]
        assert got[group] == float(statistics.median(values)), group
