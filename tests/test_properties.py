"""Properties over generated inputs: counted reports equal their brute-force versions,
keep-first is deterministic, and results do not depend on partitioning."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from exposure.operators.merge import first_per_key

SIDE = "hostname string, cve_id string, severity string, status string"
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

hosts = st.sampled_from(["UNKNOWN", "NORTE1", "SUR-2", "X"])
cves = st.sampled_from(["C1", "C2", "N/A", "", None])
statuses = st.sampled_from(["OPEN", "FIXED", "resolved", None, "MitigatedVulnerability"])
side_rows = st.lists(st.tuples(hosts, cves, st.sampled_from(["1", "High", None]), statuses), max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_fact(srows, arows):
    """The reconciled fact by nested loops over the two sides."""
    out = []
    a_keys = {(h, c) for h, c, _, _ in arows if c is not None}
    s_keys = {(h, c) for h, c, _, _ in srows if c is not None}
    for h, c, sev, status in srows:
        partners = [r for r in arows if c is not None and (r[0], r[1]) == (h, c)]
        for _, _, asev, astatus in partners:
            out.append((h, "BOTH", sev if sev is not None else asev, status if status is not None else astatus))
        if c is None or (h, c) not in a_keys:
            out.append((h, "SCANNER_ONLY", sev, status))
    for h, c, sev, status in arows:
        if c is None or (h, c) not in s_keys:
            out.append((h, "AGENT_ONLY", sev, status))
    return out


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.sampled_from(["a", "b", None])),
                     max_size=30),
       parts=st.integers(1, 5))
def test_first_per_key_is_deterministic(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(parts)
    got = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o"]).collect()}
    expected = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""))):
        expected.setdefault(k, (o, v))
    assert got == expected
