"""Each report equals its reference SQL, on the regular tables and on the odd copy
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from exposure.plans import (
    agent,
    agent_sql,
)
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


def test_groups_report_matches_without_surrogate(spark, cons):
    path, con = cons["odd"]
    df = agent.groups_report(spark, path)
    assert_same_rows(df, con, agent_sql.GROUPS_SQL,
                     columns=["groupid", "groupname", "groupteamname", "groupteamid", "groupassetcount"])
    assert df.select("groupindex").distinct().count() == df.count()


def test_apps_report_surrogate_is_distinct(spark, cons):
    path, con = cons["odd"]
    df = agent.apps_report(spark, path)
    cols = [c for c in df.columns if c != "appindex"]
    assert_same_rows(df, con, agent_sql.APPS_SQL, columns=cols)
    assert df.select("appindex").distinct().count() == df.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hosts_within_five_percent(spark, cons, folder):
    path, con = cons[folder]
    got = {r.cve: (r.hosts, r.detections) for r in agent.approx_hosts_per_cve(spark, path).collect()}
    exact = {r[0]: (r[1], r[2]) for r in con.execute(agent_sql.APPROX_HOSTS_PER_CVE_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for cve, (hosts, detections) in exact.items():
        assert got[cve][1] == detections
        assert abs(got[cve][0] - hosts) <= 0.05 * hosts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_rule(spark, cons, folder):
    import math

    path, con = cons[folder]
    values = {}
    for severity, hours in con.execute(
            f"SELECT cvss, mitigation_time_hours FROM ({agent_sql.MITIGATION_TIME_VIEW_SQL})").fetchall():
        values.setdefault(severity, []).append(hours)
    rows = agent.approx_mitigation_time_quantiles(spark, path).collect()
    assert {r.severity for r in rows} == set(values)
    for r in rows:
        group = sorted(values[r.severity])
        n = len(group)
        assert r.mitigations == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if abs(v - got) < 1e-9]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9
