"""Queries without reference SQL against brute-force versions on small tables."""

import math
import re

import numpy as np
import pyarrow.parquet as pq

from boreline.plans import phase_jobs, profile_jobs, trace_jobs


def _key10(api):
    if api is None:
        return None
    digits = re.sub(r"[^0-9]", "", api)
    return digits[:10] if len(digits) >= 10 else None


def _name(n):
    if n is None:
        return None
    n = n.strip(" \t").upper()
    return n or None


def test_identity_clusters_match_union_find(spark, odd_dir):
    wi = pq.read_table(f"{odd_dir}/well_info.parquet").to_pylist()
    wh = pq.read_table(f"{odd_dir}/well_header.parquet").to_pylist()
    wb = pq.read_table(f"{odd_dir}/wellbore.parquet").to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    members = {}
    for r in wi:
        members[f"I:{r['well_info_id']}"] = "sensor"
    for r in wh:
        members[f"H:{r['idwell']}"] = "header"
    for r in wb:
        members[f"W:{r['uidwellbore']}"] = "wellbore"
    for m in members:
        parent[m] = m
    links = {}
    for r in wi:
        links.setdefault(("k", _key10(r["api"])), []).append(f"I:{r['well_info_id']}")
    for r in wh:
        links.setdefault(("k", _key10(r["wellida"])), []).append(f"H:{r['idwell']}")
        links.setdefault(("n", _name(r["wellname"])), []).append(f"H:{r['idwell']}")
    for r in wb:
        links.setdefault(("n", _name(r["wb_namewell"])), []).append(f"W:{r['uidwellbore']}")
        links.setdefault(("u", r["uidwell"]), []).append(f"W:{r['uidwellbore']}")
    for (kind, value), group in links.items():
        if value is None:
            continue
        for m in group[1:]:
            union(group[0], m)
    got = {r.member: (r.kind, r.cluster) for r in phase_jobs.well_identity_clusters(spark, odd_dir).collect()}
    assert set(got) == set(members)
    for m, kind in members.items():
        assert got[m] == (kind, find(m))


def test_quantiles_within_rank_tolerance(spark, sf001):
    clean = profile_jobs.on_bottom_traces(spark, sf001).toPandas()
    out = trace_jobs.approx_channel_quantiles(spark, sf001).toPandas().set_index("well_info_id")
    for well, g in clean.groupby("well_info_id"):
        assert out.loc[well, "rows"] == len(g)
        for ch in ["rop", "wt_on_bit", "rotary"]:
            values = np.sort(g[ch].dropna().to_numpy())
            n = len(values)
            for q in (0.1, 0.5, 0.9):
                got = out.loc[well, f"{ch}_p{int(q * 100)}"]
                if n == 0:
                    assert got is None or (isinstance(got, float) and math.isnan(got))
                    continue
                positions = np.nonzero(values == got)[0] + 1
                assert len(positions) > 0
                target = math.ceil(q * n)
                assert np.min(np.abs(positions - target)) <= 0.01 * n
