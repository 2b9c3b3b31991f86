"""Estimates against exact counts, components against a union-find, co-occurrence against SQL."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from conftest import assert_same_rows, data_dir, duck
from scanlytics.operators import graphs as G
from scanlytics.plans import relations, steps
from scanlytics.sources.tables import table_path

SCALES = ("sf0.001", "odd", "sf0.01")


def _within(approx, exact, tight=0.05, loose=0.10):
    if exact <= 100:
        return abs(approx - exact) <= max(loose * exact, 0), abs(approx - exact) <= max(tight * exact, 0)
    err = abs(approx - exact) / exact
    return err <= loose, err <= tight


def _check_estimates(got: dict, exact: dict):
    assert set(got) == set(exact)
    tight = 0
    for key, value in exact.items():
        ok_loose, ok_tight = _within(got[key], value)
        assert ok_loose, (key, got[key], value)
        tight += ok_tight
    assert tight >= 0.95 * len(exact)


def _union_find_components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    out = {}
    for group in members.values():
        for i in group:
            out[i] = (min(group), len(group))
    return out


@pytest.mark.parametrize("scale", ("sf0.001", "odd"))
def test_asset_identity_clusters_match_union_find(spark, scale):
    assets = spark.read.parquet(table_path(data_dir(scale), "dim_asset")).select("asset_id", "ip_address", "host_name")
    rows = assets.collect()
    by_key = defaultdict(list)
    for r in rows:
        if r["ip_address"] is not None:
            by_key[("ip", r["ip_address"])].append(r["asset_id"])
        if r["host_name"] is not None:
            by_key[("host", r["host_name"].strip().lower())].append(r["asset_id"])
    links = [(group[0], other) for group in by_key.values() for other in group[1:]]
    expected = _union_find_components([r["asset_id"] for r in rows], links)
    got = {r[0]: (r[1], r[2]) for r in relations.asset_identity_clusters(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ("sf0.001", "odd", "sf0.01"))
def test_site_overlap_components_match_union_find(spark, scale):
    nets = steps.target_networks(spark, data_dir(scale)).where("included").select("site_id", "lo", "hi").distinct()
    intervals = [tuple(r) for r in nets.collect()]
    sites = sorted({s for s, _, _ in intervals})
    links = [
        (a[0], b[0])
        for i, a in enumerate(intervals)
        for b in intervals[i + 1 :]
        if a[0] != b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]
    expected = _union_find_components(sites, links)
    got = {r[0]: (r[1], r[2]) for r in relations.site_overlap_components(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ("sf0.001", "odd", "sf0.01"))
def test_cooccurrence_matches_sql(spark, scale):
    assert_same_rows(
        relations.vulnerability_cooccurrence(spark, data_dir(scale)),
        duck(data_dir(scale)),
        relations.VULNERABILITY_COOCCURRENCE_SQL,
    )


@pytest.mark.parametrize("order", ["ascending", "zero then descending", "shuffled"])
def test_components_settle_on_a_long_chain(spark, order):
    # made-up chain for the test: neighbours share a key, so all ids form one component
    ids = list(range(1000))
    if order == "zero then descending":
        ids = [0, *range(999, 0, -1)]
    elif order == "shuffled":
        random.Random(5).shuffle(ids)
    entities = spark.createDataFrame([(i,) for i in ids] + [(5000,)], "id BIGINT")
    links = [(a, k) for k, pair in enumerate(zip(ids, ids[1:])) for a in pair] + [(ids[0], 0)]  # one repeated link
    memberships = spark.createDataFrame(links, "id BIGINT, key BIGINT")
    got = {r["id"]: r["component"] for r in G.connected_components(entities, memberships).collect()}
    assert got == {**{i: 0 for i in ids}, 5000: 5000}


def test_components_of_stars_need_no_round(spark, monkeypatch):
    # made-up links for the test: each already leads to the smallest entity of its component
    monkeypatch.setattr(G, "_large_step", None)
    entities = spark.createDataFrame([(i,) for i in range(9)], "id BIGINT")
    edges = spark.createDataFrame([(0, 3), (4, 0), (0, 4), (5, 7), (8, 8)], "a BIGINT, b BIGINT")
    got = {r["id"]: r["component"] for r in G.linked_components(entities, edges).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 0, 4: 0, 5: 5, 6: 6, 7: 5, 8: 8}
