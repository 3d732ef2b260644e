"""Related-party groups against a brute-force union-find, and the distinct
counterparty estimate against the exact count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import file_day
from ledgerlake.operators import graph, latest
from ledgerlake.plans import jobs, marts
from ledgerlake.sources.drops import Landing


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [3, 11])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"C{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    edges += [("C000", n) for n in nodes[50:]]  # a hub
    edges += [(nodes[i], nodes[i + 1]) for i in range(20, 30)]  # a long chain
    edges += [("C005", "C005")]  # a self link
    got = graph.components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r["node"]: r["group_id"] for r in got.collect()} == _union_find(nodes, edges)


def _brute_groups(spark, base, as_of):
    """The groups recomputed on the driver from the collected small inputs."""
    land = Landing(spark, base)
    d = latest.lit_day(as_of)
    known = [r[0] for r in latest.current_customers(land.drop_with_day("customers"), as_of).select("customer_id").collect()]
    links = land.drop_with_day("customer_customer").where(F.col("file_day") <= d).collect()
    last = max(r["file_day"] for r in links)
    edges = [(r["customer_id1"], r["customer_id2"]) for r in links if r["file_day"] == last]
    owners = land.drop("account_customer").withColumn("file_day", file_day("file_name")).where(F.col("file_day") <= d).collect()
    newest = {}
    for r in owners:
        newest[r["account_id"]] = max(newest.get(r["account_id"], r["file_day"]), r["file_day"])
    per_account = {}
    for r in owners:
        if r["file_day"] == newest[r["account_id"]]:
            per_account.setdefault(r["account_id"], set()).add(r["customer_id"])
    for members in per_account.values():
        members = sorted(members)
        edges += [(members[0], m) for m in members[1:]]
    nodes = set(known) | {x for e in edges for x in e}
    label = _union_find(nodes, edges)
    sizes = {}
    for g in label.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {n: (g, sizes[g]) for n, g in label.items()}


def test_related_party_groups_on_the_small_landing(spark, small_dir):
    got = jobs.run_related_party_groups(spark, small_dir).collect()
    assert {r["customer_id"]: (r["group_id"], r["group_size"]) for r in got} == _brute_groups(
        spark, small_dir, marts.DEFAULT_AS_OF
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counterparty_estimate_within_bound(spark, small_dir, odd_dir, which):
    inputs = marts.load_inputs(spark, small_dir if which == "small" else odd_dir)
    exact = {r["entity_id"]: r["distinct_counterparties"] for r in marts.account_exposure_30d(inputs).collect()}
    approx = {r["entity_id"]: r["approx_distinct_counterparties"] for r in marts.approx_counterparties_30d(inputs).collect()}
    assert set(approx) == set(exact)
    within = sum(abs(approx[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    assert within >= 0.99 * len(exact)
    assert all(v >= 0 for v in approx.values())
    assert all(approx[k] == 0 for k, v in exact.items() if v == 0)
