import numpy as np
import pytest

from tunestar.operators import graph
from tunestar.plans import graphs as G
from tests.oracle import duckdb_rows

TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL),
t AS (SELECT lag(artist) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, artist) AS a,
             artist AS b FROM p)
SELECT a, b, count(*) FROM t WHERE a IS NOT NULL AND a <> b GROUP BY 1, 2
"""
NODES_SQL = """
SELECT DISTINCT artist FROM log_events WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL
"""
PAIRS_SQL = """
SELECT DISTINCT userId, song FROM log_events WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL
"""


def _power_iteration_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n + d * r[out == 0].sum() / n)
        for a, b, w in edges:
            new[idx[b]] += d * r[idx[a]] * w / out[idx[a]]
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {k: r[i] for k, i in idx.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_reaches_the_fixed_point(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, nodes = duckdb_rows(d, NODES_SQL)
    _, edges = duckdb_rows(d, TRANSITIONS_SQL)
    expected = _power_iteration_pagerank([n[0] for n in nodes], edges)
    got = {r["artist"]: r["rank"] for r in G.artist_transition_pagerank_job(spark, d).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9, (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listener_components_match_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, pairs = duckdb_rows(d, PAIRS_SQL)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, song in pairs:
        a, b = find(("u", user)), find(("s", song))
        if a != b:
            parent[a] = b
    members = {}
    for user, _ in pairs:
        members.setdefault(find(("u", user)), set()).add(user)
    expected = {u: min(group) for group in members.values() for u in group}
    got = {r["user_id"]: r["component"] for r in G.listener_components_job(spark, d).collect()}
    assert got == expected


def test_communities_follow_closest_neighbour_links(spark, sf_small):
    import math

    _, nodes = duckdb_rows(sf_small, NODES_SQL)
    _, edges = duckdb_rows(sf_small, TRANSITIONS_SQL)
    weight = {}
    for a, b, w in edges:
        weight[(a, b)] = weight.get((a, b), 0) + w
        weight[(b, a)] = weight.get((b, a), 0) + w
    total = {}
    for (a, _), w in weight.items():
        total[a] = total.get(a, 0) + w
    closest = {}
    for (a, b), w in weight.items():
        key = (-w / math.sqrt(total[a] * total[b]), b)
        if a not in closest or key < closest[a]:
            closest[a] = key
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, (_, b) in closest.items():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["artist"]: (r["community"], r["community_size"]) for r in G.artist_communities_job(spark, sf_small).collect()}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    # Made-up chain: listener i shares one title with listener i + 1.
    names = [f"{i:04d}" for i in range(300)]
    pairs = [(n, t) for i, n in enumerate(names) for t in (names[i - 1] if i else "first", n)]
    got = graph.bipartite_components(spark.createDataFrame(pairs, "left string, right string")).collect()
    assert sorted(tuple(r) for r in got) == [(n, "0000") for n in names]


def test_pagerank_fails_rather_than_return_unsettled_ranks(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("c", "b", 1.0)],
                                  "src string, dst string, weight double")
    nodes = edges.selectExpr("src AS node").distinct()
    with pytest.raises(RuntimeError, match="converged"):
        graph.pagerank(nodes, edges, max_rounds=2)
