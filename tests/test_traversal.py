"""Traversals against brute-force trail enumeration on small multigraphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from simgraph.operators import traversal as tr

EDGE_SCHEMA = "id string, src string, dst string, label string"


def all_trails(edges, seed, depth, direction="both", labels=None):
    adj = defaultdict(list)
    for eid, a, b, lab in edges:
        if labels and lab not in labels:
            continue
        if direction in ("both", "out"):
            adj[a].append((eid, b))
        if direction in ("both", "in") and (a != b or direction == "in"):
            adj[b].append((eid, a))
    out = []

    def go(v, used, nodes):
        if used:
            out.append((tuple(nodes), tuple(used)))
        if len(used) == depth:
            return
        for eid, u in adj[v]:
            if eid not in used:
                go(u, used + [eid], nodes + [u])

    go(seed, [], [seed])
    return out


def bfs_dist(edges, seed):
    adj = defaultdict(set)
    for _, a, b, _ in edges:
        adj[a].add(b)
        adj[b].add(a)
    dist, frontier = {seed: 0}, [seed]
    while frontier:
        nxt = []
        for v in frontier:
            for u in adj[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    return dist


def random_graph(rng: random.Random, n_vertices=7, n_edges=11):
    verts = [f"v{i}" for i in range(n_vertices)]
    edges = []
    for i in range(n_edges):
        a, b = rng.choice(verts), rng.choice(verts)
        edges.append((f"e{i}", a, b, rng.choice(["R", "S"])))
    if rng.random() < 0.7:
        a, b = rng.sample(verts, 2)
        edges.append((f"p{len(edges)}", a, b, "R"))
        edges.append((f"q{len(edges)}", a, b, "R"))
    for v in rng.sample(verts, 3):
        edges.append((f"{v}/HAS_TYPE/type:T", v, "type:T", "HAS_TYPE"))
    return verts, edges


GRAPHS = [random_graph(random.Random(seed)) for seed in range(6)]


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_neighbors_match_trails(spark, depth):
    for verts, edges in GRAPHS:
        e = spark.createDataFrame(edges, EDGE_SCHEMA)
        seeds = spark.createDataFrame([(v,) for v in verts], "seed string")
        got = {(r.seed, r.neighbor) for r in tr.neighbors(e, seeds, depth).collect()}
        want = {
            (s, nodes[-1])
            for s in verts
            for nodes, _ in all_trails(edges, s, depth)
            if not nodes[-1].startswith("type:")
        }
        assert got == want


def test_fixture_parallel_edges_loop_and_type_hub(spark):
    # Entities a, b, c, d, f, z; c and f are members of type T.
    edges = [
        ("e1", "a", "b", "R"), ("e2", "a", "b", "R"), ("e3", "b", "c", "R"), ("e4", "d", "d", "R"),
        ("c/HAS_TYPE/type:T", "c", "type:T", "HAS_TYPE"), ("f/HAS_TYPE/type:T", "f", "type:T", "HAS_TYPE"),
    ]
    e = spark.createDataFrame(edges, EDGE_SCHEMA)
    seeds = spark.createDataFrame([(v,) for v in "abcdfz"], "seed string")
    expected = {
        1: {"a": "b", "b": "ac", "c": "b", "d": "d", "f": "", "z": ""},
        2: {"a": "abc", "b": "abc", "c": "abf", "d": "d", "f": "c", "z": ""},
        3: {"a": "abc", "b": "abcf", "c": "abf", "d": "d", "f": "bc", "z": ""},
        4: {"a": "abcf", "b": "abcf", "c": "abf", "d": "d", "f": "abc", "z": ""},
    }
    for depth, table in expected.items():
        got = defaultdict(set)
        for r in tr.neighbors(e, seeds, depth).collect():
            got[r.seed].add(r.neighbor)
        for s, want in table.items():
            assert got[s] == set(want), (depth, s)
    paths = spark.createDataFrame([("a", "f")], "start_id string, end_id string")
    row = tr.shortest_paths(e, paths, 5).collect()[0]
    assert row.nodes == ["a", "b", "c", "type:T", "f"] and row.edge_ids[0] == "e1" and row.length == 4
    assert tr.shortest_paths(e, paths, 3).count() == 0


def test_shortest_paths_match_trails(spark):
    for verts, edges in GRAPHS[:4]:
        e = spark.createDataFrame(edges, EDGE_SCHEMA)
        pairs = [(s, t) for s in verts[:3] for t in verts]
        p = spark.createDataFrame(pairs, "start_id string, end_id string")
        got = {(r.start_id, r.end_id): (r.length, tuple(r.nodes), tuple(r.edge_ids)) for r in tr.shortest_paths(e, p, 4).collect()}
        want = {}
        for s, t in pairs:
            cands = [(len(ids), nodes, ids) for nodes, ids in all_trails(edges, s, 4) if nodes[-1] == t]
            if cands:
                want[(s, t)] = min(cands)
        assert got == want


def test_shortest_paths_that_meet_in_one_type(spark):
    members = [f"m{i:03}" for i in range(300)]
    edges = [(f"t{m}", m, "type:T", "HAS_TYPE") for m in members] + [("a", "m007", "end", "R"), ("b", "m003", "end", "R")]
    pairs = spark.createDataFrame([(m, "end") for m in members], "start_id string, end_id string")
    got = {r.start_id: r.nodes for r in tr.shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA), pairs, 5).collect()}
    assert got == {m: [m, "end"] if m in ("m003", "m007") else [m, "type:T", "m003", "end"] for m in members}


@pytest.mark.parametrize("direction", ["both", "out", "in"])
def test_trails_match_enumeration(spark, direction):
    for verts, edges in GRAPHS[:3]:
        e = spark.createDataFrame(edges, EDGE_SCHEMA)
        seeds = spark.createDataFrame([(v,) for v in verts], "seed string")
        got = sorted((r.seed, tuple(r.nodes), tuple(r.edge_ids)) for r in tr.trails(e, seeds, 3, direction, ["R", "S"]).collect())
        want = sorted(
            (s, nodes, ids)
            for s in verts
            for nodes, ids in all_trails(edges, s, 3, direction, ["R", "S"])
            if not nodes[-1].startswith("type:")
        )
        assert got == want


@pytest.mark.parametrize("depth", [1, 2])
def test_subgraph_matches_distances(spark, depth):
    for verts, edges in GRAPHS[:3]:
        e = spark.createDataFrame(edges, EDGE_SCHEMA)
        centres = spark.createDataFrame([(v,) for v in verts], "center string")
        got = {(r.center, r.kind, r.id) for r in tr.subgraph(e, centres, depth).collect()}
        want = set()
        for c in verts:
            if not any(c in (a, b) for _, a, b, _ in edges):
                continue
            dist = bfs_dist(edges, c)
            want |= {(c, "vertex", v) for v, d in dist.items() if d <= depth}
            want |= {(c, "edge", eid) for eid, a, b, _ in edges if min(dist.get(a, 99), dist.get(b, 99)) < depth}
        assert got == want


def test_jaccard_matches_trails(spark):
    # A small made-up graph of river traffic.
    edges = [
        ("f1", "lock", "mill", "FEEDS"), ("f2", "mill", "weir", "FEEDS"), ("f3", "weir", "lock", "FEEDS"), ("f4", "weir", "quay", "FEEDS"),
        ("f5", "quay", "quay", "FEEDS"), ("t1", "mill", "type:Site", "HAS_TYPE"), ("t2", "quay", "type:Site", "HAS_TYPE"),
    ]
    e = spark.createDataFrame(edges, EDGE_SCHEMA)
    pairs = [("lock", "mill"), ("mill", "quay"), ("lock", "nowhere")]
    for depth in (1, 2, 3):
        near = {v: {nodes[-1] for nodes, _ in all_trails(edges, v, depth) if not nodes[-1].startswith("type:")} for pair in pairs for v in pair}
        got = {(r.a, r.b): r.jaccard for r in tr.jaccard(e, spark.createDataFrame(pairs, "a string, b string"), depth).collect()}
        assert got == {(a, b): pytest.approx(len(near[a] & near[b]) / len(near[a] | near[b])) for a, b in pairs}


def test_counts_by_depth_match_trails(spark):
    for verts, edges in GRAPHS[:4]:
        e = spark.createDataFrame(edges, EDGE_SCHEMA)
        pairs = [(v, 1 + i % 4) for i, v in enumerate(verts)] + [(verts[0], 2), ("lonely", 2)]
        seeds = spark.createDataFrame(pairs, "seed string, depth int")
        got = {(r.seed, r.depth): r.neighbor_count for r in tr.neighbor_counts_by_depth(e, seeds).collect()}
        want = {
            (s, d): len({nodes[-1] for nodes, _ in all_trails(edges, s, d) if not nodes[-1].startswith("type:")})
            for s, d in pairs
        }
        assert got == want


def test_neighbors_by_depth_match_trails(spark):
    verts, edges = GRAPHS[1]
    e = spark.createDataFrame(edges, EDGE_SCHEMA)
    pairs = [(v, 1 + i % 3) for i, v in enumerate(verts)]
    got = {(r.seed, r.depth, r.neighbor) for r in tr.neighbors_by_depth(e, spark.createDataFrame(pairs, "seed string, depth int")).collect()}
    want = {
        (s, d, nodes[-1]) for s, d in pairs for nodes, _ in all_trails(edges, s, d) if not nodes[-1].startswith("type:")
    }
    assert got == want


def test_edges_of_a_busy_vertex_are_split_without_loss(spark):
    ends = [("hub", f"n{i}") for i in range(40)] + [("n1", "n2"), ("n2", "n2")]
    edges = spark.createDataFrame([(f"e{i}", s, d, "L") for i, (s, d) in enumerate(ends)], "id string, src string, dst string, label string")
    adj = tr.adjacency(edges)
    frontier = spark.createDataFrame([("a", "hub"), ("b", "hub"), ("b", "n2"), ("c", "nowhere")], "seed string, v string")
    busy = tr.busy_parts(adj, most=10)
    assert [(r.v, r.parts) for r in busy.collect()] == [("hub", 4)]
    rows = sorted(tr.step_along(frontier, adj, busy).select("seed", "v", "u", "eid").collect())
    assert rows == sorted(tr.step_along(frontier, adj).select("seed", "v", "u", "eid").collect()) and len(rows) == 83
