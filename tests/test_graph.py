"""Graph traversals against brute-force versions on small graphs built here."""

import random

from larder.operators.graph import bfs_depth, connected_components


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in links:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comps.values() for n in ms}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    # A long chain through shared hubs, a hot hub shared by many nodes, and random links.
    links = [(nodes[i], f"chain{i}") for i in range(0, 60)] + [(nodes[i + 1], f"chain{i}") for i in range(0, 59)]
    links += [(n, "hot") for n in nodes[100:180]]
    links += [(rng.choice(nodes[180:]), f"h{rng.randint(0, 40)}") for _ in range(120)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, hub string"),
    )
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, links)


def test_rounds_over_a_small_graph_write_few_files(spark):
    links = spark.createDataFrame([(i, i // 2) for i in range(40)], "node long, hub long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert connected_components(links.select("node"), links).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(setting)


def brute_depths(nodes, edges, roots):
    depth = {r: 0 for r in roots}
    frontier = list(roots)
    while frontier:
        nxt = []
        for p, c in edges:
            if p in frontier and c not in depth:
                depth[c] = depth[p] + 1
                nxt.append(c)
        frontier = nxt
    return {n: depth.get(n) for n in nodes}


def test_bfs_depth_with_cycles_and_unreachable_nodes(spark):
    nodes = list("abcdefghij")
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d"), ("e", "f"), ("f", "e"), ("g", "h"), ("h", "i"), ("d", "b")]
    roots = ["a", "g", "j"]
    got = bfs_depth(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "parent string, child string"),
        spark.createDataFrame([(r,) for r in roots], "node string"),
    )
    assert {r.node: r.depth for r in got.collect()} == brute_depths(nodes, edges, roots)
