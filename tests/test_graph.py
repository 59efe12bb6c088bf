"""Connected components and dense numbering against plain Python versions."""

import random

from firmgraph.operators.graph import connected_components, dense_index


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for rec, key in edges:
        by_key.setdefault(key, []).append(rec)
    for recs in by_key.values():
        for r in recs[1:]:
            a, b = find(recs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    shared = {r for recs in by_key.values() if len(set(recs)) > 1 for r in recs}
    groups = {}
    for r in shared:
        groups.setdefault(find(r), []).append(r)
    return {r: min(members) for members in groups.values() for r in members}


def run(spark, edges):
    df = spark.createDataFrame(edges, "rec string, key string")
    return {r["rec"]: r["label"] for r in connected_components(df).collect()}


def test_long_chain_settles(spark):
    # r000 - k0 - r001 - k1 - ... : one component whose diameter is 300 hops
    recs = [f"r{i:03d}" for i in range(300)]
    edges = [(recs[i], f"k{i}") for i in range(299)] + [(recs[i + 1], f"k{i}") for i in range(299)]
    random.Random(1).shuffle(edges)
    got = run(spark, edges)
    assert got == {r: "r000" for r in recs}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    for _ in range(3):
        edges = [(f"r{rng.randrange(120):03d}", f"k{rng.randrange(90)}") for _ in range(150)]
        edges += edges[:10]  # repeated edges
        assert run(spark, edges) == union_find_labels(edges)


def test_dense_index_is_consecutive_in_order(spark):
    rows = [(f"b{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    out = dense_index(df, "g", "v", start=41).collect()
    got = sorted((r["idx"], r["g"], r["v"]) for r in out)
    want = [(41 + n, g, v) for n, (g, v) in enumerate(sorted(rows))]
    assert got == want
