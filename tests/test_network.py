"""Flow rank against a brute-force power iteration in plain Python."""

from __future__ import annotations

from cabflow.operators.graph import flow_rank
from cabflow.plans import network


def _brute_force(edges, nodes, d=0.85, iters=2000):
    n = len(nodes)
    out = {}
    for (u, v), w in edges.items():
        out[u] = out.get(u, 0.0) + w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[u] for u in nodes if u not in out)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (u, v), w in edges.items():
            nxt[v] += d * r[u] * w / out[u]
        r = nxt
    return r


def test_flow_rank_matches_brute_force_on_a_small_graph(spark):
    nodes = [1, 2, 3, 4, 5]
    edges = {(1, 2): 3.0, (2, 3): 1.0, (3, 1): 2.0, (3, 3): 1.0, (1, 3): 1.0, (4, 1): 5.0}
    e = spark.createDataFrame([(u, v, w) for (u, v), w in edges.items()], "src long, dst long, w double")
    nd = spark.createDataFrame([(v,) for v in nodes], "id long")
    got = {r.id: r.rank for r in flow_rank(e, nd).collect()}
    want = _brute_force(edges, nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - want[v]) <= 1e-6 * want[v] for v in nodes)


def test_zone_flow_rank_matches_brute_force(spark, small_dir):
    edges_df, nodes_df = network.zone_flow_edges(spark, small_dir)
    edges = {(r.src, r.dst): r.w for r in edges_df.collect()}
    nodes = [r.id for r in nodes_df.collect()]
    want = _brute_force(edges, nodes)
    got = network.zone_flow_rank(spark, small_dir).collect()
    assert len(got) == len(nodes)
    assert all(abs(r.flow_rank - want[r.location_id]) <= 1e-6 * want[r.location_id] for r in got)
    ordered = sorted(got, key=lambda r: (-r.flow_rank, r.location_id))
    assert [r.position for r in ordered] == list(range(1, len(got) + 1))
