"""Sessions and connected components against brute-force versions."""

from __future__ import annotations

import random

from leadlake.operators.graph import connected_components, star_edges
from leadlake.operators.sessions import gap_sessions


def _brute_sessions(events, gap):
    by_user = {}
    for user, ts in events:
        by_user.setdefault(user, []).append(ts)
    out = set()
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= gap:
                out.add((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((user, start, prev, n))
    return out


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(3)
    events = []
    # User 1 is busy: a third of all rows, bursts straddling day boundaries.
    for _ in range(600):
        base = rng.choice([86_400 * d - 900 for d in range(1, 6)])
        events.append((1, base + rng.randint(0, 1_800)))
    for user in range(2, 8):
        for _ in range(200):
            events.append((user, rng.randint(0, 86_400 * 5)))
    events.append((9, 86_400 - 1))
    events.append((9, 86_400 + 1_799))
    events.append((9, 86_400 + 3_599))
    events.append((9, 86_400 + 3_599))
    df = spark.createDataFrame(events, "u bigint, ts bigint")
    got = {tuple(r) for r in gap_sessions(df, "u", "ts", 1_800).collect()}
    assert got == _brute_sessions(events, 1_800)


def _brute_components(nodes, edges):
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
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 121))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(100, 120)]  # a long chain
    n = spark.createDataFrame([(x,) for x in nodes], "node bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(spark, n, e).collect()}
    assert got == _brute_components(nodes, edges)


def test_star_edges_link_groups_without_pairs(spark):
    members = spark.createDataFrame(
        [(5, "a"), (3, "a"), (9, "a"), (4, "b"), (7, None)], "m bigint, g string"
    )
    assert sorted(tuple(r) for r in star_edges(members, "m", "g").collect()) == [(5, 3), (9, 3)]
