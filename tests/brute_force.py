"""Plain-Python answers for the graph algorithms, to check the Spark plans.

Edges come from the DuckDB statement of the cleaning rules, so these checks
share nothing with the Spark plans but the rules' text.
"""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict, deque

import duckdb

from amity.plans.reference_sql import reference_sql
from compare import RAW_TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def fetch(con, query_name: str):
    return con.execute(reference_sql(query_name)).fetchall()


def graph(base_dir: str):
    """(lists, con): lists[u] = set of ids u lists."""
    con = duck(base_dir)
    lists = defaultdict(set)
    for u, friends in fetch(con, "clean_adjacency"):
        lists[u] = set(friends)
    return lists, con


def undirected(lists):
    nb = defaultdict(set)
    for u, fs in lists.items():
        for f in fs:
            nb[u].add(f)
            nb[f].add(u)
    return nb


def two_sided(lists):
    nb = defaultdict(set)
    for u, fs in lists.items():
        for f in fs:
            if u in lists.get(f, ()):
                nb[u].add(f)
    return nb


def components(lists):
    nb = undirected(lists)
    label = {}
    for start in sorted(nb):
        if start in label:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            v = queue.popleft()
            for w in nb[v]:
                if w not in seen:
                    seen.add(w)
                    queue.append(w)
        low = min(seen)
        for v in seen:
            label[v] = (low, len(seen))
    return label


def pagerank(lists, rounds=20, d=0.85):
    nodes = set(lists) | {f for fs in lists.values() for f in fs}
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if not lists.get(v))
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u, fs in lists.items():
            if fs:
                share = d * rank[u] / len(fs)
                for f in fs:
                    new[f] += share
        rank = new
    return rank


def hops(nb, source):
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in nb.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def core_numbers(lists):
    nb = {v: set(ws) for v, ws in undirected(lists).items()}
    deg = {v: len(ws) for v, ws in nb.items()}
    core, k = {}, 0
    remaining = set(nb)
    while remaining:
        v = min(remaining, key=lambda x: (deg[x], x))
        k = max(k, deg[v])
        core[v] = k
        remaining.remove(v)
        for w in nb[v]:
            if w in remaining:
                deg[w] -= 1
    return core


def label_propagation(lists, rounds=5):
    nb = two_sided(lists)
    label = {v: v for v in nb}
    for _ in range(rounds):
        new = {}
        for v, ws in nb.items():
            votes = Counter(label[w] for w in ws)
            top = max(votes.values())
            new[v] = min(lab for lab, c in votes.items() if c == top)
        label = new
    return label


def second_degree(lists):
    out = {}
    for u, fs in lists.items():
        reach = set()
        for w in fs:
            reach |= lists.get(w, set())
        reach -= fs
        reach.discard(u)
        out[u] = len(reach)
    return out


def jaccard_pairs(lists, min_friends=5):
    """Exact Jaccard of every pair of users with at least ``min_friends``,
    for pairs sharing at least one id (others have J = 0)."""
    eligible = {u: fs for u, fs in lists.items() if len(fs) >= min_friends}
    by_friend = defaultdict(list)
    for u, fs in eligible.items():
        for f in fs:
            by_friend[f].append(u)
    inter = Counter()
    for users in by_friend.values():
        users.sort()
        for i, a in enumerate(users):
            for b in users[i + 1:]:
                inter[(a, b)] += 1
    return {
        (a, b): c / (len(eligible[a]) + len(eligible[b]) - c) for (a, b), c in inter.items()
    }


def median(values):
    return float(statistics.median(values))


def truss_numbers(nb):
    """Truss number of every pair of a two-sided graph, by removing pairs with too few common friends."""
    left, truss, k = {v: set(ws) for v, ws in nb.items()}, {}, 3
    while any(left.values()):
        while weak := [(u, v) for u in left for v in left[u] if u < v and len(left[u] & left[v]) < k - 2]:
            for u, v in weak:
                truss[u, v] = k - 1
                left[u].discard(v)
                left[v].discard(u)
        k += 1
    return truss
