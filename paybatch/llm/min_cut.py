"""Labelling of small graphs by minimum cut (Dinic's maximum flow)."""

from __future__ import annotations


def kept_side(keep: list[float], drop: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling of nodes as kept (True) or dropped.

    A dropped node costs its ``keep``, a kept one its ``drop``, and each tie
    (node, node, cost) between a kept and a dropped node its cost.
    """
    # what both terminals share flows straight through a node; one side is left
    surplus = [k - d for k, d in zip(keep, drop)]
    if all(s >= 0 for s in surplus) or all(s <= 0 for s in surplus):
        return [s > 0 or s == 0 and max(surplus) > 0 for s in surplus]
    n = len(surplus)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def connect(a: int, b: int, there: float, back: float) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for a, b, cost in ties:
        connect(a, b, cost, cost)
    for node, s in enumerate(surplus):
        if s > 0:
            connect(source, node, s, 0.0)
        elif s < 0:
            connect(node, sink, -s, 0.0)

    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, [source]
        for a in queue:
            for e in heads[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            elif tried[at] < len(heads[at]):
                e = heads[at][tried[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break
