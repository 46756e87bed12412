"""Minimum-cost flow from old shards to new shards.

Bytes either stay in the shard with the same index or are routed through the hub nodes of the source and
target zones. The network therefore has a few edges per shard and none per shard pair, regardless of shard size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Node = tuple[str, int]

_SOURCE, _SINK = ("source", 0), ("sink", 0)


class ZoneTopology(NamedTuple):
    """The zone, such as a rack, of each ``old`` and each ``new`` shard.

    ``costs[a][b]`` is the non-negative integer cost of moving a byte from zone a to another shard in zone b.
    """

    old: Sequence[int]
    new: Sequence[int]
    costs: Sequence[Sequence[int]]


def plan_min_cost_transfers(
    sizes: Sequence[int], capacities: Sequence[int], zones: ZoneTopology | None = None
) -> list[Counter]:
    """Assign all bytes to new shards at minimum cost without exceeding their capacities.

    Bytes that stay in place cost nothing, and by default each moved byte costs 1. Returns one counter
    per old shard, mapping new shard index to byte count, ordered by increasing cost.
    """
    total_bytes = sum(sizes)
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into capacities of {sum(capacities)}"
        )
    zones = zones or ZoneTopology([0] * len(sizes), [0] * len(capacities), [[1]])
    network = _ResidualGraph()
    for shard, size in enumerate(sizes):
        network.connect(_SOURCE, ("old", shard), size)
        network.connect(("old", shard), ("leaving", zones.old[shard]), size)
        if shard < len(capacities):
            network.connect(("old", shard), ("new", shard), size)
    for source_zone, costs in enumerate(zones.costs):
        for target_zone, cost in enumerate(costs):
            network.connect(
                ("leaving", source_zone),
                ("arriving", target_zone),
                total_bytes,
                int(cost),
            )
    for shard, capacity in enumerate(capacities):
        network.connect(("arriving", zones.new[shard]), ("new", shard), capacity)
        network.connect(("new", shard), _SINK, capacity)
    network.fill()

    transfers = [Counter() for _ in sizes]
    for _, (_, old_shard), (_, new_shard), amount in sorted(network.routes()):
        transfers[old_shard][new_shard] += amount
    return transfers


class _ResidualGraph:
    """A residual graph of paired edges. Each odd (reverse) edge's residual capacity is the flow on its forward edge."""

    def __init__(self):
        self._leaving: dict[Node, list[int]] = defaultdict(list)
        self._ends: list[Node] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def connect(self, start: Node, end: Node, capacity: int, cost: int = 0) -> None:
        self._leaving[start].append(len(self._ends))
        self._leaving[end].append(len(self._ends) + 1)
        self._ends += end, start
        self._room += capacity, 0
        self._costs += cost, -cost

    def fill(self) -> None:
        """Compute the min-cost max flow by successive shortest paths. One search covers all paths of equal length."""
        while admissible_edges := self._shortest_edges():
            for path, amount in self._drain(admissible_edges, self._room):
                for edge in path:
                    self._room[edge ^ 1] += amount

    def routes(self) -> Iterator[tuple[int, Node, Node, int]]:
        """Decompose the flow into paths and yield each path's cost, first and last interior node, and amount."""
        flow = [self._room[edge ^ 1] for edge in range(len(self._room))]
        forward_edges = {
            node: [edge for edge in edges if edge % 2 == 0]
            for node, edges in self._leaving.items()
        }
        for path, amount in self._drain(forward_edges, flow):
            yield sum(self._costs[edge] for edge in path), self._ends[
                path[0]
            ], self._ends[path[-2]], amount

    def _shortest_edges(self) -> dict[Node, list[int]]:
        """Return the edges on minimum-cost paths using Bellman-Ford, breaking ties by hop count.

        The result is empty if the sink is unreachable.
        """
        weights = [
            cost * len(self._leaving) + 1 if residual else math.inf
            for cost, residual in zip(self._costs, self._room)
        ]
        distances = {_SOURCE: 0}
        queue = deque([(_SOURCE, 0)])
        while queue:
            node, distance = queue.popleft()
            for edge in self._leaving[node] if distance == distances[node] else ():
                neighbor = self._ends[edge]
                new_distance = distance + weights[edge]
                if new_distance < distances.get(neighbor, math.inf):
                    distances[neighbor] = new_distance
                    queue.append((neighbor, new_distance))
        if _SINK not in distances:
            return {}
        return {
            node: [
                edge
                for edge in self._leaving[node]
                if distance + weights[edge] == distances.get(self._ends[edge])
            ]
            for node, distance in distances.items()
        }

    def _drain(
        self, adjacency: dict[Node, list[int]], capacities: list[int]
    ) -> Iterator[tuple[list[int], int]]:
        """Yield source-to-sink paths and their bottleneck amounts from an acyclic subgraph until none remain.

        Mutates both arguments: amounts are subtracted from ``capacities``, and saturated or dead-end
        edges are removed from ``adjacency``.
        """
        path: list[int] = []
        while adjacency.get(_SOURCE):
            node = self._ends[path[-1]] if path else _SOURCE
            if node == _SINK:
                bottleneck = min(capacities[edge] for edge in path)
                for edge in path:
                    capacities[edge] -= bottleneck
                yield path, bottleneck
                path = []
            elif not adjacency[node]:
                adjacency[self._ends[path.pop() ^ 1]].pop()
            elif capacities[adjacency[node][-1]]:
                path.append(adjacency[node][-1])
            else:
                adjacency[node].pop()
