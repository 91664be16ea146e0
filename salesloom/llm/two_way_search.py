"""Bidirectional Dijkstra search with lexicographic tie-breaking on edge labels."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from math import inf
from typing import Any

Node = tuple[int, int]

# (label, cost, adjacent node)
Edge = tuple[Any, int, Node]
Edges = Callable[[Node], Iterable[Edge]]


class _Frontier:
    """Search state for one direction: a priority queue and the lowest known cost of each node."""

    def __init__(self, origin: Node, edges: Edges) -> None:
        self.heap = [(0, origin)]
        self.costs = {origin: 0}
        self._edges = edges

    def advance(self) -> Iterator[Node]:
        """Settle the nearest node, relax its edges, and yield neighbours whose cost improved."""
        cost, node = heapq.heappop(self.heap)
        if cost > self.costs[node]:
            return
        for _, edge_cost, neighbour in self._edges(node):
            if cost + edge_cost < self.costs.get(neighbour, inf):
                self.costs[neighbour] = cost + edge_cost
                heapq.heappush(self.heap, (cost + edge_cost, neighbour))
                yield neighbour


def find_shortest_path(
    start: Node, goal: Node, out_edges: Edges, in_edges: Edges
) -> list[Edge] | None:
    """Return the edges of the shortest path, or None if the goal is unreachable.

    Ties are broken by the lexicographically smallest label sequence. A node's outgoing edges must
    have distinct labels, and the graph must have no zero-cost cycles. The two searches continue
    after they first meet, until all meeting nodes of equal cost have been found.
    """
    forward = _Frontier(start, out_edges)
    backward = _Frontier(goal, in_edges)
    best_cost, meeting_nodes = (0, {start}) if start == goal else (inf, set())
    while (
        forward.heap
        and backward.heap
        and forward.heap[0][0] + backward.heap[0][0] <= best_cost
    ):
        frontier = forward if forward.heap[0][0] <= backward.heap[0][0] else backward
        for node in frontier.advance():
            path_cost = forward.costs.get(node, inf) + backward.costs.get(node, inf)
            if path_cost < best_cost:
                best_cost, meeting_nodes = path_cost, {node}
            elif path_cost == best_cost < inf:
                meeting_nodes.add(node)
    if not meeting_nodes:
        return None
    forward_nodes = _find_shortest_path_nodes(meeting_nodes, forward.costs, in_edges)
    cost_to_goal = backward.costs | {
        node: best_cost - forward.costs[node] for node in forward_nodes
    }
    return _find_lexicographic_min_path(start, goal, out_edges, cost_to_goal)


def _find_shortest_path_nodes(
    meeting_nodes: set[Node], costs: dict[Node, int], in_edges: Edges
) -> set[Node]:
    """Return all nodes on the shortest paths from the start to the meeting nodes."""
    visited = set(meeting_nodes)
    stack = list(meeting_nodes)
    while stack:
        node = stack.pop()
        for _, edge_cost, predecessor in in_edges(node):
            if (
                predecessor not in visited
                and costs.get(predecessor, inf) + edge_cost == costs[node]
            ):
                visited.add(predecessor)
                stack.append(predecessor)
    return visited


def _find_lexicographic_min_path(
    node: Node, goal: Node, out_edges: Edges, cost_to_goal: dict[Node, int]
) -> list[Edge]:
    """Greedily follow the smallest label on a shortest path, to avoid enumerating every path."""
    path = []
    while node != goal:
        remaining_cost = cost_to_goal[node]
        path.append(
            min(
                e
                for e in out_edges(node)
                if e[1] + cost_to_goal.get(e[2], inf) == remaining_cost
            )
        )
        node = path[-1][2]
    return path
