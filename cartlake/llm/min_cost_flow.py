"""Minimum-cost maximum flow for networks with integer capacities and costs."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc, using successive shortest paths. Requires no negative cycles.

    Each search is followed by augmenting all shortest paths, so the number of searches depends on
    the number of distinct costs rather than on the number of arcs.
    """
    # Residual arc 2n is arc n, and 2n + 1 is its reverse arc.
    residual = [a for arc in arcs for a in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))]
    residual_capacity = [arc.capacity for arc in residual]
    out_arcs = defaultdict(list)
    for arc_id, arc in enumerate(residual):
        out_arcs[arc.tail].append(arc_id)

    while True:
        # Break cost ties by hop count to keep the shortest-path graph acyclic.
        distance = {source: (0, 0)}
        in_arcs = {}
        queue = deque([source])
        while queue:
            cost, hops = distance[node := queue.popleft()]
            for arc_id in filter(residual_capacity.__getitem__, out_arcs[node]):
                head = residual[arc_id].head
                new_distance = (cost + residual[arc_id].cost, hops + 1)
                if head not in distance or new_distance < distance[head]:
                    distance[head], in_arcs[head] = new_distance, []
                    queue.append(head)
                if new_distance == distance[head]:
                    in_arcs[head].append(arc_id)
        if sink not in distance:
            return residual_capacity[1::2]

        # Search backwards from the sink, augmenting each path to the source and pruning dead ends.
        path = []
        while in_arcs[sink]:
            node = residual[path[-1]].tail if path else sink
            if node == source:
                bottleneck = min(residual_capacity[arc_id] for arc_id in path)
                for arc_id in path:
                    residual_capacity[arc_id] -= bottleneck
                    residual_capacity[arc_id ^ 1] += bottleneck
                path = []
            elif not in_arcs[node]:
                in_arcs[residual[path.pop()].head].pop()
            elif residual_capacity[in_arcs[node][-1]]:
                path.append(in_arcs[node][-1])
            else:
                in_arcs[node].pop()
