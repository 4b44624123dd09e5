"""Minimum-cost flow solver that allocates words from pools to the quotas of their sources."""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]


def solve_min_cost_flow(
    pools: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    steps: int = 8,
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count from each pool to each of its sources in a min-cost maximum flow.

    A pool has ``steps`` incoming arcs per pass over its words. Each arc costs more than the
    previous one, which makes the cost of repetition convex. All other arcs have zero cost, so the
    cheapest augmenting path is any path that starts with the cheapest remaining arc. Saturating
    the arcs in cost order is therefore the successive shortest path algorithm.
    """
    network = _ResidualNetwork(pools, quotas)
    active_pools = list(pools)
    for arc in range(max_repeats * steps):
        active_pools = [
            pool
            for pool in active_pools
            if network.push(
                pool, pools[pool] * (arc + 1) // steps - pools[pool] * arc // steps
            )
        ]
    return network.flow


class _ResidualNetwork:
    """Residual network in which augmenting paths can reroute flow from one source to another."""

    def __init__(self, pools: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pool: dict.fromkeys(pool, 0) for pool in pools}
        self._missing = defaultdict(int, quotas)
        self._dead_ends: set[Source] = set()
        self._suppliers = defaultdict(list)
        for pool in pools:
            for source in pool:
                self._suppliers[source].append(pool)

    def push(self, pool: Pattern, num_words: int) -> bool:
        """Push flow from the pool to unfilled quotas and return whether all of it was routed."""
        while num_words and (path := self._path_from(pool)):
            target = path[0][2]
            reverse_capacities = (
                self.flow[via_pool][origin] for origin, via_pool, _ in path[:-1]
            )
            bottleneck = min(num_words, self._missing[target], *reverse_capacities)
            for _, via_pool, source in path:
                self.flow[via_pool][source] += bottleneck
            for origin, via_pool, _ in path[:-1]:
                self.flow[via_pool][origin] -= bottleneck
            self._missing[target] -= bottleneck
            num_words -= bottleneck
        return not num_words

    def _path_from(self, pool: Pattern) -> list[tuple[Source, Pattern, Source]]:
        """Find an augmenting path by breadth-first search, or return an empty list.

        Edges are (from source, via pool, to source), listed backwards from the unfilled quota.
        """
        parent_edges = {
            source: (None, pool, source)
            for source in pool
            if source not in self._dead_ends
        }
        queue = deque(parent_edges)
        while queue:
            source = queue.popleft()
            if self._missing[source]:
                path = [parent_edges[source]]
                while path[-1][1] != pool:
                    path.append(parent_edges[path[-1][0]])
                return path
            for via_pool in self._suppliers[source]:
                for neighbour in via_pool if self.flow[via_pool][source] else ():
                    if (
                        neighbour not in parent_edges
                        and neighbour not in self._dead_ends
                    ):
                        parent_edges[neighbour] = (source, via_pool, neighbour)
                        queue.append(neighbour)
        self._dead_ends.update(parent_edges)
        return []
