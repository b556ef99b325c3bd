"""Minimum-cost binary labelling of graph nodes using maximum flow."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    A positive terminal capacity connects the source to the node, and a negative one connects the
    node to the sink. An edge ``(a, b, capacity)`` adds to the cost if the cut separates its ends.

    Flow is pushed from each node in turn along shortest augmenting paths. If a search cannot reach
    the sink, every node it visited is fixed on the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_flow(residual, excess, parents, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment_flow(
    residual: list[dict[int, int]], excess: list[int], parents: dict[int, int], end: int
) -> None:
    """Push the bottleneck flow along the augmenting path to ``end``."""
    path, start = [], end
    while parents[start] != start:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
