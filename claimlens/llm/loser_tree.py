"""K-way merge using a loser tree (Knuth, "Sorting and Searching", 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, buffering one item per run. Items must not be None.

    Each internal node stores the run that lost its comparison, so replacing the winner takes only
    one comparison per node on its path to the root.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
