"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Yield all values from the sorted runs in order, each costing one comparison per tree level.

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    only the comparisons on its leaf-to-root path are repeated. At most one value per run is held
    in memory.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while (value := heads[winner]) is not None:
        yield value
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
