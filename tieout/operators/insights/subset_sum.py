"""Exact subset-sum search for the simplest combination of credits that adds up to a payout's net amount."""

import sys
from collections import Counter
from math import comb
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The bitset search takes one pass per subset size, so it is only worthwhile for small subsets.
_FEW_PARTS = 16
# Approximate cost of enumerating one sum, and the fixed overhead of enumeration, measured in bits shifted.
_BITS_PER_SUM, _BITS_PER_LIST = 1 << 9, 1 << 18


class SubsetSolution(NamedTuple):
    """A subset-sum solution defined by ``size`` included or excluded credits.

    ``ways`` counts the equally simple solutions and is capped at 2, meaning more than one.
    """

    size: int
    ways: int
    amounts: Counter


def _sums(items: list[int], target: int, max_size: int) -> np.ndarray:
    """Enumerate sums up to ``target`` of at most ``max_size`` items, with the size and count of their smallest subsets."""
    states = np.array([[0], [0], [1]])
    for item in items:
        extended = states[:, (states[0] <= target - item) & (states[1] < max_size)] + [
            [item],
            [1],
            [0],
        ]
        states = np.hstack((states, extended))
        sums, sizes, ways = states[:, np.lexsort((states[1], states[0]))]
        starts = np.flatnonzero(np.diff(sums, prepend=-1))
        is_min_size = sizes == np.repeat(
            sizes[starts], np.diff(starts, append=len(sums))
        )
        states = np.array(
            [
                sums[starts],
                sizes[starts],
                np.add.reduceat(ways * is_min_size, starts).clip(max=2),
            ]
        )
    return states


def _min_subset_bitset(
    items: list[int], target: int, max_size: int
) -> SubsetSolution | None:
    """Solve :func:`_min_subset` with bitsets, assuming that at least three items are needed.

    Bit ``n`` of ``reachable[size]`` is set if a subset of that size sums to ``target - n``, and the same bit of
    ``ambiguous[size]`` if several do. Items are processed in descending order, so progressively more remainders can
    be pruned. The search stops early once it finds two solutions of size three.
    """
    items = sorted(items, reverse=True)
    reachable = [1 << target] + [0] * max_size
    ambiguous = [0] * (max_size + 1)
    end_index_by_size = {}
    for index, item in enumerate(items):
        for size in range(max_size, 0, -1):
            if reachable[size - 1].bit_length() > (
                max_bits := (max_size - size + 1) * item + 1
            ):
                reachable[size - 1] &= (1 << max_bits) - 1
                ambiguous[size - 1] &= reachable[size - 1]
            extended = reachable[size - 1] >> item
            ambiguous[size] |= ambiguous[size - 1] >> item | reachable[size] & extended
            reachable[size] |= extended
            if extended & 1:
                end_index_by_size.setdefault(size, index)
                max_size = size
        if ambiguous[3] & 1:
            break
    if not end_index_by_size:
        return None
    *earlier_items, last_item = items[: end_index_by_size[max_size] + 1]
    partial = _min_subset(Counter(earlier_items), target - last_item, max_size - 1)
    return SubsetSolution(
        max_size, 1 + (ambiguous[max_size] & 1), partial.amounts + Counter([last_item])
    )


def _min_subset(
    amount_counts: Counter, target: int, max_size: int
) -> SubsetSolution | None:
    """Find the smallest subset of at most ``max_size`` credits that sums to ``target``.

    Subsets of one or two credits are found by direct lookup, which resolves large groups quickly. Larger subsets
    use bitsets when the sums are dense, and a meet-in-the-middle search otherwise.
    """
    if max_size < 0 or target <= 0:
        return SubsetSolution(0, 1, Counter()) if target == 0 <= max_size else None
    if max_size >= 1 and amount_counts[target]:
        return SubsetSolution(1, min(amount_counts[target], 2), Counter([target]))
    pair_counts = {
        amount: (
            n * amount_counts[target - amount]
            if 2 * amount < target
            else n * (n - 1) // 2
        )
        for amount, n in amount_counts.items()
        if 2 * amount <= target
    }
    if max_size >= 2 and (ways := sum(pair_counts.values())):
        amount = max(pair_counts, key=pair_counts.get)
        return SubsetSolution(2, min(ways, 2), Counter([amount, target - amount]))
    if max_size <= 2:
        return None
    # Keeping one more copy of an amount than a solution can use is enough to detect multiple solutions.
    items = [
        amount
        for amount, n in amount_counts.items()
        for _ in range(min(n, max_size + 1, target // amount + 1))
    ]
    if sum(sorted(items)[-max_size:]) < target:
        return None
    if max_size <= _FEW_PARTS:
        n_sums = min(
            target, sum(comb(len(items) // 2, size) for size in range(max_size + 1))
        )
        if max_size * target <= _BITS_PER_LIST + _BITS_PER_SUM * n_sums:
            return _min_subset_bitset(items, target, max_size)
    halves = items[::2], items[1::2]
    left, right = (_sums(half, target, max_size) for half in halves)
    _, left_idx, right_idx = np.intersect1d(
        left[0], target - right[0], assume_unique=True, return_indices=True
    )
    left, right = left[:, left_idx], right[:, right_idx]
    sizes = left[1] + right[1]
    if not (sizes <= max_size).any():
        return None
    partials = (
        _min_subset(Counter(half), *side[:2, sizes.argmin()].tolist())
        for half, side in zip(halves, (left, right))
    )
    ways = (left[2] * right[2])[sizes == sizes.min()].sum()
    return SubsetSolution(
        int(sizes.min()),
        min(int(ways), 2),
        sum((partial.amounts for partial in partials), Counter()),
    )


def find_simplest_solution(
    amount_counts: Counter, net: int, n_credits: int
) -> SubsetSolution | None:
    """Return the solution that includes or excludes the fewest credits, or ``None`` if there is no solution.

    ``amount_counts`` maps each positive amount to its number of credits. It may omit credits that exceed ``net``,
    which still count towards ``n_credits``.
    """
    surplus = sum(amount * n for amount, n in amount_counts.items()) - net
    n_too_large = n_credits - amount_counts.total()
    max_size = 2
    while surplus >= 0:
        included = _min_subset(amount_counts, net, max_size)
        excluded = _min_subset(amount_counts, surplus, max_size - n_too_large)
        complement = excluded and SubsetSolution(
            excluded.size + n_too_large, excluded.ways, amount_counts - excluded.amounts
        )
        if included and complement and included.size == complement.size:
            return (
                included
                if 2 * included.size == n_credits
                else included._replace(ways=2)
            )
        if included or complement:
            return min(
                filter(None, (included, complement)), key=lambda solution: solution.size
            )
        if max_size >= min(
            n_credits / 2, amount_counts.total(), net // min(amount_counts)
        ):
            break
        max_size += max_size // 2
    return None
