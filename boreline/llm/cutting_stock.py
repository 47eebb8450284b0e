"""Which lengths to put together: the cutting-stock problem by column generation.

Documents of the same length are alike here, so the problem's size depends on
the number of lengths and not on the number of documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# A pattern enters only if it saves this part of a cut's price per sequence: less is not worth a further step.
LEAST_SAVING = 1 / 32
PATTERNS_PER_PRICING = 40


def best_patterns(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """By dynamic programming, the highest price of lengths that add up to each total, and the last length used (an index)."""
    best = np.full(capacity + 1, -np.inf)
    last = np.full(capacity + 1, -1)
    best[0] = 0
    for total in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, total, "right")
        worth = best[total - lengths[:fitting]] + prices[:fitting]
        k = int(worth.argmax())
        if worth[k] > -np.inf:
            best[total], last[total] = worth[k], k
    return best, last


def plan_patterns(demand: dict[int, int], capacity: int, cut_price: float, most_steps: int = 500) -> list[tuple[int, dict[int, int]]]:
    """Patterns, each a count per length, and how many sequences to fill by each.

    A linear program weighs padding against cuts: a pattern costs the tokens it
    leaves empty, and documents in no pattern cost ``cut_price`` tokens per full
    sequence of them, as they are laid end to end and cut where sequences end.
    It starts from pairs that fill a sequence, with all else cut.  The program's
    prices for lengths then lead to the patterns that save most, which enter one
    after the other until none saves enough.  Every step is a complete plan, so
    ``most_steps`` bounds time and not the documents covered.  Counts are rounded down; what that
    leaves over is cut.
    """
    lengths = np.array(sorted(r for r, n in demand.items() if n > 0 and 0 < r <= capacity), np.int64)
    if not len(lengths):
        return []
    m, least = len(lengths), cut_price * LEAST_SAVING
    cut_costs = cut_price * lengths / capacity
    inverse, amounts = np.eye(m), np.array([demand[int(r)] for r in lengths], float)
    patterns: list[dict[int, int] | None] = [None] * m  # None: cut these documents
    costs = cut_costs.copy()
    place = {int(r): k for k, r in enumerate(lengths)}
    for r, k in place.items():
        other = place.get(capacity - r)
        if other == k:
            patterns[k], costs[k], inverse[k, k], amounts[k] = {r: 2}, 0, 0.5, amounts[k] / 2
        elif other is not None and r < capacity - r:
            few, many = sorted((k, other), key=lambda i: amounts[i])
            patterns[few], costs[few], inverse[many, few] = {r: 1, capacity - r: 1}, 0, -1
            amounts[many] -= amounts[few]
    prices = costs @ inverse
    update = np.empty_like(inverse)
    steps = 0

    def enter(column: dict[int, int], reduced: float, pattern: dict[int, int] | None) -> None:
        nonlocal prices
        change = sum(inverse[:, k] * n for k, n in column.items())
        rows = np.flatnonzero(change > 1e-9)
        row = rows[(np.maximum(amounts[rows], 0) / change[rows]).argmin()]
        taken = max(amounts[row], 0) / change[row]
        amounts[:] -= taken * change
        amounts[row] = taken
        inverse[row] /= change[row]
        change[row] = 0
        np.multiply(change[:, None], inverse[row], out=update)
        np.subtract(inverse, update, out=inverse)
        prices += reduced * inverse[row]
        patterns[row] = pattern

    while steps < most_steps:
        best, last = best_patterns(prices, lengths, capacity)
        saving = best - (capacity - np.arange(capacity + 1))
        totals = [int(t) for t in np.argsort(-saving)[:PATTERNS_PER_PRICING] if saving[t] > least]
        cut_again = [int(k) for k in np.argsort(cut_costs - prices)[:PATTERNS_PER_PRICING] if prices[k] - cut_costs[k] > least]
        if not totals and not cut_again:
            break
        for total in totals:
            column, left = Counter(), total
            while left:
                column[int(last[left])] += 1
                left -= int(lengths[last[left]])
            reduced = capacity - total - sum(prices[k] * n for k, n in column.items())
            if reduced < -least:
                enter(column, reduced, {int(lengths[k]): n for k, n in column.items()})
                steps += 1
        for k in cut_again:
            if cut_costs[k] - prices[k] < -least:
                enter({k: 1}, cut_costs[k] - prices[k], None)
                steps += 1

    plan, left = [], dict(demand)
    for pattern, amount in zip(patterns, amounts):
        if pattern:
            # Rounding errors of the program must not use more documents than there are.
            times = min(int(amount + 1e-6), *(left[r] // n for r, n in pattern.items()))
            if times > 0:
                plan.append((times, pattern))
                for r, n in pattern.items():
                    left[r] -= times * n
    return plan
