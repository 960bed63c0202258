"""Bin packing over a length histogram, so problem size depends on capacity rather than corpus size.

A *configuration* lists the chunk lengths in one sequence, in descending order. The linear program
of Gilmore and Gomory (1961) minimises the fractional number of sequences that cover the histogram.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Partial pricing: each knapsack considers this many lengths, sampled across the whole range.
_MAX_PRICED_LENGTHS = 48

# Use the smallest step size that this budget of knapsack solves allows.
_KNAPSACK_BUDGET = 2000
_MIN_STEP = 0.02

# ``(decay_rate, length_bias)`` pairs to try. The second suits histograms with many chunks over half
# the capacity, and is skipped once a plan is within this relative gap of the lower bound.
_SCHEDULES = ((0.005, 0.005), (0.02, 0.2))
_GAP_TOLERANCE = 0.0002


def plan_sequences(demand: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[n]`` chunks of length n.

    Solves and rounds the linear program, then packs the remaining chunks using best fit.
    """
    lower_bound = -(-int(demand @ np.arange(len(demand))) // capacity)
    plans = []
    for decay_rate, length_bias in _SCHEDULES:
        plan, remaining = _round_solution(
            solve_configurations(demand, capacity, decay_rate, length_bias), demand
        )
        plans.append(pack_best_fit(plan, remaining, capacity))
        if plans[-1].total() <= lower_bound * (1 + _GAP_TOLERANCE):
            break
    return min(plans, key=Counter.total)


def solve_configurations(
    demand: np.ndarray, capacity: int, decay_rate: float, length_bias: float
) -> dict[Configuration, float]:
    """Compute a fractional cover of the demand using multiplicative weights (Young, 2001).

    Each length has an initial price of ``length ** (1 + length_bias)``. Each iteration adds a small
    amount of the highest-priced configuration to the cover, then multiplies the price of each of
    its lengths by ``exp(-decay_rate * share)``, where ``share`` is the fraction of that length's
    demand just covered. Fully covered lengths are no longer priced.
    """
    remaining = demand.astype(float)
    prices = np.arange(len(demand)) ** (1 + length_bias)
    step_size = max(np.count_nonzero(demand) / _KNAPSACK_BUDGET, _MIN_STEP)
    rng = np.random.default_rng(0)
    cover = defaultdict(float)
    while len(uncovered := np.flatnonzero(remaining > 1e-9 * demand)):
        edges = np.linspace(
            0, len(uncovered), min(len(uncovered), _MAX_PRICED_LENGTHS) + 1
        ).astype(int)
        lengths = uncovered[rng.integers(edges[:-1], edges[1:])]
        lengths = np.union1d(
            lengths, np.intersect1d(capacity - lengths[-2:], uncovered, True)
        )
        copies = solve_knapsack(lengths, prices[lengths], demand[lengths], capacity)
        lengths = lengths[copies > 0]
        copies = copies[copies > 0]
        amount = (
            np.minimum(remaining[lengths], step_size * demand[lengths]) / copies
        ).min()
        cover[tuple(np.repeat(lengths, copies)[::-1].tolist())] += amount
        remaining[lengths] -= amount * copies
        prices[lengths] *= np.exp(-decay_rate * amount * copies / demand[lengths])
    return cover


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the bounded knapsack problem for maximum total price and return the copies per length."""
    bundles = []
    for item, remaining in enumerate(np.minimum(limits, capacity // lengths).tolist()):
        size = 1
        while remaining:
            bundles.append((item, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size
    best_prices = np.zeros((len(bundles) + 1, capacity + 1), np.float32)
    for prev_row, next_row, (item, size) in zip(best_prices, best_prices[1:], bundles):
        weight = size * lengths[item]
        next_row[:weight] = prev_row[:weight]
        np.maximum(
            prev_row[weight:],
            prev_row[:-weight] + float(size * prices[item]),
            next_row[weight:],
        )
    copies = np.zeros(len(lengths), np.int64)
    free_space = capacity
    for row, (item, size) in reversed(list(enumerate(bundles))):
        if best_prices[row + 1, free_space] > best_prices[row, free_space]:
            copies[item] += size
            free_space -= size * lengths[item]
    return copies


def pack_best_fit(
    plan: Counter[Configuration], demand: np.ndarray, capacity: int
) -> Counter[Configuration]:
    """Add chunks longest first, each to the fullest sequence it fits in (best-fit decreasing)."""
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), 0)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count or remaining, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if count > num_filled:
                insort(groups, (free_space, lengths, count - num_filled))
            remaining -= copies * num_filled
    packed_plan = Counter()
    for _, lengths, count in groups:
        packed_plan[tuple(sorted(lengths, reverse=True))] += count
    return packed_plan


def _round_solution(
    cover: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round amounts down, then up while demand allows; return the integer plan and unmet demand."""
    rounded_down = [(lengths, int(amount + 1e-6)) for lengths, amount in cover.items()]
    by_fraction = sorted(cover, key=lambda lengths: -((cover[lengths] + 1e-6) % 1))
    plan, remaining = Counter(), demand.copy()
    for lengths, target_count in rounded_down + [
        (lengths, 1) for lengths in by_fraction
    ]:
        length_counts = Counter(lengths)
        count = min(
            target_count,
            *(
                int(remaining[length]) // copies
                for length, copies in length_counts.items()
            ),
        )
        plan[lengths] += count
        for length, copies in length_counts.items():
            remaining[length] -= count * copies
    return +plan, remaining
