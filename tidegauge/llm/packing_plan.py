"""Compute a bin-packing plan for training sequences from a histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
of Gilmore and Gomory (1961) minimizes the number of sequences needed to cover the demand for every
length, allowing fractional configuration counts. Its size depends on the capacity, not the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np

# The (length, copies) pairs in one sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Number of column-generation pricing rounds, and number of weight updates per round.
PRICING_ROUNDS = 50
WEIGHT_UPDATES = 30

# Initial and final learning rate: the exponent on the demand/supply ratio in a price update.
FIRST_RATE, LAST_RATE = 0.05, 0.002

# How quickly configurations valued above the cost of one sequence displace those valued below it.
SELECTION = 0.03

# A configuration's initial amount and pruning threshold, as fractions of its maximum use count.
FIRST_SHARE, LEAST_SHARE = 1e-2, 1e-5


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every chunk exactly one slot.

    The fractional solution is rounded down, exhausted lengths are removed from their
    configurations, and the remaining chunks are packed with best-fit decreasing.
    """
    plan: Counter[Configuration] = Counter()
    remaining = Counter(histogram)
    for configuration, amount in Counter(
        solve_relaxation(histogram, capacity)
    ).most_common():
        pending_sequences = int(amount)
        while pending_sequences and remaining[configuration[0][0]]:
            feasible = _merged(
                (length, min(n, remaining[length])) for length, n in configuration
            )
            count = min(
                pending_sequences, *(remaining[length] // n for length, n in feasible)
            )
            remaining.subtract({length: n * count for length, n in feasible})
            plan[feasible] += count
            pending_sequences -= count
    return best_fit_decreasing(plan, +remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning a fractional amount per configuration.

    Each length has a price, initialized to its fraction of the capacity. Each round solves a
    knapsack problem to find configurations whose value exceeds the cost of one sequence, then
    updates prices and amounts by multiplicative weights over the configurations found so far.
    """
    if not histogram:
        return {}
    demand = np.bincount(list(histogram), list(histogram.values()), capacity + 1)
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    amounts: dict[Configuration, float] = {}
    for rate in np.geomspace(FIRST_RATE, LAST_RATE, PRICING_ROUNDS):
        covered_lengths = {
            length for configuration in amounts for length, _ in configuration
        }
        for length, (value, configuration) in find_max_value_configurations(
            prices
        ).items():
            if value > 1 or length not in covered_lengths:
                max_uses = _max_uses(configuration, histogram)
                amounts.setdefault(configuration, FIRST_SHARE * max_uses)
        prices, amounts = _update_weights(demand, prices, amounts, rate)
    return amounts


def _update_weights(
    demand: np.ndarray,
    prices: np.ndarray,
    amounts: Mapping[Configuration, float],
    rate: float,
) -> tuple[np.ndarray, dict[Configuration, float]]:
    """Scale prices by a power of demand/supply and amounts by their gain, then prune tiny amounts."""
    sizes = [len(configuration) for configuration in amounts]
    config_indices = np.repeat(np.arange(len(amounts)), sizes)
    lengths, copies = np.array(
        [entry for configuration in amounts for entry in configuration]
    ).T
    max_uses = np.minimum.reduceat(
        demand[lengths] / copies, np.cumsum([0, *sizes[:-1]])
    )
    new_amounts = np.array(list(amounts.values()))
    values = np.bincount(config_indices, copies * prices[lengths])
    for _ in range(WEIGHT_UPDATES):
        supply = np.bincount(lengths, copies * new_amounts[config_indices], len(demand))
        prices = prices * np.clip(demand / np.maximum(supply, 1e-30), 0.5, 2) ** rate
        prev_values = values
        values = np.bincount(config_indices, copies * prices[lengths])
        new_amounts *= np.exp(
            np.clip((values - prev_values + SELECTION * (values - 1)) / rate, -1, 1)
        )
    candidates = zip(
        amounts, new_amounts.tolist(), new_amounts > LEAST_SHARE * max_uses
    )
    return prices, {
        configuration: amount for configuration, amount, keep in candidates if keep
    }


def find_max_value_configurations(
    prices: np.ndarray,
) -> dict[int, tuple[float, Configuration]]:
    """Map each length with a nonzero price to the best (value, configuration) that contains it.

    ``prices`` is indexed by length, up to the capacity. A single unbounded-knapsack table, holding
    the optimum for every capacity, serves all lengths. Ties are broken in favor of longer chunks.
    """
    capacity = len(prices) - 1
    biased_prices = prices * (1 + 1e-9 * np.arange(capacity + 1) / capacity)
    best_values = np.zeros(capacity + 1)
    best_configs = [()]
    for size in range(1, capacity + 1):
        candidate_values = best_values[:size] + biased_prices[size:0:-1]
        remainder = int(candidate_values.argmax())
        best_values[size] = candidate_values[remainder]
        best_configs.append(
            _merged(
                [
                    *best_configs[remainder],
                    (size - remainder, int(prices[size - remainder] > 0)),
                ]
            )
        )
    values = (prices + best_values[::-1]).tolist()
    return {
        length: (
            values[length],
            _merged([*best_configs[capacity - length], (length, 1)]),
        )
        for length in np.flatnonzero(prices).tolist()
    }


def best_fit_decreasing(
    plan: Mapping[Configuration, int], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add chunks to a plan, longest first, placing each in the fullest sequence it fits in."""
    bins = sorted(
        (
            capacity - sum(length * n for length, n in configuration),
            configuration,
            count,
        )
        for configuration, count in plan.items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(bins, (length,))
            free_space, configuration, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            remaining -= num_filled * copies
            extended_config = _merged([*configuration, (length, copies)])
            bisect.insort(
                bins, (free_space - copies * length, extended_config, num_filled)
            )
            if configuration and count > num_filled:
                bisect.insort(bins, (free_space, configuration, count - num_filled))
    result: Counter[Configuration] = Counter()
    for _, configuration, count in bins:
        result[configuration] += count
    return result


def _max_uses(configuration: Configuration, histogram: Mapping[int, int]) -> float:
    return min(histogram[length] / copies for length, copies in configuration)


def _merged(entries: Iterable[tuple[int, int]]) -> Configuration:
    copies: dict[int, int] = {}
    for length, count in entries:
        if count:
            copies[length] = copies.get(length, 0) + count
    return tuple(sorted(copies.items(), reverse=True))
