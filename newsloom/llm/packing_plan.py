"""Compute a sequence packing plan from a histogram of piece lengths.

A *configuration* is a tuple of lengths that fit in one sequence. The linear program (LP) minimises
the fractional number of sequences whose configurations cover the histogram. Its size depends on
the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import pairwise

import numpy as np

Configuration = tuple[int, ...]

# Covering a fraction s of a length's remaining demand scales its weight by (1 - s) ** LEARNING_RATE.
LEARNING_RATE = 0.05

# A knapsack table is reused once for every this many (length, capacity) pairs.
_CELLS_PER_REUSE = 24_000


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Return the maximum total price for each capacity, given ``prices`` indexed by length."""
    table = np.zeros(len(prices))
    prices = np.maximum(prices, 0)
    for capacity in range(1, len(prices)):
        table[capacity] = (prices[capacity:0:-1] + table[:capacity]).max()
    return table


def _backtrack_best_configuration(
    required_length: int, prices: np.ndarray, table: np.ndarray, demand: list[int]
) -> Counter:
    """Backtrack through ``table`` for the highest-priced configuration with ``required_length``.

    Prices may have dropped since the knapsack table was built, so stale entries are updated in
    place. Backtracking is retried if it hits a stale entry and leaves unused capacity.
    """
    while True:
        selected = Counter([required_length])
        free_space = len(prices) - 1 - required_length
        found_stale = False
        while free_space:
            values = prices[free_space:0:-1] + table[:free_space]
            remainder = int(values.argmax())
            if (best_value := max(values[remainder], 0)) < table[free_space] - 1 / len(
                prices
            ):
                table[free_space], found_stale = best_value, True
            while (
                values[remainder] > -math.inf
                and selected[free_space - remainder] >= demand[free_space - remainder]
            ):
                values[remainder] = -math.inf
                remainder = int(values.argmax())
            if values[remainder] == -math.inf:
                break
            selected[free_space - remainder] += 1
            free_space = remainder
        if not (free_space and found_stale):
            return selected


def solve_packing_lp(
    histogram: np.ndarray, num_phases: int | None = None
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that cover ``histogram`` exactly.

    Uses multiplicative weights: a length's price is its size times a weight that decays as its
    demand is met. Each phase halves the remaining demand. As in Garg and Könemann, every length
    behind its target is covered by the highest-priced configuration containing it. No length gets
    more than one phase ahead, and the last phase covers the rest, by default about one sequence.
    """
    demand = histogram.tolist()
    lengths = np.flatnonzero(histogram)[::-1].tolist()
    sizes = np.arange(len(demand)) / (len(demand) - 1)
    # Short pieces fit anywhere, so favour long ones slightly and save short ones to fill gaps.
    weights = np.exp(LEARNING_RATE * sizes)
    num_phases = num_phases or math.ceil(math.log2(max(sizes @ histogram, 2)))
    tolerance = 1e-6 / 2**num_phases
    rebuild_interval = 1 + len(lengths) * len(demand) // _CELLS_PER_REUSE
    remaining = histogram.astype(float).tolist()
    solution = Counter()
    iteration = 0
    for target, next_target in pairwise(
        [*(0.5**phase for phase in range(1, num_phases)), 0, 0]
    ):
        prices = np.where(
            remaining > (next_target + tolerance) * histogram,
            sizes * weights,
            -math.inf,
        )
        for required_length in lengths:
            while (
                deficit := remaining[required_length] - target * demand[required_length]
            ) > tolerance * demand[required_length]:
                if iteration % rebuild_interval == 0:
                    table = build_knapsack_table(prices)
                iteration += 1
                selected = _backtrack_best_configuration(
                    required_length, prices, table, demand
                )
                limits = {
                    n: remaining[n] - next_target * demand[n] for n in selected
                } | {required_length: deficit}
                step_size = min(
                    limits[length] / count for length, count in selected.items()
                )
                solution[tuple(sorted(selected.elements(), reverse=True))] += step_size
                for length, count in selected.items():
                    unmet_fraction = max(1 - step_size * count / remaining[length], 0)
                    remaining[length] *= unmet_fraction
                    weights[length] *= unmet_fraction**LEARNING_RATE
                    is_available = (
                        remaining[length] > (next_target + tolerance) * demand[length]
                    )
                    prices[length] = (
                        sizes[length] * weights[length] if is_available else -math.inf
                    )
    return solution


def _pack_best_fit_decreasing(plan: Counter, remaining: list[int]) -> Counter:
    """Pack the ``remaining`` pieces, longest first, into the fullest sequences they fit in."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(config), config, count) for config, count in plan.items()
    )
    for length in range(capacity, 0, -1):
        while remaining[length]:
            index = bisect_left(groups, (length,))
            new_group = (capacity, (), -(-remaining[length] // (capacity // length)))
            free_space, config, count = (
                groups.pop(index) if index < len(groups) else new_group
            )
            num_packed = min(count, remaining[length])
            remaining[length] -= num_packed
            insort(groups, (free_space - length, (*config, length), num_packed))
            if count > num_packed:
                insort(groups, (free_space, config, count - num_packed))
    final_plan = Counter()
    for _, config, count in groups:
        final_plan[config] += count
    return final_plan


def round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> Counter:
    """Round an LP solution to integer sequence counts that pack every piece exactly once.

    Counts are rounded to the nearest integer. Rounding up goes by largest fractional part first,
    and only while enough pieces remain. Leftover pieces are packed by best-fit decreasing.
    """
    remaining, plan = histogram.tolist(), Counter()
    floored = [(config, int(value + 1e-6)) for config, value in solution.items()]
    fractions = sorted(
        ((solution[config] - integer_part, config) for config, integer_part in floored),
        reverse=True,
    )
    for config, requested in [
        *floored,
        *((config, 1) for fraction, config in fractions if fraction >= 0.5),
    ]:
        length_counts = Counter(config)
        if num_sequences := min(
            requested, *(remaining[length] // n for length, n in length_counts.items())
        ):
            plan[config] += num_sequences
            for length, n in length_counts.items():
                remaining[length] -= num_sequences * n
    return _pack_best_fit_decreasing(plan, remaining)


def plan_sequences(histogram: np.ndarray) -> Counter:
    """Return sequence counts per configuration, given piece counts by length up to the capacity.

    Multiple phases spread out the short pieces, which helps when they are scarce. A single phase
    can do better when long pieces leave more space than short ones can fill, so a plan with too
    much unused capacity is compared with the single-phase plan.
    """
    plan = round_solution(solve_packing_lp(histogram), histogram)
    if plan.total() <= 1.001 * histogram @ np.linspace(0, 1, len(histogram)) + 1:
        return plan
    return min(
        plan,
        round_solution(solve_packing_lp(histogram, 1), histogram),
        key=Counter.total,
    )
