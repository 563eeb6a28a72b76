"""Bin packing on a length histogram using the configuration linear program (Gilmore and Gomory).

A configuration is one way to fill a bin. The LP chooses how many bins of each configuration to use,
minimizing the total while covering the demand for every length. It is solved with multiplicative
weights (Garg and Koenemann; Young): a length's price decreases as its demand is covered, and a
knapsack solver finds the highest-value configurations at those prices. Running time depends on the
capacity and the number of distinct lengths, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# The (length, item count) pairs in one bin, longest first.
Configuration = tuple[tuple[int, int], ...]

# Prices are integers so that configurations of equal value tie exactly.
_PRICE_SCALE = 1 << 30
# Total number of price reductions, and the bounds per length. More steps improve the approximation.
_PRICE_CUTS = 2_000
_MIN_LEVELS = 4
_MAX_LEVELS = 200


def _to_configuration(counts: Mapping[int, int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _remaining_capacity(configuration: Configuration, capacity: int) -> int:
    return capacity - sum(length * count for length, count in configuration)


class Knapsack:
    """Dynamic programming solution to the unbounded knapsack for every size up to `capacity`.

    Lengths are processed in descending order of price per token, so most later ones are dominated
    and can be skipped. Ties go to the longer length, which favors simpler solutions of equal value.
    """

    def __init__(self, prices: Mapping[int, int], capacity: int):
        best_values = np.zeros(capacity + 1, np.int64)
        last_added = np.zeros(capacity + 1, np.int64)
        for length in sorted(
            prices, key=lambda size: (prices[size] / size, size), reverse=True
        ):
            size, price = length, prices[length]
            while size <= capacity and price > best_values[size]:
                candidate_values = best_values[:-size] + price
                np.putmask(
                    last_added[size:], candidate_values > best_values[size:], length
                )
                np.maximum(best_values[size:], candidate_values, out=best_values[size:])
                size, price = 2 * size, 2 * price
        self.worth = best_values.tolist()
        self._last_added = last_added.tolist()

    def filling(self, free_space: int) -> Iterator[int]:
        """Yield the item lengths in the optimal solution whose value is `worth[free_space]`."""
        while length := self._last_added[free_space]:
            yield length
            free_space -= length


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return fractional bin counts that cover the histogram with a near-minimal total.

    Each length's demand is split into equal levels, and its weight is multiplied by a decay factor
    for every level covered. One knapsack solve prices a configuration for every length, and each is
    used while its value exceeds the decay factor times the best value (Fleischer, 2000).
    """
    num_levels = min(
        max(_PRICE_CUTS // max(len(histogram), 1), _MIN_LEVELS), _MAX_LEVELS
    )
    decay = math.exp(-1 / math.sqrt(num_levels))
    weights = [
        max(round(_PRICE_SCALE * decay**level), 1) for level in range(num_levels)
    ]
    coverage = dict.fromkeys(histogram, 0.0)
    bin_counts = Counter()
    while coverage:
        min_level = int(min(coverage.values()))
        prices = {
            length: length * weights[int(level) - min_level]
            for length, level in coverage.items()
        }
        knapsack = Knapsack(prices, capacity)
        threshold = decay * knapsack.worth[capacity]
        for first_length in sorted(prices, reverse=True):
            if (
                first_length not in coverage
                or prices[first_length] + knapsack.worth[capacity - first_length]
                <= threshold
            ):
                continue
            counts = Counter([first_length, *knapsack.filling(capacity - first_length)])
            levels_per_bin = {
                length: n * num_levels / histogram[length]
                for length, n in counts.items()
            }
            while counts.keys() <= coverage.keys() and threshold < sum(
                n * length * weights[int(coverage[length]) - min_level]
                for length, n in counts.items()
            ):
                num_bins = min(
                    (1 - coverage[length] % 1) / rate
                    for length, rate in levels_per_bin.items()
                )
                bin_counts[_to_configuration(counts)] += num_bins
                for length, rate in levels_per_bin.items():
                    coverage[length] = round(coverage[length] + num_bins * rate, 9)
                    if coverage[length] >= num_levels:
                        del coverage[length]
    return bin_counts


def _best_fit_decreasing(
    bins: Counter[Configuration], items: Mapping[int, int], capacity: int
) -> Counter:
    """Place items, longest first, in the fullest bins they fit, opening new bins as needed."""
    bin_groups = sorted(
        (_remaining_capacity(content, capacity), content, num_bins)
        for content, num_bins in bins.items()
    )
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bin_groups, (length,))
            new_bins = (capacity, (), remaining)
            free_space, content, num_bins = (
                bin_groups.pop(best_index) if best_index < len(bin_groups) else new_bins
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= items_per_bin * num_filled
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    (*content, (length, items_per_bin)),
                    num_filled,
                ),
            )
            if content and num_bins > num_filled:
                insort(bin_groups, (free_space, content, num_bins - num_filled))

    packed = Counter()
    for _, content, num_bins in bin_groups:
        counts = Counter()
        for length, count in content:
            counts[length] += count
        packed[_to_configuration(counts)] += num_bins
    return packed


def pack_histogram(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return integer bin counts that pack exactly the items in `histogram` (length: count).

    Configurations are rounded in descending order of use: up if they fill a bin completely,
    otherwise down, and capped by the remaining items. Best-fit decreasing packs the remainder.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining, bins = +Counter(histogram), Counter()
    for configuration, fractional_bins in solve_relaxation(
        remaining, capacity
    ).most_common():
        round_fn = (
            math.floor if _remaining_capacity(configuration, capacity) else math.ceil
        )
        rounded_bins = round_fn(round(fractional_bins, 3))
        if num_bins := min(
            rounded_bins,
            *(remaining[length] // count for length, count in configuration),
        ):
            bins[configuration] = num_bins
            remaining.subtract(
                {length: count * num_bins for length, count in configuration}
            )
    return _best_fit_decreasing(bins, remaining, capacity)
