"""Budget allocation across sources: capped targets and Sainte-Lague apportionment of blocks."""

import math
from collections.abc import Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def allocate_capped_budget(
    budget: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources.

    If the caps of all positively weighted sources sum to less than the budget, the rest is unused.
    """
    targets = [0.0] * len(weights)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        target = min(remaining_budget * positive_weights[i] / remaining_weight, caps[i])
        targets[i] = float(target)
        remaining_budget -= target
        remaining_weight -= positive_weights[i]
    return targets


def allocate_sainte_lague(
    num_blocks: int, weights: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Assign each block by highest ``weight / (2 * allocated + 1)``, skipping sources at their cap.

    Ties go to the lowest index. Allocations never decrease as ``num_blocks`` grows, so differences
    between cumulative allocations are also valid quotas. Guaranteed blocks are assigned up front,
    leaving only a few iterations per source regardless of the block count.
    """
    blocks_per_weight = max(num_blocks - len(weights), 0) / (sum(weights) or 1)
    allocated = [
        min(math.floor(weight * blocks_per_weight), cap)
        for weight, cap in zip(weights, caps)
    ]

    def make_heap_entry(i: int) -> tuple[float, int]:
        return -weights[i] / (2 * allocated[i] + 1), i

    heap = [make_heap_entry(i) for i, weight in enumerate(weights) if weight > 0]
    heapify(heap)
    remaining = num_blocks - sum(allocated)
    while remaining and heap:
        _, i = heappop(heap)
        if allocated[i] < caps[i]:
            allocated[i] += 1
            remaining -= 1
            heappush(heap, make_heap_entry(i))
    return allocated
