"""Plans sequence packing from the length histogram alone, following Krell et al. (2021).

The cost depends on the sequence capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count per packing pattern such that all `histogram[n]` pieces of each length n are packed.

    The capacity is the histogram's last index. Repeat counts for all patterns that exactly fill a sequence with up to
    three pieces are fitted to the histogram and rounded, and the remaining pieces are packed by best fit. Rounding can
    use up short pieces that are needed to pair with long ones, so the best of several rounding strategies is chosen.
    """
    patterns = enumerate_full_patterns(histogram > 0)
    repeats = fit_repeat_counts(patterns, histogram)
    rounded = np.rint(repeats)
    floored = np.floor(repeats + 1e-6)
    has_long_piece = 2 * patterns[:, 0] >= len(histogram)
    roundings = (rounded, floored, rounded * has_long_piece, floored * has_long_piece)
    return min(
        (
            _complete_packing_plan(patterns, counts.astype(np.int64), histogram)
            for counts in roundings
        ),
        key=Counter.total,
    )


def enumerate_full_patterns(has_length: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity, with 0 marking an empty slot."""
    capacity = len(has_length) - 1
    is_usable = np.append(True, has_length[1:])
    short_lengths = np.flatnonzero(is_usable[: capacity // 2 + 1])
    second, third = (
        short_lengths[index] for index in np.tril_indices(len(short_lengths))
    )
    first = capacity - second - third
    return np.column_stack([first, second, third])[(first >= second) & is_usable[first]]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit sparse repeat counts by non-negative least squares, using the Lawson-Hanson active-set method.

    The inverse Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    size = len(histogram)
    target = np.append(0.0, histogram[1:])
    tolerance = max(1e-3, 1e-8 * target[:-1].max())
    columns = np.ascontiguousarray(patterns.T)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    gram_inv = np.zeros((0, 0))
    for _ in range(10 * size if len(patterns) else 0):
        residual = target - np.bincount(
            patterns[active].ravel(), np.repeat(repeats, 3), size
        )
        residual[0] = 0
        gains = residual[columns].sum(axis=0)
        gains[active] = 0
        entering = gains.argmax()
        length_counts = np.bincount(patterns[entering], patterns[entering] > 0, size)
        gram_column = length_counts[patterns[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = length_counts @ length_counts - gram_column @ direction[:-1]
        if gains[entering] <= tolerance or schur_complement < 1e-9:
            break
        expanded_inv = np.outer(direction, direction / schur_complement)
        expanded_inv[:-1, :-1] += gram_inv
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        gram_inv = expanded_inv
        while (solution := gram_inv @ target[patterns[active]].sum(axis=1)).min() < 0:
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            leaving = step_sizes.argmin()
            repeats += step_sizes[leaving] * (solution - repeats)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            for array in (active, repeats, gram_inv, gram_inv.T):
                array[leaving] = array[-1]
            active = active[:-1]
            repeats = repeats[:-1]
            gram_inv = gram_inv[:-1, :-1]
        repeats = solution
    return np.bincount(active, repeats, len(patterns))


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces by best-fit decreasing, updating all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, Counter[Pattern]] = defaultdict(Counter)
    by_free_space[capacity][()] = int(histogram.sum())
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        remaining = int(histogram[length])
        while remaining:
            free_space = min(
                space
                for space, open_patterns in by_free_space.items()
                if space >= length and open_patterns
            )
            pattern, available = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length][
                pattern + (length,) * per_sequence
            ] += used
            if used < available:
                by_free_space[free_space][pattern] = available - used
            remaining -= used * per_sequence
    return Counter(
        {
            pattern: count
            for group in by_free_space.values()
            for pattern, count in group.items()
            if pattern
        }
    )


def _complete_packing_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Apply each pattern up to its repeat count, limited by the available pieces, then pack the rest by best fit."""
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = tuple(int(length) for length in patterns[index] if length)
        plan[lengths] = int(
            min(
                repeats[index],
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
        )
        np.subtract.at(remaining, list(lengths), plan[lengths])
    return plan + pack_best_fit_decreasing(remaining)
