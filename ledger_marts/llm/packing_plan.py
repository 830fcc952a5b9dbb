"""Plan which chunk lengths to pack together, using only the length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends only on the window size, not on the number of chunks.
"""

from collections import defaultdict

import numpy as np

# Lengths are rounded up to this many size classes, which bounds the least-squares problem.
NUM_SIZE_CLASSES = 256

# A sequence layout, as runs of (length, num_chunks), and the number of sequences that use it.
PackingPattern = tuple[tuple[tuple[int, int], ...], int]


def plan_sequences(histogram: dict[int, int], window: int) -> list[PackingPattern]:
    """Return patterns holding exactly ``histogram[length]`` chunks of each length up to ``window``.

    Repeat counts for all combinations of up to three size classes that fill the window are fitted
    to the histogram and rounded. A combination is used only while all of its chunks are available;
    the remaining chunks are packed with best-fit decreasing.
    """
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    num_classes = min(NUM_SIZE_CLASSES, window)
    class_by_length = -(-np.arange(window + 1) * num_classes // window)
    combinations = enumerate_exact_fits(num_classes)
    repeat_counts = fit_repeat_counts(
        combinations, np.bincount(class_by_length, remaining)
    )

    patterns = []
    for idx in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        target_count = round(repeat_counts[idx])
        class_lengths = [
            np.flatnonzero(class_by_length == size)
            for size in combinations[idx]
            if size
        ]
        while target_count and all(
            remaining[lengths].any() for lengths in class_lengths
        ):
            selected_lengths = [
                lengths[remaining[lengths].argmax()] for lengths in class_lengths
            ]
            lengths, chunk_counts = np.unique(selected_lengths, return_counts=True)
            if not (
                count := min(
                    target_count, int((remaining[lengths] // chunk_counts).min())
                )
            ):
                break
            patterns.append(
                (
                    tuple(zip(lengths.tolist(), chunk_counts.tolist(), strict=True)),
                    count,
                )
            )
            remaining[lengths] -= chunk_counts * count
            target_count -= count
    return _best_fit_decreasing(patterns, remaining, window)


def enumerate_exact_fits(capacity: int) -> np.ndarray:
    """Return all non-decreasing triples that sum to ``capacity``, where 0 means no chunk."""
    first, second = np.triu_indices(capacity + 1)
    triples = np.column_stack([first, second, capacity - first - second])
    return triples[triples[:, 1] <= triples[:, 2]]


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares (NNLS).

    The Lawson-Hanson active-set method uses no more combinations than there are size classes, which
    keeps the rounding error small. ``histogram[0]`` is ignored.
    """
    target = np.concatenate([[0.0], histogram[1:]])
    tolerance = 1e-9 * max(target.max(), 1.0)
    active, coeffs = np.empty(0, int), np.empty(0)
    # Chunk counts per size class for the active combinations, and the inverse of their Gram matrix.
    basis = np.empty((0, len(target)))
    gram_inv = np.empty((0, 0))
    for _ in range(10 * len(target)):
        neg_gradient = (target - coeffs @ basis)[combinations].sum(axis=1)
        neg_gradient[active] = 0
        best_idx = neg_gradient.argmax()
        row = np.bincount(
            combinations[best_idx], combinations[best_idx] > 0, len(target)
        )
        projection = gram_inv @ (basis @ row)
        schur_complement = row @ row - projection @ (basis @ row)
        if neg_gradient[best_idx] <= tolerance or schur_complement <= 1e-9:
            break
        border = np.append(projection, -1.0)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, best_idx)
        coeffs = np.append(coeffs, 0)
        basis = np.vstack([basis, row])
        while ((solution := gram_inv @ (basis @ target)) < 0).any():
            # Step towards the solution until a count reaches zero, and drop it from the active set.
            infeasible = np.flatnonzero(solution < 0)
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - solution[infeasible]
            )
            drop_idx = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != drop_idx
            gram_inv = (
                gram_inv
                - np.outer(
                    gram_inv[drop_idx],
                    gram_inv[drop_idx] / gram_inv[drop_idx, drop_idx],
                )
            )[keep_mask]
            coeffs = (coeffs + step_sizes.min() * (solution - coeffs)).clip(0)[
                keep_mask
            ]
            active = active[keep_mask]
            basis = basis[keep_mask]
            gram_inv = gram_inv[:, keep_mask]
        coeffs = solution
    repeat_counts = np.zeros(len(combinations))
    repeat_counts[active] = coeffs
    return repeat_counts


def _best_fit_decreasing(
    patterns: list[PackingPattern], remaining: np.ndarray, window: int
) -> list[PackingPattern]:
    """Pack the remaining chunks by best-fit decreasing, batching identical sequences."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for runs, count in patterns:
        patterns_by_gap[
            window - sum(length * num_chunks for length, num_chunks in runs)
        ].append((runs, count))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pending = int(remaining[length])
        while num_pending:
            gap = next(
                (gap for gap in range(length, window) if patterns_by_gap.get(gap)),
                window,
            )
            runs, count = (
                patterns_by_gap[gap].pop() if gap < window else ((), num_pending)
            )
            run_size = min(gap // length, num_pending)
            num_filled = min(count, num_pending // run_size)
            if runs and num_filled < count:
                patterns_by_gap[gap].append((runs, count - num_filled))
            patterns_by_gap[gap - run_size * length].append(
                ((*runs, (length, run_size)), num_filled)
            )
            num_pending -= run_size * num_filled
    return [
        pattern for gap in sorted(patterns_by_gap) for pattern in patterns_by_gap[gap]
    ]
