"""Task-local union-find, so that a task emits one edge per node instead of every matching pair."""

import numpy as np


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place. ``roots`` maps indices to component minimums."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
