"""Bin packing on a length histogram, so the cost depends on sequence capacity rather than corpus size.

Pieces of equal length are interchangeable, as are sequences with the same packing pattern. Each step
therefore assigns a batch of pieces to a run of consecutive sequences.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """``per_sequence`` equal-length pieces in each of ``n_sequences`` consecutive sequences, from ``first_offset``."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def _find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths in a dominant set containing a piece of ``length``, or None if none is found.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct piece
    of A. As in Martello and Toth (1990), only sets of up to three pieces are considered.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest preceding one that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    exceeds_largest = longer + shorter > largest
    if not exceeds_largest.any():
        return [length, largest]
    if pair_indices[-1] >= 0 and shorter[exceeds_largest].max() <= shorter[-1]:
        return [length, largest, int(shorter[-1])]
    return None


def extract_dominant_sets(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Remove dominant sets from ``counts`` in place until none is found, yielding each with its copy count.

    These sequences are part of some optimal packing. Removing pieces only eliminates alternatives, so a
    set stays dominant as long as there are enough pieces for another copy.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominant_set(length, counts)):
                pattern = Counter(lengths)
                copies = min(
                    int(counts[piece_length]) // n
                    for piece_length, n in pattern.items()
                )
                counts[list(pattern)] -= [n * copies for n in pattern.values()]
                changed = True
                yield pattern, copies


def _pack_best_fit_decreasing(
    counts: np.ndarray, first_sequence: int
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the fullest sequence with enough remaining capacity."""
    capacity = len(counts) - 1
    runs = [(capacity, first_sequence, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, run_start, n_sequences = runs.pop(bisect_left(runs, (length,)))
            # A sequence remains the best fit for this length until no more such pieces fit.
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            yield Placement(
                length, run_start, n_used, per_sequence, capacity - free_space
            )
            n_remaining -= n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, run_start, n_used))
            if n_used < n_sequences:
                insort(runs, (free_space, run_start + n_used, n_sequences - n_used))


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``histogram[length]`` pieces of each length into sequences numbered consecutively from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan, next_sequence = [], 0
    for pattern, copies in extract_dominant_sets(counts):
        offset = 0
        for length, n in pattern.items():
            plan.append(Placement(length, next_sequence, copies, n, offset))
            offset += n * length
        next_sequence += copies
    return [*plan, *_pack_best_fit_decreasing(counts, next_sequence)]
