"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

The plan stores runs of sequences with the same layout rather than individual pieces or sequences.
Plan size and planning time therefore depend on the capacity, not on the size of the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The optimisation stops when no configuration could save more than this fraction of the sequences.
_OPTIMALITY_GAP = 1e-4


class Run(NamedTuple):
    """A group of `count` sequences that each contain pieces of the given `lengths`."""

    count: int
    lengths: tuple[int, ...]


class Slot(NamedTuple):
    """Placement of the pieces in [`first_rank`, `end_rank`), ranked by descending length.

    Each consecutive sequence gets `repeats` contiguous pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    repeats: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, small: int, groups: int
) -> list[Run]:
    """Build a packing plan from a length histogram, treating lengths above `small` as large."""
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small < length < capacity
    }
    groups_by_size = _split_into_equal_groups(large_counts, groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demand = np.array([group.total() for group in groups_by_size.values()], np.float64)

    runs = []
    for count, configuration in _solve_configuration_lp(sizes, demand, capacity):
        filled_runs = [Run(count, ())]
        for size in np.repeat(sizes, configuration):
            filled_runs = [
                subrun
                for run in filled_runs
                for subrun in _substitute_actual_pieces(run, groups_by_size[size])
            ]
        runs += [run for run in filled_runs if run.lengths]

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for group in groups_by_size.values():
        remaining.update(group)
    return best_fit(runs, remaining, capacity)


def assign_slots(runs: list[Run]) -> list[Slot]:
    """Convert runs to slots, numbering sequences from 0 and assigning ranks by descending length."""
    placements, sequence_id = [], 0
    for run in runs:
        offset = 0
        for length, group in groupby(run.lengths):
            repeats = len(list(group))
            placements.append(
                (length, run.count * repeats, sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += run.count

    slots, rank = [], 0
    for length, num_pieces, *layout in sorted(
        placements, key=lambda placement: -placement[0]
    ):
        slots.append(Slot(length, rank, rank + num_pieces, *layout))
        rank += num_pieces
    return slots


def best_fit(runs: list[Run], histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Add pieces to `runs` using best-fit decreasing, opening new sequences as needed."""
    runs_by_space = sorted(
        (capacity - sum(run.lengths), run) for run in [*runs, Run(math.inf, ())]
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, run = runs_by_space.pop(bisect_left(runs_by_space, (length,)))
            repeats = min(free_space // length, remaining)
            count = min(run.count, remaining // repeats)
            insort(
                runs_by_space,
                (
                    free_space - repeats * length,
                    Run(count, run.lengths + (length,) * repeats),
                ),
            )
            if count < run.count:
                insort(runs_by_space, (free_space, Run(run.count - count, run.lengths)))
            remaining -= count * repeats
    return [run for _, run in runs_by_space if run.lengths]


def _split_into_equal_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Split the sorted pieces into equal-count groups, keyed by each group's maximum length."""
    pieces_per_group = math.ceil(sum(histogram.values()) / groups)
    groups_by_size, free_space = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_space:
                group = groups_by_size.setdefault(length, Counter())
                free_space = pieces_per_group
            assigned = min(remaining, free_space)
            group[length] += assigned
            remaining = remaining - assigned
            free_space = free_space - assigned
    return groups_by_size


def _substitute_actual_pieces(run: Run, group: Counter) -> Iterator[Run]:
    """Move one piece from `group` into each sequence of `run` until the group is exhausted."""
    needed = run.count
    for length, available in group.items():
        if assigned := min(needed, available):
            yield Run(assigned, (*run.lengths, length))
            group[length] -= assigned
            needed -= assigned
    if needed:
        yield Run(needed, run.lengths)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Return (sequence count, pieces per size) pairs, with the sequence counts rounded down.

    The linear programme over all configurations is solved by column generation (Gilmore and
    Gomory, 1961): a knapsack over the dual prices finds columns that would improve the basis.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands to keep the simplex method from cycling on degenerate solutions.
    counts = basis_inv @ (
        demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    while len(
        candidates := _find_improving_configurations(
            sizes, basis_inv.sum(axis=0), capacity
        )
    ):
        for configuration in candidates:
            nonzero_idx = np.flatnonzero(configuration)
            direction = basis_inv[:, nonzero_idx] @ configuration[nonzero_idx]
            if direction.sum() <= 1 + _OPTIMALITY_GAP / 2:
                continue
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(counts[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row, count = (
                basis_inv[leaving] / direction[leaving],
                counts[leaving] / direction[leaving],
            )
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**1.5)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            counts = np.maximum(counts - direction * count, 0)
            basis[leaving], basis_inv[leaving], counts[leaving] = (
                configuration,
                pivot_row,
                count,
            )
    return [(int(count), row) for count, row in zip(counts, basis) if count >= 1]


def _find_improving_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the best configuration containing it, if its dual value exceeds 1."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + dual_prices, 0)
        best_value[capacities] = values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    totals = dual_prices + best_value[capacity - sizes]
    item_idx = np.argsort(-totals)[: np.count_nonzero(totals > 1 + _OPTIMALITY_GAP)]
    configurations = np.zeros((len(item_idx), len(sizes)), np.int64)
    rows = np.arange(len(item_idx))
    capacities = np.full(len(item_idx), capacity)
    while len(rows):
        configurations[rows, item_idx] += 1
        capacities = capacities - sizes[item_idx]
        has_next = last_item[capacities] >= 0
        rows, capacities, item_idx = (
            rows[has_next],
            capacities[has_next],
            last_item[capacities][has_next],
        )
    return configurations
