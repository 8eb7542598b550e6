"""NumPy helpers for vectorised processing of Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes modulo 2 ** 64.
MULTIPLIER = 0x2545F4914F6CDD1D


class Ragged(NamedTuple):
    """A ragged array, stored as a flat array of values and the length of each row."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        return cls(
            np.asarray(pc.list_flatten(lists)),
            np.asarray(pc.list_value_length(lists), np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(self.counts)).astype(np.int32), self.values
        )

    def starts(self) -> np.ndarray:
        """Return the start offset of each row in ``values``."""
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(0, self.counts)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select the given rows in the given order."""
        return Ragged(
            self.values.take(
                concat_ranges(self.starts()[rows], self.counts[rows]), axis=-1
            ),
            self.counts[rows],
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping rows that become empty."""
        return Ragged(self.values[mask], Ragged(mask, self.counts).sums(np.int64))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Sum each row along the last axis of ``values``. Empty rows sum to 0."""
        non_empty = self.counts > 0
        totals = np.zeros((*self.values.shape[:-1], len(non_empty)), dtype)
        totals[..., non_empty] = np.add.reduceat(
            self.values, self.starts()[non_empty], axis=-1, dtype=dtype
        )
        return totals

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        values = self.values.copy()
        starts = self.starts()[self.counts > 0]
        for start, stop in pairwise([*starts.tolist(), len(values)]):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[starts] = True
        return Ragged(values, self.counts).where(is_first), run_lengths(is_first)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def run_lengths(is_first: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_first), append=len(is_first))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total size below ``limit`` when its last row is excluded."""
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by edges from ``left`` to ``right`` (union-find).

    Both ``roots`` and the result map each node to the smallest node in its component.
    """
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
