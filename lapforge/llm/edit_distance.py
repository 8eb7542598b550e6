"""Vectorised kernels for the edit distance join: segment join keys, a cheap prefilter and the distance check."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapforge.llm.arrays import MULTIPLIER, Ragged, mix64

# The diagonal band of the distance matrix must fit in a 64-bit word.
MAX_EDITS = 31

_COLUMNS_PER_SKIP = 16
# Maximum number of character comparisons across all pairs in one skip-ahead step.
_MAX_SKIP_CELLS = 1 << 20


class Probes(NamedTuple):
    """The substrings of a line used to look up segments of candidate lines of equal or shorter length.

    Probe ``i`` targets a candidate that is ``shorter_by[i]`` characters shorter, at the position of that candidate's
    ``segment[i]`` offset by ``shift[i]``. Unshifted probes for equal length are the line's own segments.
    """

    shorter_by: np.ndarray
    segment: np.ndarray
    shift: np.ndarray

    @classmethod
    def for_edits(cls, max_edits: int) -> "Probes":
        """Build probes using the multi-match-aware substring selection of Li, Deng, Wang and Feng (2011).

        Of ``max_edits + 1`` segments, at least one is unedited and has no more edits than segments on either side.
        """
        probes = [
            (shorter_by, segment, shift)
            for shorter_by in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(shorter_by - shift) <= max_edits - segment
        ]
        return cls(*np.array(probes).T)

    def is_segment(self) -> np.ndarray:
        """Return a mask of the probes that are a line's own segments."""
        return (self.shorter_by == 0) & (self.shift == 0)

    def keys(self, lines: Ragged) -> np.ndarray:
        """Compute a join key per line and probe by hashing the candidate length, segment index and substring."""
        num_segments = self.segment.max() + 1
        length = lines.counts[:, None] - self.shorter_by
        # Clip the bounds: a shifted probe can overrun either end of a line with barely more characters than segments.
        bounds = (
            self.shift + length * (self.segment + step) // num_segments
            for step in (0, 1)
        )
        starts, ends = (
            lines.starts()[:, None] + bound.clip(0, lines.counts[:, None])
            for bound in bounds
        )
        # Exponents decrease along the text, so two multiplications make a substring's hash position-independent.
        powers = np.cumprod(np.full(len(lines.values) + 1, MULTIPLIER))
        prefix_sums = np.zeros_like(powers)
        np.cumsum(lines.values * powers[:0:-1], out=prefix_sums[1:])
        substring_hashes = (
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[starts]
            * _modular_inverse(powers[-1])
        )
        return mix64(mix64(substring_hashes) + length * num_segments + self.segment)


def code_points(lines: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the Unicode code points of each line."""
    characters = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.int32)
    return Ragged(characters, np.asarray(pc.utf8_length(lines), np.int64))


def bigram_signatures(lines: Ragged) -> np.ndarray:
    """Compute a 64-bit signature for each line. Lines must not be empty.

    Each character bigram flips one bit, so a single edit changes at most four bits.
    """
    previous = np.roll(lines.values, 1).astype(np.int64)
    previous[lines.starts()] = 0
    bit_masks = np.uint64(1) << (
        ((previous << 21 | lines.values) * MULTIPLIER).view(np.uint64) >> np.uint64(58)
    )
    return np.bitwise_xor.reduceat(bit_masks, lines.starts())


def within_edit_distance(
    lines: Ragged, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return whether each pair of lines has a Levenshtein distance of at most ``max_edits``.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Bit vectors hold the vertical
    deltas of one column within the band, and all pairs advance one column per step. Each pair periodically
    skips columns that would leave its state unchanged, so very long lines take few steps.
    """
    swap = lines.counts[left] < lines.counts[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    starts = lines.starts()
    height = lines.counts[longer]
    width = lines.counts[shorter]
    distance = height - width
    rows = np.arange(2 * max_edits + 1)
    band_mask = (1 << len(rows)) - 1
    upper_mask = (1 << max_edits) - 1

    def is_match(pairs: np.ndarray, columns: np.ndarray) -> np.ndarray:
        positions = columns[:, :, None] - max_edits + rows
        band_chars = lines.values.take(
            starts[longer[pairs], None, None] + positions, mode="clip"
        )
        column_chars = lines.values.take(
            starts[shorter[pairs], None] + columns, mode="clip"
        )
        return (
            (band_chars == column_chars[:, :, None])
            & (positions >= 0)
            & (positions < height[pairs, None, None])
        )

    pairs = np.flatnonzero((distance <= max_edits) & (width > 0))
    vert_pos = np.full(len(pairs), band_mask ^ upper_mask)
    vert_neg = np.full(len(pairs), upper_mask)
    column, steps = np.zeros_like(pairs), 0
    while len(pairs):
        target_diag = max_edits + height[pairs] - width[pairs]
        steps = steps + 1
        if steps % _COLUMNS_PER_SKIP == 0:
            max_skip = width[pairs] - column - 1
            lookahead = column[:, None] + np.arange(
                min(_MAX_SKIP_CELLS // (len(pairs) * len(rows)), max_skip.max())
            )
            local_minima = _local_minimum_diagonals(
                vert_pos, vert_neg, target_diag, distance[pairs], max_edits
            )
            can_skip = (is_match(pairs, lookahead) | ~local_minima[:, None]).all(axis=2)
            column += np.minimum(
                np.logical_and.accumulate(can_skip, axis=1).sum(axis=1), max_skip
            )

        matches = is_match(pairs, column[:, None])[:, 0] @ (1 << rows)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        distance[pairs] += ~diag_zero >> target_diag & 1

        column += 1
        is_active = (distance[pairs] <= max_edits) & (width[pairs] > column)
        pairs, column, vert_pos, vert_neg = (
            pairs[is_active],
            column[is_active],
            vert_pos[is_active],
            vert_neg[is_active],
        )
    return distance <= max_edits


def _local_minimum_diagonals(
    vert_pos: np.ndarray,
    vert_neg: np.ndarray,
    target_diag: np.ndarray,
    distance: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return a per-pair mask of the diagonals whose distance is a local minimum and at most ``max_edits``.

    ``distance`` is the current value on ``target_diag``. While the characters on the masked diagonals match,
    every diagonal within ``max_edits`` keeps its distance and no other can drop back within the threshold.
    """
    rows = np.arange(2 * max_edits + 1)
    deltas = (vert_pos[:, None] >> rows & 1) - (vert_neg[:, None] >> rows & 1)
    relative = np.cumsum(deltas, axis=1) - deltas
    distances = (
        relative
        + (distance - relative[np.arange(len(target_diag)), target_diag])[:, None]
    )
    return (distances <= max_edits) & (
        (vert_neg | vert_pos << 1)[:, None] >> rows & 1 == 0
    )


def _modular_inverse(odd_value: np.int64) -> np.int64:
    return np.uint64(pow(int(odd_value), -1, 1 << 64)).view(np.int64)
