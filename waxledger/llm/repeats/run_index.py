"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a block of strings.

The index stores a few integers per BWT run and samples the suffix array only at run boundaries
(Gagie, Navarro and Prezza, JACM 2020). Duplicates lengthen existing runs without adding new ones,
so the index scales with a block's distinct content rather than its total size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _dense_rank_keys(
    keys: list[np.ndarray], key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by a composite key, and the dense rank of each row in that order."""
    packed = keys[0].copy()
    for key in keys[1:]:
        packed <<= key_bits
        packed[: len(key)] |= key
    index_bits = len(packed).bit_length()
    if len(keys) * key_bits + index_bits < 64:
        # Sorting keys with the row index packed into the low bits is several times faster than argsort.
        packed = np.sort(packed << index_bits | np.arange(len(packed)))
        order = packed & ((1 << index_bits) - 1)
        packed = packed >> index_bits
    else:
        order = np.argsort(packed)
        packed = packed[order]
    return order, np.cumsum(np.diff(packed, prepend=packed[0]) != 0)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling. The last symbol must be a unique sentinel."""
    ranks, max_rank, prefix_length = symbols.astype(np.int64), int(symbols.max()), 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        n_keys = max(2, (63 - len(ranks).bit_length()) // rank_bits)
        order, dense_ranks = _dense_rank_keys(
            [ranks[step * prefix_length :] for step in range(n_keys)], rank_bits
        )
        max_rank = int(dense_ranks[-1])
        if max_rank == len(ranks) - 1:
            return order
        ranks[order], prefix_length = dense_ranks, prefix_length * n_keys


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        lengths[active] = offset
        is_match = symbols[offset:][left] == symbols[offset:][right]
        active = active[is_match]
        left = left[is_match]
        right = right[is_match]
        offset = offset + 1
    return lengths


class RunLengthIndex:
    """Run-length BWT index of strings. Each ends in a unique sentinel, so matches never cross string boundaries."""

    def __init__(self, strings: Sequence[bytes]):
        self._lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths
        symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(
            np.min_scalar_type(256 + len(strings))
        )
        symbols += len(strings)
        symbols[self._ends] = np.arange(len(strings))

        preceding_positions = build_suffix_array(symbols) - 1
        bwt = symbols[preceding_positions]
        run_heads = np.flatnonzero(np.diff(bwt, prepend=bwt[0] ^ 1))
        run_tails = np.append(run_heads[1:], len(bwt)) - 1
        head_samples = preceding_positions[run_heads]
        tail_samples = preceding_positions[run_tails]

        # The LF mapping (one step back in the text) maps each run to contiguous rows and orders the runs by symbol.
        lf_order = np.argsort(bwt[run_heads], kind="stable")
        run_lengths = (run_tails - run_heads + 1)[lf_order]
        boundary_lcps = _common_prefix_lengths(
            symbols, tail_samples[lf_order[:-1]], head_samples[lf_order[1:]]
        )
        self._heads = run_heads.astype(np.int32)
        self._runs = np.empty((len(run_heads), 4), np.int32)
        lf_starts = np.cumsum(run_lengths) - run_lengths
        self._runs[lf_order] = np.column_stack(
            [
                lf_starts,
                run_lengths,
                np.append(0, boundary_lcps),
                np.append(boundary_lcps, 0),
            ]
        )

    @property
    def n_runs(self) -> int:
        """Number of BWT runs, which determines the size of the index."""
        return len(self._heads)

    def matching_statistics(self) -> np.ndarray:
        """Return the longest match length at each position.

        Entry ``starts[i] + j`` is the length of the longest prefix of ``strings[i][j:]`` that also occurs
        elsewhere. All strings are traversed backwards together using the LF mapping. A suffix's longest
        match is in the row above or below its own. Inside a run, each step extends both LCPs by one.
        At a run boundary, the precomputed LCP with the adjacent run in LF order is used instead.
        """
        rows = np.argsort(-self._lengths, kind="stable").astype(np.int32)
        ends = self._ends[rows]
        lengths = self._lengths[rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self._ends[-1] + 1, np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist(), 1
        ):
            run_indices = self._heads.searchsorted(rows[:n_active], "right") - 1
            lf_start, run_length, head_lcp, tail_lcp = self._runs.take(
                run_indices, axis=0
            ).T
            run_offset = rows[:n_active] - self._heads[run_indices]
            lcp_above = np.where(run_offset == 0, head_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(
                run_offset == run_length - 1, tail_lcp, lcp_below[:n_active] + 1
            )
            rows = lf_start + run_offset
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths
