"""Split texts into overlapping chunks so that identical byte windows can be co-located without a global index.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length
substrings. It depends only on the window's bytes, so identical windows have the same anchor at any
position. Consecutive windows usually share an anchor and are merged into a *chunk*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Long texts are hashed in slices of this many windows.
SLICE_WINDOWS = 1 << 16

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left ^ (left >> np.uint64(29))
    mixed *= HASH_MULTIPLIER
    mixed += right
    return mixed


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_chunks(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each chunk's anchor, start, end and whether the anchor substring recurs in it, as in periodic text.

    Every window belongs to exactly one chunk, and every chunk is shorter than two windows.
    """
    for offset in range(0, len(text) - window_bytes + 1, SLICE_WINDOWS):
        values = np.frombuffer(text, np.uint8)[
            offset : offset + SLICE_WINDOWS + window_bytes - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(values, anchor_bytes, _combine_hashes).view(np.int64)
        anchors = _rolling_reduce(hashes, window_bytes - anchor_bytes + 1, np.minimum)
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        is_recurrence = hashes[window_bytes - anchor_bytes :] == anchors
        is_recurrence[run_starts] = False
        has_recurrence = np.logical_or.reduceat(is_recurrence, run_starts).tolist()
        run_ends = [*run_starts[1:], len(anchors)]
        for anchor, run_start, run_end, recurs in zip(
            anchors[run_starts].tolist(), run_starts, run_ends, has_recurrence
        ):
            for start in range(run_start, run_end, window_bytes):
                yield anchor, offset + start, offset + min(
                    start + window_bytes, run_end
                ) + window_bytes - 1, recurs
