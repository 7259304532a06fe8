"""The two executor-side steps of the suffix sort: splitting texts into pieces, and sorting a single bucket.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is the minimum hash of its
substrings of a fixed, shorter length. Equal windows have equal anchors, so the anchor serves as the first radix
digit. Adjacent windows usually share an anchor, so they are shuffled together as one *piece* of text rather than
as ``length`` bytes each.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hpcledger.llm.batches import splitmix64

DIGIT_BYTES = 8

# Sized so that a batch of hashes fits in one core's cache. Also caps the piece size for fully repetitive text.
WINDOWS_PER_BATCH = 2**15

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Runs of windows sharing an anchor. Only a ``periodic`` piece, where the anchor recurs, can contain duplicates."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated binary values, and their offsets from 0 to the total length."""
    large_binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(large_binary.buffers()[1], np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(large_binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int, seed: int
) -> Iterator[Pieces]:
    """Assign every window contained in a single text to exactly one piece. Starts and ends are offsets into ``data``."""
    hashes_per_window = length - anchor_length + 1
    forced_splits = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + length - 1],
            anchor_length,
        )
        anchors = _sliding_minimum(hashes, hashes_per_window)
        is_piece_start = _differs_from_previous(anchors)
        is_piece_start[
            forced_splits[
                slice(
                    *np.searchsorted(
                        forced_splits, [batch_start, batch_start + len(anchors)]
                    )
                )
            ]
            - batch_start
        ] = True
        first_windows = np.flatnonzero(is_piece_start)
        periodic = np.logical_or.reduceat(
            (hashes[hashes_per_window - 1 :] == anchors) & ~is_piece_start,
            first_windows,
        )
        starts, ends = (
            first_windows + batch_start,
            np.append(first_windows[1:], len(anchors)) + batch_start + length - 1,
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        # Minimum hashes are biased towards small values, so rehash them before bucketing to avoid skew.
        bucket_keys = (
            splitmix64(anchors[first_windows] + np.uint64(seed)) >> np.uint64(1)
        ).astype(np.int64)
        within_text = ends <= offsets[rows + 1]
        yield Pieces(
            *(
                column[within_text]
                for column in (rows, starts, ends, bucket_keys, periodic)
            )
        )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    periodic: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the start offsets of windows in the pieces that duplicate an earlier window, in ascending order.

    Each pass sorts the suffixes in every group by their next digit and discards singleton groups. Passes are
    stable and stop at depth ``length``, where each group holds all occurrences of one window in input order.
    """
    _, group_ids, group_sizes = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    candidate_pieces = np.flatnonzero((group_sizes[group_ids] > 1) | periodic)
    candidate_pieces = candidate_pieces[
        np.argsort(group_ids[candidate_pieces], kind="stable")
    ]
    n_windows = np.diff(offsets)[candidate_pieces] - length + 1
    suffixes = ranges(offsets[candidate_pieces], n_windows)
    is_group_start = _differs_from_previous(
        np.repeat(group_ids[candidate_pieces], n_windows)
    )

    width = min(DIGIT_BYTES, length)
    digits = _radix_digits(data, width)
    for depth in (*range(0, length - width, width), length - width):
        _split_groups(suffixes, is_group_start, digits[depth:][suffixes])
        non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[non_singleton]
        is_group_start = is_group_start[non_singleton]
    return np.sort(suffixes[~is_group_start])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _split_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, digits: np.ndarray
) -> None:
    """Sort each group by digit in place and split it where the digit changes. Most groups are uniform and are skipped."""
    mismatches = np.flatnonzero(_differs_from_previous(digits) & ~is_group_start)
    group_offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    groups_to_split = np.unique(np.searchsorted(group_offsets, mismatches) - 1)
    group_sizes = group_offsets[groups_to_split + 1] - group_offsets[groups_to_split]
    indices = ranges(group_offsets[groups_to_split], group_sizes)
    sorted_indices = indices[
        np.lexsort((digits[indices], np.repeat(groups_to_split, group_sizes)))
    ]
    suffixes[indices] = suffixes[sorted_indices]
    is_group_start[indices] |= _differs_from_previous(digits[sorted_indices])


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def _radix_digits(data: np.ndarray, width: int) -> np.ndarray:
    """Read the ``width`` bytes (at most eight) starting at each offset as a big-endian integer."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(8 * (8 - width))


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    current_width = min(width, DIGIT_BYTES)
    hashes = _radix_digits(data, current_width) * _GOLDEN_RATIO
    while step := min(current_width, width - current_width):
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ prefix_hashes >> np.uint64(29)) + hashes[step:]
        ) * _GOLDEN_RATIO
        current_width = current_width + step
    return hashes[: len(data) - width + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
