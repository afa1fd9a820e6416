"""Split texts into overlapping chunks so that identical windows get the same chunk key.

A window's *anchor* is its fixed-length substring with the minimum hash, taking the leftmost on
ties (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's content.
Adjacent windows usually share an anchor, and each such run of windows forms a *chunk*.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import Texts, random_bits, concat_ranges, find_runs

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class AnchoredChunks:
    """Chunks of a text batch. Each window is in exactly one chunk or in a ``periodic`` span.

    Attributes:
        owners: Index of the source text.
        keys: Hash of the anchor.
        starts, lengths: Byte offset and length of the chunk within its text.
        leads: Byte offset of the anchor within the chunk.
        periodic: If non-zero, the total bytes covered by the chunk and the overlapping repeats
            that follow it. The repeats are omitted; otherwise a long run of one character would
            produce one chunk per byte.
    """

    owners: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray
    periodic: np.ndarray


def split_at_anchors(
    texts: Texts, window: int, anchor_length: int, seed: int = 0
) -> AnchoredChunks:
    """Split texts into anchored chunks, skipping texts shorter than ``window`` bytes."""
    window_starts = concat_ranges(
        texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - window + 1, 0)
    )
    if not len(window_starts):
        return AnchoredChunks(*[window_starts] * 6)
    hashes = _substring_hashes(texts.data, anchor_length, seed)
    window_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_length + 1):
        window_min = np.minimum(window_min[:-step], window_min[step:])
    first_windows, window_counts = find_runs(window_min[window_starts])
    starts = window_starts[first_windows]
    anchors = (window_min[starts] & _POSITION_MASK).astype(np.int64)
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    keys = hashes[anchors].view(np.int64)
    lengths = window_counts + window - 1
    anchor_offsets = anchors - starts

    periodic = np.zeros_like(starts)
    keep_mask = np.ones(len(starts), bool)
    is_run_start = np.diff(
        [text_indices, keys, lengths, anchor_offsets], axis=1, prepend=-1
    ).any(axis=0)
    run_starts, run_lengths = find_runs(np.cumsum(is_run_start))
    for run_start, run_length in zip(
        run_starts[run_lengths > 1], run_lengths[run_lengths > 1]
    ):
        period = window_counts[run_start]
        span = texts.data[starts[run_start] :][
            : lengths[run_start] + (run_length - 1) * period
        ]
        if np.array_equal(span[period:], span[:-period]):
            periodic[run_start], keep_mask[run_start + 1 : run_start + run_length] = (
                len(span),
                False,
            )
    columns = (
        text_indices,
        keys,
        starts - texts.offsets[text_indices],
        lengths,
        anchor_offsets,
        periodic,
    )
    return AnchoredChunks(*(column[keep_mask] for column in columns))


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every ``length``-byte substring by repeatedly combining hashes of shorter ones."""
    steps = _doubling_steps(length)
    random_values = random_bits(np.array([seed]), 256 + len(steps))[0]
    hashes = random_values[data]
    for step, multiplier in zip(steps, random_values[256:] | 1):
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
    return hashes


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``length``, at most doubling per step."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
