"""Vectorised NumPy helpers for processing batches of texts without looping over words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def random_bits(seeds: np.ndarray, count: int, skip: int = 0) -> np.ndarray:
    """Generate a row of ``count`` random 64-bit integers per seed, reproducible across machines."""
    steps = np.arange(skip + 1, skip + count + 1, dtype=np.uint64) * GOLDEN
    return mix64(seeds.astype(np.uint64)[:, None] + steps)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the last item's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > max_stops[:-1]
    return starts[is_gap[:-1]], max_stops[is_gap[1:]]


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive items. A batch may exceed ``target_size`` by less than its last item."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str | bytes | None]) -> "Texts":
        """Build a batch from strings or bytes, treating nulls as empty strings."""
        if not isinstance(values, pa.Array):
            values = pa.array(values, pa.large_binary())
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> pa.Array:
        """Return a zero-copy view of the texts as an Arrow string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def first_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack the first eight bytes of each span into an integer, zero-padding shorter spans."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _eights(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, in eight-byte blocks."""

        def hash_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            remaining = stop - start
            return mix64(
                self.first_bytes(start, remaining)
                + remaining.astype(np.uint64) * GOLDEN
            )

        hashes = hash_block(starts, stops)
        long_spans = np.flatnonzero(stops - starts > 8)
        extra_blocks = (stops[long_spans] - starts[long_spans] - 1) // 8
        span = np.repeat(long_spans, extra_blocks)
        np.add.at(
            hashes,
            span,
            hash_block(starts[span] + 8 * concat_ranges(1, extra_blocks), stops[span]),
        )
        return hashes


_NOT_SPACE = ~byte_lookup_table(WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_bytes: np.ndarray = _NOT_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes`` (by default, all but ASCII whitespace)."""
        in_word = word_bytes[texts.data]
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[word_runs]
        stops = boundaries[word_runs + 1]
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            starts,
            stops,
            texts.hash_spans(starts, stops),
            offsets,
            offsets_to_parent_indices(offsets),
        )

    def grams(self, positions: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of words at relative ``positions``.

        N-grams that cross a text boundary are excluded.
        """
        count = max(len(self.hashes) - positions[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for position, multiplier in zip(
            positions, random_bits(np.array(positions), 1) | 1
        ):
            hashes += self.hashes[position : position + count] * multiplier
        starts = np.flatnonzero(self.owners[:count] == self.owners[positions[-1] :])
        return starts, mix64(hashes[starts])
