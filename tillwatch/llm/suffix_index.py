"""An incremental suffix array index that finds all repeated fixed-length windows.

The suffix arrays are sparse. Text is added in *chunks*, and only the suffix starting at each
chunk's *anchor* is indexed. Equal windows must have their anchors at the same offset, which the
``anchors`` module guarantees. The index grows by the logarithmic method of Bentley and Saxe,
"Decomposable Searching Problems" (1980).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.arrays import Texts, batch_slices, concat_ranges

# Marks the end of a chunk. This byte never occurs in valid UTF-8.
END_SENTINEL = 0xFF
SCAN_SUFFIXES = 512
_RANK_BITS = 21


@dataclass(frozen=True)
class Spans:
    """Byte ranges within texts. Each row of ``sources`` identifies a span's source text."""

    sources: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in lexicographic byte order, each with enough context to cover its windows.

    Attributes:
        ahead: Bytes starting at the anchor, padded with ``END_SENTINEL``.
        behind: Bytes before the anchor in reverse order, padded with ``END_SENTINEL``.
        serials: Insertion sequence number of each chunk.
        sources, positions: Source text and offset of each anchor.
    """

    ahead: np.ndarray
    behind: np.ndarray
    serials: np.ndarray
    sources: np.ndarray
    positions: np.ndarray

    def __len__(self) -> int:
        return len(self.serials)

    def __getitem__(self, rows: np.ndarray) -> "SuffixArray":
        return SuffixArray(*(values[rows] for values in vars(self).values()))

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two sorted suffix arrays without re-sorting."""
        insert_indices = np.searchsorted(
            _as_strings(self.ahead), _as_strings(other.ahead), side="right"
        )
        field_pairs = zip(vars(self).values(), vars(other).values())
        return SuffixArray(
            *(
                np.insert(left, insert_indices, right, axis=0)
                for left, right in field_pairs
            )
        )


class TieredSuffixIndex:
    """Tiers of suffix arrays covering 1, 2, 4, ... batches, with at most one array per tier."""

    def __init__(self, window: int, anchor_length: int):
        self._window = window
        self._anchor_length = anchor_length
        # A window's lead is the number of bytes that precede its anchor.
        self._leads = np.arange(window - anchor_length + 1)
        self._pieces = 0
        self.levels: dict[int, SuffixArray] = {}

    def add(
        self, chunks: Texts, leads: np.ndarray, sources: np.ndarray, starts: np.ndarray
    ) -> tuple[list[Spans], Spans]:
        """Index a batch of chunks, where ``leads`` gives the anchor's byte offset in each chunk.

        Returns:
            A pair of repeated spans and first-seen spans. Repeated spans cover the windows in this
            and earlier batches that are now known to repeat. First-seen spans cover the windows
            new to the index; their offsets are chunk-relative and their sources are chunk indices
            within the batch.
        """
        first_serial = self._pieces
        self._pieces += len(chunks)
        batch = self._sort(
            chunks,
            leads,
            np.arange(first_serial, self._pieces),
            sources,
            starts + leads,
        )
        first_seen = np.zeros((len(chunks), len(self._leads)), bool)
        first_seen[batch.serials - first_serial] = self._whole_windows(batch)

        repeats = self._scan(batch, first_serial, first_seen, within_batch=True)
        for level in self.levels.values():
            repeats += self._scan(
                level.merge(batch), first_serial, first_seen, within_batch=False
            )

        # Skip chunks whose windows are all indexed already.
        merged = batch[first_seen.any(axis=1)[batch.serials - first_serial]]
        size = 1
        while size in self.levels:
            merged = self.levels.pop(size).merge(merged)
            size = 2 * size
        self.levels[size] = merged
        return repeats, self._spans(first_seen, np.arange(len(chunks)), leads)

    def _sort(
        self, chunks: Texts, leads: np.ndarray, *metadata: np.ndarray
    ) -> SuffixArray:
        pad_width = self._window + 1
        views = sliding_window_view(np.pad(chunks.data, pad_width), pad_width)
        anchors = chunks.offsets[:-1] + leads
        ahead = views[anchors + pad_width]
        suffix_lengths = np.minimum(chunks.offsets[1:] - anchors, self._window)
        ahead[np.arange(pad_width) >= suffix_lengths[:, None]] = END_SENTINEL
        behind = views[anchors][:, ::-1][:, : len(self._leads)].copy()
        behind[self._leads >= leads[:, None]] = END_SENTINEL
        return SuffixArray(ahead, behind, *metadata)[
            np.argsort(_as_strings(ahead), kind="stable")
        ]

    def _whole_windows(self, suffixes: SuffixArray) -> np.ndarray:
        """Return a (suffix, lead) mask of the windows fully contained in their chunk."""
        is_complete = suffixes.ahead[:, self._window - 1 - self._leads] != END_SENTINEL
        is_complete[:, 1:] &= suffixes.behind[:, :-1] != END_SENTINEL
        return is_complete

    def _scan(
        self,
        suffixes: SuffixArray,
        first_serial: int,
        first_seen: np.ndarray,
        within_batch: bool,
    ) -> list[Spans]:
        """Find repeats among suffixes sharing an anchor, clearing duplicates in ``first_seen``."""
        lcp = _common_prefix_lengths(suffixes.ahead)
        starts = np.flatnonzero(lcp < self._anchor_length)
        sizes = np.diff(starts, append=len(suffixes))
        new_counts = np.add.reduceat(
            suffixes.serials >= first_serial, starts, dtype=np.int64
        )
        is_candidate = (
            new_counts > 1 if within_batch else (new_counts > 0) & (new_counts < sizes)
        )
        starts = starts[is_candidate]
        sizes = sizes[is_candidate]
        repeats = []
        for group_slice in batch_slices(sizes, SCAN_SUFFIXES):
            rows = concat_ranges(starts[group_slice], sizes[group_slice])
            insertion_order = np.argsort(suffixes.serials[rows])
            candidates = suffixes[rows[insertion_order]]
            has_later, has_earlier = self._equal_windows(
                lcp[rows], insertion_order, candidates.behind
            )
            repeats.append(
                self._spans(
                    has_later | has_earlier, candidates.sources, candidates.positions
                )
            )
            is_new = candidates.serials >= first_serial
            first_seen[candidates.serials[is_new] - first_serial] &= ~has_earlier[
                is_new
            ]
        return repeats

    def _equal_windows(
        self, lcp: np.ndarray, ranks: np.ndarray, behind: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two (suffix, lead) masks: windows that recur later, and windows seen earlier.

        Suffixes with a long enough common prefix are adjacent in the suffix array, and those with
        enough common preceding context are adjacent when sorted by ``behind``. Two windows are
        equal if and only if they share a run in both orders, which avoids pairwise comparison.
        """
        leads = self._leads[:, None]
        behind_order = np.argsort(_as_strings(behind), kind="stable")
        ahead_run = np.cumsum(lcp < self._window - leads, axis=1).take(ranks, axis=1)
        behind_run = np.cumsum(
            _common_prefix_lengths(behind[behind_order]) < leads, axis=1
        )
        keys = ahead_run << _RANK_BITS | behind_run.take(
            np.argsort(behind_order), axis=1
        )
        keys = np.sort(keys << _RANK_BITS | np.arange(len(ranks)), axis=1)
        lead, match_indices = np.nonzero(
            (keys[:, 1:] ^ keys[:, :-1]) >> _RANK_BITS == 0
        )
        has_later, has_earlier = np.zeros((2, len(ranks), len(leads)), bool)
        has_later[keys[lead, match_indices] & (1 << _RANK_BITS) - 1, lead] = True
        has_earlier[keys[lead, match_indices + 1] & (1 << _RANK_BITS) - 1, lead] = True
        return has_later, has_earlier

    def _spans(
        self, mask: np.ndarray, sources: np.ndarray, anchors: np.ndarray
    ) -> Spans:
        """Convert each run of consecutive leads in ``mask`` to the span its windows cover."""
        rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
        rows = rows[::2]
        min_leads = edges[::2]
        max_leads = edges[1::2] - 1
        return Spans(
            sources[rows],
            anchors[rows] - max_leads,
            anchors[rows] - min_leads + self._window,
        )


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}")[:, 0]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each row and its predecessor."""
    lcp = np.zeros(len(rows), np.int64)
    lcp[1:] = ((rows[1:] != rows[:-1]) | (rows[1:] == END_SENTINEL)).argmax(axis=1)
    return lcp
