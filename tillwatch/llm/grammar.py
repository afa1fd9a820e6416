"""Re-Pair compression: encode an id sequence as a grammar whose rules expand to symbol pairs.

Based on Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import GOLDEN, lengths_to_offsets, find_runs

# Each pass divides the previous pass's pair frequency threshold by this factor.
FREQUENCY_STEP = 16
# At the lowest threshold, stop early once a pass shortens the sequence by at most this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed id sequence. Symbols number the ``alphabet`` entries first, then the ``rules``.

    Attributes:
        alphabet: The id represented by each terminal symbol.
        rules: The pair of earlier symbols that each nonterminal expands to.
        rule_lengths: The number of ids in each nonterminal's full expansion.
        sequence: The compressed symbols, which expand in order to the original ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        start = max(start, 0)
        size = max(min(stop, len(self)) - start, 0)
        first = np.searchsorted(self._offsets[1:], start, side="right")
        last = np.searchsorted(self._offsets[:-1], stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        left_symbols, right_symbols = self.rules.T.copy()
        # Write each symbol at its start position, where its left child later overwrites it.
        # Out-of-range positions are clipped to a padding slot at either end of the buffer.
        buffer = np.zeros(size + 2, symbols.dtype)
        while len(symbols):
            buffer.put(positions + 1, symbols, mode="clip")
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[nonterminals].astype(np.int64) - len(self.alphabet)
            positions = positions[nonterminals]
            in_range = (positions < size) & (
                positions + self.rule_lengths[rule_ids] > 0
            )
            rule_ids = rule_ids[in_range]
            positions = positions[in_range]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(symbols[: len(rule_ids)])]
            )
        return self.alphabet.astype("<u4").take(buffer[1:-1])

    def to_bytes(self) -> tuple[bytes, ...]:
        """Serialise the fields as little-endian integers. Symbols use 2 bytes if they fit, else 4."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        arrays = (self.alphabet, self.rules, self.rule_lengths, self.sequence)
        return tuple(
            array.astype(dtype).tobytes()
            for array, dtype in zip(arrays, ("<u4", symbol_dtype) * 2)
        )

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        """Deserialise a grammar from the output of ``to_bytes``."""
        symbol_dtype = _symbol_dtype((len(alphabet) + len(lengths)) // 4)
        return cls(
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])


def compress(ids: np.ndarray, min_uses: int = 5) -> Grammar:
    """Compress ``ids`` by repeatedly replacing the most frequent pairs with new symbols.

    Each pass replaces many distinct pairs at once, resolving overlaps in favour of the more
    frequent pair. A rule costs four symbols to store, so by default it must save at least five.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
    lengths, symbol_by_pair = [1] * len(alphabet), {}
    threshold = len(ids)
    while len(sequence) > 1:
        threshold, pairs, ranks = _rank_pairs(
            sequence, len(lengths), threshold, min_uses
        )
        positions = _select_non_overlapping_pairs(ranks)
        ranks = ranks[positions]
        symbols = np.zeros(len(pairs) + 1, np.uint32)
        use_counts = np.bincount(ranks, minlength=len(symbols)).tolist()
        for rank, pair in enumerate(pairs, start=1):
            if use_counts[rank] >= min_uses and pair not in symbol_by_pair:
                symbol_by_pair[pair] = len(lengths)
                lengths.append(lengths[pair[0]] + lengths[pair[1]])
            symbols[rank] = symbol_by_pair.get(pair, 0)
        symbols = symbols.take(ranks)
        positions = positions[symbols > 0]
        sequence[positions] = symbols[symbols > 0]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        if threshold == min_uses and len(positions) <= MIN_GAIN * len(sequence):
            break
    rules = np.array(list(symbol_by_pair), np.int64).reshape(-1, 2)
    return Grammar(
        alphabet, rules, np.array(lengths[len(alphabet) :], np.int64), sequence
    )


def _rank_pairs(
    sequence: np.ndarray, n_symbols: int, prev_threshold: int, min_uses: int
) -> tuple[int, list[tuple[int, int]], np.ndarray]:
    """Return this pass's frequency threshold, the pairs that meet it, and each position's pair rank.

    Ranks start at 1 for the least frequent qualifying pair; all other pairs have rank 0. The few
    pairs evicted from the lookup table by hash collisions also get 0 and are left for a later pass.
    """
    key_dtype = np.uint32 if n_symbols < 1 << 16 else np.uint64
    keys = sequence[:-1].astype(key_dtype) * n_symbols + sequence[1:]
    sorted_keys = np.sort(keys)
    run_starts, counts = find_runs(sorted_keys)
    threshold = max(min_uses, min(prev_threshold, int(counts.max())) // FREQUENCY_STEP)
    frequent_runs = np.flatnonzero(counts >= threshold)
    pairs = sorted_keys[
        run_starts[frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]]
    ]

    key_bits = 8 * keys.itemsize
    slot_bits = len(pairs).bit_length() + 4
    multiplier = (GOLDEN * (2 * len(keys) + 1)) % (1 << key_bits)
    slots, reversed_indices = np.unique(
        (pairs * multiplier >> key_bits - slot_bits)[::-1], return_index=True
    )
    hash_table = np.zeros(1 << slot_bits, np.min_scalar_type(len(pairs)))
    hash_table[slots] = len(pairs) - reversed_indices
    ranks = hash_table.take(keys * multiplier >> key_bits - slot_bits)
    ranks *= np.insert(pairs, 0, 0).take(ranks) == keys
    return (
        threshold,
        list(zip(*(symbols.tolist() for symbols in np.divmod(pairs, n_symbols)))),
        ranks,
    )


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return positions of non-zero local rank maxima, taking every other one in a run of one symbol."""
    is_selected = ranks > 0
    is_selected[1:] &= ranks[1:] >= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]
    overlaps = 1 + np.flatnonzero(is_selected[1:] & is_selected[:-1])
    overlap_starts = np.maximum.accumulate(
        np.where(np.diff(overlaps, prepend=-2) > 1, overlaps, 0)
    )
    is_selected[overlaps] = (overlaps - overlap_starts) & 1
    return np.flatnonzero(is_selected)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols < 1 << 16 else "<u4"
