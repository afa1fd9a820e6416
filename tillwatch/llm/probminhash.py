"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018). It reduces to the standard Jaccard index when no shingle
repeats. The signatures follow Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import GOLDEN, Texts, Words, mix64, random_bits, find_runs

_HASH_BITS = 48
_COLUMN_BATCH_SIZE = 4096
# Rounding tolerances for float32 and float64, so pairs exactly at the threshold still match.
_BOUND_SLACK, EXACT_SLACK = 1e-3, 1e-9


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of up to 65,536 texts, sorted by text and hash, and weighted by count."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> "Shingles":
        """Build shingles of ``size`` words. A shorter text yields one, or none if it has no words."""
        words = Words.of(texts)
        ngram_starts, hashes = words.grams(range(size))
        short_text_words = np.flatnonzero(np.diff(words.offsets)[words.owners] < size)
        positions = (
            short_text_words - words.offsets[words.owners[short_text_words]]
        ).astype(np.uint64)
        starts = np.flatnonzero(positions == 0)
        short_text_hashes = np.add.reduceat(
            mix64(words.hashes[short_text_words] + positions * GOLDEN), starts
        )

        text_idx = words.owners[
            np.concatenate([ngram_starts, short_text_words[starts]])
        ].astype(np.uint64)
        keys = np.sort(
            text_idx << _HASH_BITS
            | np.concatenate([hashes, short_text_hashes]) >> 64 - _HASH_BITS
        )
        starts, weights = find_runs(keys)
        text_idx = (keys[starts] >> _HASH_BITS).astype(np.int64)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return cls(text_idx, keys[starts] & (1 << _HASH_BITS) - 1, weights, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def shares(self) -> np.ndarray:
        """Return the weights normalised to sum to 1 within each text."""
        return self.weights / np.bincount(self.owners, self.weights)[self.owners]

    def fingerprints(self) -> list[bytes]:
        """Return a 16-byte hash of each text's shingles and weights."""
        sums = np.zeros((2, len(self)), np.uint64)
        terms = self.hashes + self.weights.astype(np.uint64) * GOLDEN
        for half in sums:
            terms = mix64(terms)
            np.add.at(half, self.owners, terms)
        return [pair.tobytes() for pair in sums.T]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures: the first shingle to arrive, per text and register.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate and with
        arrivals assigned to random registers. Sampling stops once it can no longer improve any of
        the text's registers, which takes one or two arrivals in a long text. Two texts match in a
        register with probability equal to their similarity.
        """
        min_times = np.full((len(self), num_registers), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        active_idx = np.arange(len(self.hashes))
        unscaled_times = np.zeros((len(active_idx), 1))
        num_drawn = 0
        while len(active_idx):
            text_idx = self.owners[active_idx]
            hashes = self.hashes[active_idx]
            bits = random_bits(hashes, max(1, num_drawn // 2), skip=num_drawn)
            unscaled_times = unscaled_times - np.log(
                ((bits >> 24) + 0.5) / 2**40
            ).cumsum(axis=1)
            arrival_times = unscaled_times / self.weights[active_idx, None]
            flat_idx = ((bits & 0xFFFFFF) * num_registers >> 24).astype(np.int64)
            flat_idx += text_idx[:, None] * num_registers
            np.minimum.at(min_times.ravel(), flat_idx.ravel(), arrival_times.ravel())
            rows, columns = np.nonzero(arrival_times == min_times.ravel()[flat_idx])
            signatures.ravel()[flat_idx[rows, columns]] = hashes[rows]
            is_active = arrival_times[:, -1] < min_times.max(axis=1)[text_idx]
            active_idx = active_idx[is_active]
            unscaled_times = unscaled_times[is_active, -1:]
            num_drawn = num_drawn + bits.shape[1]
        return signatures

    def similarity(self, first_idx: int, second_idx: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices."""
        a, b = (slice(*self.offsets[idx : idx + 2]) for idx in (first_idx, second_idx))
        _, a_idx, b_idx = np.intersect1d(
            self.hashes[a], self.hashes[b], True, return_indices=True
        )
        x = self.weights[a][a_idx]
        y = self.weights[b][b_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # Relative to a given shingle, earlier shingles weigh more in y and the rest more in x.
        x_sums = self.weights[a].sum() - (x.cumsum() - x)
        y_sums = self.weights[b].sum() - y.sum() + (y.cumsum() - y)
        return float((1 / (x_sums / x + y_sums / y)).sum())

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a pairwise mask that is false where similarity must be below ``threshold``.

        If shared shingles make up fractions ``a`` and ``b`` of two texts' weights, their similarity
        is at most ``1 / (1/a + 1/b - 1)``.
        """
        _, columns, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared_idx = np.flatnonzero(doc_freq[columns] > 1)
        batch_ids, columns = np.divmod(
            np.cumsum(doc_freq > 1)[columns[shared_idx]] - 1, _COLUMN_BATCH_SIZE
        )
        text_idx = self.owners[shared_idx]
        shares = self.shares()[shared_idx]
        overlap = np.zeros((len(self), len(self)), np.float32)
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            share_matrix = np.zeros(
                (len(self), columns[in_batch].max() + 1), np.float32
            )
            share_matrix[text_idx[in_batch], columns[in_batch]] = shares[in_batch]
            overlap += share_matrix @ np.sign(share_matrix).T
        return (overlap > 0) & (
            overlap * overlap.T
            >= (threshold - _BOUND_SLACK) * (overlap + overlap.T - overlap * overlap.T)
        )

    def join_classes(self, class_ids: np.ndarray, threshold: float) -> np.ndarray:
        """Merge the clusters of similar texts under the lower id, skipping same-cluster pairs."""
        class_ids = class_ids.copy()
        for i, is_candidate in enumerate(np.triu(self.may_reach(threshold), 1)):
            for j in np.flatnonzero(is_candidate & (class_ids != class_ids[i])):
                low_id, high_id = sorted(class_ids[[i, j]])
                if (
                    low_id != high_id
                    and self.similarity(i, j) >= threshold - EXACT_SLACK
                ):
                    class_ids[class_ids == high_id] = low_id
        return class_ids
