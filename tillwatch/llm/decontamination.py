"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A *spaced seed* hashes the words at the 1 positions of a fixed mask, so it ignores changes at the 0
positions (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds,
and each hit is verified by comparing the surrounding words.
"""

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import (
    Texts,
    Words,
    byte_lookup_table,
    merge_intervals,
    batch_slices,
    concat_ranges,
)
from tillwatch.llm.tasks import checkpoint_to_storage, make_text_udf, sanitise_text

# For any substitution of up to 3 in 16 words, at least one mask placement uses only unchanged words.
SEED_MASKS = ("11010111", "11100010011")
WINDOW, MIN_MATCHES = 16, 13

HIT_BATCH_SIZE = 16_384
_PREFILTER_BITS = 22
_WORD_BYTES = byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_OVERLAPS_SCHEMA = (
    "overlaps array<struct<item_id: long, first_word: long, n_words: long>>"
)


def extract_normalised_words(texts: Texts) -> Words:
    """Extract lowercase alphanumeric words so that matching ignores case and punctuation."""
    cleaned = pc.replace_substring_regex(texts.strings(), r"[^\x00-\x7F\pL\pN\pM]", " ")
    return Words.of(Texts.of(pc.utf8_lower(cleaned)), _WORD_BYTES)


def hash_spaced_seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash for every placement of each seed mask."""
    positions = ([i for i, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS)
    seed_starts, hashes = zip(*map(words.grams, positions))
    return np.concatenate(seed_starts), np.concatenate(hashes)


@dataclass(frozen=True)
class SeedIndex:
    """An index of benchmark items, holding their word hashes and their seeds sorted by hash."""

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, item_ids: list[int | None], texts: list[str]) -> "SeedIndex":
        """Build the index. ``sieve`` is a hash-prefix filter that quickly rejects most misses."""
        words = extract_normalised_words(Texts.of(texts))
        seed_starts, hashes = hash_spaced_seeds(words)
        order = np.argsort(hashes)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> 64 - _PREFILTER_BITS] = True
        ids = pa.array(item_ids, pa.int64())
        return cls(
            ids,
            words.hashes,
            words.offsets,
            hashes[order],
            seed_starts[order],
            prefilter,
        )

    def overlaps(self, texts: Texts) -> list[pa.Array]:
        """Return the maximal word spans in each text that overlap a benchmark item."""
        words = extract_normalised_words(texts)
        seed_starts, hashes = hash_spaced_seeds(words)
        is_candidate = self.sieve[hashes >> 64 - _PREFILTER_BITS]
        seed_starts = seed_starts[is_candidate]
        hashes = hashes[is_candidate]
        lower_bounds = np.searchsorted(self.hashes, hashes)
        hit_counts = np.searchsorted(self.hashes, hashes, side="right") - lower_bounds

        # Give each (text, item) pair its own padded range on one axis so only its own spans merge.
        stride = len(words.hashes) + 1
        starts = stops = np.zeros(0, np.int64)
        for batch in batch_slices(hit_counts, HIT_BATCH_SIZE):
            text_pos = np.repeat(seed_starts[batch], hit_counts[batch])
            item_pos = self.firsts[
                concat_ranges(lower_bounds[batch], hit_counts[batch])
            ]
            text_indices, item_indices, start, stop = self._verify(
                words, text_pos, item_pos
            )
            base_offsets = (
                text_indices * len(self.item_ids) + item_indices
            ) * stride - words.offsets[text_indices]
            starts = np.append(starts, base_offsets + start)
            stops = np.append(stops, base_offsets + stop)
            starts, stops = merge_intervals(starts, stops)

        text_indices, item_indices = np.divmod(
            starts // stride, max(len(self.item_ids), 1)
        )
        spans = pa.StructArray.from_arrays(
            [self.item_ids.take(item_indices), starts % stride, stops - starts],
            ["item_id", "first_word", "n_words"],
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
            )
        ]

    def _verify(
        self, words: Words, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Verify seed hits by comparing the word windows around them.

        Returns:
            Text index, item index, match start and match stop for each window with enough matches.
        """
        text_indices = words.owners[text_pos]
        item_indices = np.searchsorted(self.offsets, item_pos, side="right") - 1
        context_offsets = np.arange(1 - WINDOW, WINDOW)

        def get_context(
            hashes: np.ndarray,
            offsets: np.ndarray,
            indices: np.ndarray,
            hit_pos: np.ndarray,
        ):
            positions = hit_pos[:, None] + context_offsets
            in_bounds = (positions >= offsets[indices, None]) & (
                positions < offsets[indices + 1, None]
            )
            return hashes.take(positions, mode="clip"), in_bounds

        text_hashes, in_text = get_context(
            words.hashes, words.offsets, text_indices, text_pos
        )
        item_hashes, in_item = get_context(
            self.words, self.offsets, item_indices, item_pos
        )
        is_match = (text_hashes == item_hashes) & in_text & in_item
        windows = np.lib.stride_tricks.sliding_window_view(is_match, WINDOW, axis=1)
        prefix_sums = np.pad(is_match, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int8)
        min_matches = np.minimum(
            self.offsets[item_indices + 1] - self.offsets[item_indices], MIN_MATCHES
        )
        hit, shift = np.nonzero(
            prefix_sums[:, WINDOW:] - prefix_sums[:, :WINDOW] >= min_matches[:, None]
        )
        matches = windows[hit, shift]
        window_starts = text_pos[hit] + context_offsets[shift]
        start = window_starts + matches.argmax(axis=1)
        stop = window_starts + WINDOW - matches[:, ::-1].argmax(axis=1)
        return text_indices[hit], item_indices[hit], start, stop


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = 8 << 20
) -> DataFrame:
    """Match documents to ``benchmark``, adding or overwriting ``overlaps`` and ``contaminated``.

    A document overlaps an item wherever at least 13 of 16 consecutive words match, including any
    exact 13-gram. All such matches are found. Items of 8 to 12 words must match in full, and shorter
    items are ignored. Each overlap has an ``item_id``, a 0-based ``first_word`` and ``n_words``.

    The benchmark's seeds are broadcast in blocks of about ``block_bytes`` of text. One block needs
    a single pass over the documents and no shuffle; each additional block needs another pass.

    Texts are not truncated. Null and empty texts have no overlaps, and an empty benchmark matches
    nothing. Benchmark items are deduplicated. Each document row gives one row, regardless of its id.
    """
    spark = documents.sparkSession
    items = benchmark.select(col("item_id").cast("long"), sanitise_text().alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = -(-total_bytes // block_bytes)

    def broadcast_index(block: int) -> Broadcast:
        rows = items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
        rows = rows.distinct().collect()
        index = SeedIndex.of([row.item_id for row in rows], [row.text for row in rows])
        return spark.sparkContext.broadcast(index)

    df = documents.select(struct("*").alias("row"))
    text = sanitise_text("row.text")
    overlaps = _search_index(spark, broadcast_index(0), text)
    if n_blocks > 1:
        df = df.withColumn("digest", sha2(text, 256))
        block_results = []
        for block in range(1, n_blocks):
            index = broadcast_index(block)
            block_results.append(
                checkpoint_to_storage(
                    df.select("digest", explode(_search_index(spark, index, text)))
                )
            )
            index.destroy()
        block_overlaps = reduce(DataFrame.union, block_results).groupBy("digest")
        block_overlaps = checkpoint_to_storage(
            block_overlaps.agg(collect_set("col").alias("earlier"))
        )
        df = df.join(block_overlaps, "digest", "left")
        overlaps = concat(overlaps, coalesce("earlier", array()))

    overlaps = sort_array(array_distinct(overlaps))
    new_cols = {"overlaps": overlaps, "contaminated": size(overlaps) > 0}
    passthrough_cols = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() not in new_cols
    }
    return df.select(
        *(column.alias(name) for name, column in (passthrough_cols | new_cols).items())
    )


def _search_index(spark: SparkSession, index: Broadcast, text: Column) -> Column:
    search_udf = make_text_udf(
        spark, lambda texts: index.value.overlaps(texts), _OVERLAPS_SCHEMA
    )
    return search_udf(text)["overlaps"]
