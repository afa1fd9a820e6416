"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random vector of +1 and -1. A trigram vector is the product of its letter vectors, each
rotated by its position. Trigram vectors are summed per text, and text vectors per language.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, struct

from tillwatch.llm.arrays import (
    Texts,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    random_bits,
    find_runs,
)
from tillwatch.llm.tasks import (
    map_batches,
    make_text_udf,
    text_batch_slices,
    sanitise_text,
    with_struct_fields,
)

UNDETERMINED = "und"
BATCH_BYTES = 1 << 20
TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language labels in alphabetical order, with a unit prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    def classify(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return [labels.repeat(len(texts)), np.zeros(len(texts))]
        vectors = bundle_trigram_vectors(
            *count_trigrams(texts), len(texts), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        ).round(12)
        nearest_idx = np.where(norms > 0, similarities.argmax(axis=1), -1)
        return [labels[nearest_idx], similarities.max(axis=1).clip(0, 1)]


def fit_language_profiles(
    documents: DataFrame, dimensions: int = 4096, max_languages: int = 500
) -> LanguageProfiles:
    """Fit one prototype vector per ``lang`` by summing the vectors of its ``text`` values.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Each task
    emits one partial sum per language. To bound the model size, more than ``max_languages``
    languages raises an error. ``dimensions`` must be a multiple of 64.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = {}
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], BATCH_BYTES):
                labels = batch["lang"][row_slice].dictionary_encode()
                parent_idx, trigrams, weights = count_trigrams(
                    Texts.of(batch["text"][row_slice])
                )
                parent_idx = labels.indices.to_numpy()[parent_idx]
                languages = labels.dictionary.to_pylist()
                vectors = bundle_trigram_vectors(
                    parent_idx, trigrams, weights, len(languages), dimensions
                )
                for language, vector in zip(languages, vectors):
                    totals[language] = totals.get(language, 0) + vector.astype(np.int64)
                _check_language_limit(len(totals), max_languages)
        for language, vector in totals.items():
            yield [[language] * dimensions, np.arange(dimensions), vector]

    labelled = documents.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    partial_sums = map_batches(
        labelled, aggregate_partition, "lang string, dimension long, value long"
    )
    sums = partial_sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    vector_col = array_sort(collect_list(struct("dimension", "value")))["value"]
    rows = (
        sums.groupBy("lang")
        .agg(vector_col)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    _check_language_limit(len(rows), max_languages)
    by_language = {language: values for language, values in rows if any(values)}
    vectors = np.array(list(by_language.values()), float).reshape(-1, dimensions)
    return LanguageProfiles(
        list(by_language), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score``, replacing any columns with those names.

    Each ``text`` is classified as a whole. The prediction is ``und`` with score 0 if the text is
    null or has no letters, or if ``profiles`` is empty. Ties are broken alphabetically. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output.
    """
    schema = "lang_pred string, score double"
    classify_udf = make_text_udf(
        documents.sparkSession, profiles.classify, schema, BATCH_BYTES
    )
    return with_struct_fields(documents, classify_udf(sanitise_text()))


def count_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, packed code points and weight of each text's distinct trigrams.

    Letters are lowercased, and each run of non-letters collapses to one boundary marker, code 0.
    Weights are log-scaled counts, so a single repeated word cannot dominate.
    """
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts.strings()).to_numpy())
    letters = np.insert(_letter_table()[code_points], offsets, 0)
    # Adjacent texts share one boundary marker, which ends the first and starts the second.
    is_letter = letters > 0
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    keep_idx = np.flatnonzero(keep_mask)
    letters = letters[keep_idx]
    text_idx = offsets_to_parent_indices(
        np.searchsorted(keep_idx[1:], offsets + np.arange(len(offsets)) + 1)
    )

    is_present = np.bincount(letters) > 0
    alphabet = np.flatnonzero(is_present)
    radix = int(is_present.sum())
    key_dtype = np.uint32 if len(texts) * radix**3 < 1 << 32 else np.int64
    digits = (np.cumsum(is_present) - 1).astype(key_dtype)[letters]
    keys = text_idx[1:].astype(key_dtype)
    for position in range(3):
        keys = keys * radix + digits[position : position + len(keys)]
    keys = np.sort(keys[text_idx[:-1] == text_idx[1:]])
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts].astype(np.int64)
    trigrams = 0
    for position in range(3):
        keys, digit = np.divmod(keys, radix)
        trigrams = trigrams | alphabet[digit] << 21 * position
    return keys, trigrams, np.frexp(counts)[1]


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's rotated letter vectors, computing their product as a bitwise XOR."""
    bits = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        letters = (trigrams >> 21 * position & 0x1FFFFF).astype(np.uint64)
        bits ^= np.roll(random_bits(mix64(letters), dimensions // 64), position, axis=1)
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def bundle_trigram_vectors(
    group_idx: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each group (a text or a language).

    Distinct trigrams are processed in batches, in order of first occurrence. This batches rare
    trigrams from the same few texts together, so cost depends on trigram count, not alphabet size.
    """
    distinct, first_idx, columns = np.unique(
        trigrams, return_index=True, return_inverse=True
    )
    occurrence_order = np.argsort(first_idx)
    distinct = distinct[occurrence_order]
    columns = np.argsort(occurrence_order)[columns]
    batch_ids, columns = np.divmod(columns, TRIGRAM_BATCH_SIZE)
    order = np.argsort(batch_ids)
    sums = np.zeros((num_groups, dimensions), np.float32)
    for batch_id, (start, length) in enumerate(zip(*find_runs(batch_ids[order]))):
        entry_idx = order[start : start + length]
        batch_trigrams = distinct[batch_id * TRIGRAM_BATCH_SIZE :][:TRIGRAM_BATCH_SIZE]
        vectors = trigram_vectors(batch_trigrams, dimensions)
        batch_groups, rows = np.unique(group_idx[entry_idx], return_inverse=True)
        flat_idx = rows * len(vectors) + columns[entry_idx]
        batch_weights = np.bincount(
            flat_idx, weights[entry_idx], len(batch_groups) * len(vectors)
        )
        sums[batch_groups] += (
            batch_weights.reshape(len(batch_groups), -1).astype(np.float32) @ vectors
        )
    return sums.astype(float)


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _check_language_limit(num_languages: int, limit: int) -> None:
    if num_languages > limit:
        raise ValueError(f"The documents name more than {limit} languages")
