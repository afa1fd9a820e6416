"""Text statistics used as features by both quality operators."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.llm.arrays import (
    GOLDEN,
    WHITE_SPACE,
    Texts,
    Words,
    merge_intervals,
    offsets_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tillwatch.llm.tasks import make_text_udf, sanitise_text, with_struct_fields

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

COUNT_DESCRIPTIONS = {
    "n_words": "longest runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_capitals": "ASCII capital letters",
    "n_digits": "ASCII digits",
    "n_stops": "full stops and commas",
    "n_marks": "other ASCII punctuation",
    "n_short_words": "words of up to three bytes",
    "n_echo_words": "words that equal the one before",
}

# Byte classes that are counted separately. The last holds the UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "other": b"",
    "mark": string.punctuation.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".,",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _number


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the ``COUNT_DESCRIPTIONS`` columns, computed over each row's full ``text``.

    All counts are zero for null or empty text. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Lines and windows are compared by 64-bit hash.
    """
    schema_ddl = ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)
    count_udf = make_text_udf(documents.sparkSession, count_texts, schema_ddl)
    return with_struct_fields(documents, count_udf(sanitise_text()))


def count_texts(texts: Texts) -> list[np.ndarray]:
    """Compute the counts for each text, in ``COUNT_DESCRIPTIONS`` order."""
    num_classes = len(_BYTE_CLASSES)
    bin_indices = (
        offsets_to_parent_indices(texts.offsets) * num_classes
        + _BYTE_CLASS_LOOKUP[texts.data]
    )
    histogram = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    class_counts = dict(zip(_BYTE_CLASSES, histogram.T))
    words = Words.of(texts)

    def count_per_text(word_indices: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[word_indices], minlength=len(texts))

    def find_duplicate_pairs(word_indices: np.ndarray, hashes: np.ndarray):
        """Return index pairs linking each item to the next with the same hash in the same text."""
        keys = hashes + words.owners[word_indices].astype(np.uint64) * GOLDEN
        order = np.argsort(keys)
        matches = np.flatnonzero(np.diff(keys[order]) == 0)
        return word_indices[order[matches]], word_indices[order[matches + 1]]

    line_first_words, line_hashes = _hash_nonblank_lines(texts, words)
    window_starts = np.concatenate(
        find_duplicate_pairs(*words.grams(range(REPEAT_WINDOW)))
    )
    repeat_starts, repeat_stops = merge_intervals(
        window_starts, window_starts + REPEAT_WINDOW
    )
    is_adjacent_duplicate = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    return [
        np.diff(words.offsets),
        np.diff(texts.offsets) - class_counts["space"] - class_counts["continuation"],
        class_counts["symbol"],
        count_per_text(find_duplicate_pairs(line_first_words, line_hashes)[1]),
        count_per_text(concat_ranges(repeat_starts, repeat_stops - repeat_starts)),
        count_per_text(line_first_words),
        *(
            class_counts[byte_class]
            for byte_class in ("capital", "digit", "stop", "mark")
        ),
        count_per_text(np.flatnonzero(words.stops - words.starts <= SHORT_WORD_BYTES)),
        count_per_text(np.flatnonzero(is_adjacent_duplicate)),
    ]


def _hash_nonblank_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word's index and a hash of the full line for each non-blank line."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    stops = np.sort(np.concatenate([texts.offsets[1:], newlines]))
    word_to_line = np.searchsorted(starts, words.starts, side="right") - 1
    first_words, _ = find_runs(word_to_line)
    line_indices = word_to_line[first_words]
    return first_words, texts.hash_spans(starts[line_indices], stops[line_indices])


def rate_features() -> list[Column]:
    """Normalise counts per character, word or line so texts of different lengths are comparable.

    Denominators are smoothed; otherwise one capital would make a three-word text an outlier.
    """
    chars = col("word_chars") + 50
    words = col("n_words") + 10
    lines = col("n_lines") + 2
    return [
        *(col(f"n_{metric}") / chars for metric in ("capitals", "digits")),
        *(col(f"n_{metric}") / words for metric in ("symbols", "stops", "marks")),
        *(col(f"n_{metric}_words") / words for metric in ("repeat", "short", "echo")),
        col("n_dup_lines") / lines,
        words / chars,
    ]


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``labels`` on ``doc_id``, using only ``quality`` values of 0 or 1.

    Labels are deduplicated first, keeping the minimum for each document.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    return df.drop("quality").join(
        labels_by_doc.agg(F.min("quality").alias("quality")), "doc_id"
    )
