"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

Suffixes are partitioned by content, so each task builds its own ``TieredSuffixIndex`` and no
cross-partition comparison is needed:

1. Split texts into chunks around anchors. The first shuffle carries anchor hashes but no text; a
   chunk with a unique anchor cannot match, so its content is never fetched.
2. Repartition the remaining chunks by anchor and compare their bytes in each partition's index.
3. Salt skewed anchors across several partitions. Each partition emits one copy of each distinct
   window, and these go through the same steps with longer, more selective anchors.

Word-level matching uses the same steps, with each word encoded as a fixed-width code.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.anchors import split_at_anchors
from tillwatch.llm.arrays import Texts, Words, merge_intervals
from tillwatch.llm.suffix_index import END_SENTINEL, TieredSuffixIndex
from tillwatch.llm.tasks import (
    map_batches,
    checkpoint_to_storage,
    make_text_udf,
    text_batch_slices,
    sanitise_text,
)

BATCH_BYTES = 1 << 16
CHUNKS_PER_BATCH = 4096
WORD_CODE_BYTES = 5

# Documents are keyed by id and text hashes, so null and duplicate ids need no special handling.
_DOCUMENT_KEYS = ("doc", "digest")
_SOURCE_KEYS = ("doc", "source")
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    anchor_pieces: int = 128,
    task_pieces: int = 32_768,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Duplicate
    rows therefore lose all their text unless it is shorter than ``min_bytes``. Null text is treated
    as empty, and rows with null or duplicate ids are processed normally. The output has one row per
    input row, so empty input gives empty output.

    Args:
        anchor_pieces: Anchors with more chunks than this are salted. Must be at least 4.
        task_pieces: Target number of chunks indexed per task. Neither limit affects the result.
        passage_words: Also detect repeated sequences of this many words, regardless of byte length
            or the whitespace between them. Words are compared by 40-bit hash. This runs a second
            search and does not affect what is removed.

    Returns:
        The input with these columns added, replacing any with the same names: ``n_bytes``,
        ``n_removed``, ``removed`` (start and stop of each maximal removed span), ``kept`` (the
        remaining bytes) and ``kept_text`` (the remaining text, without partly removed characters).
        ``passage_words`` also adds ``n_passage_words`` (number of words in repeated passages,
        removed or not) and ``passages`` (each maximal span of them, as input byte offsets).
    """
    spark = documents.sparkSession
    content = sanitise_text().cast("binary")
    keyed_df = documents.select(
        xxhash64("doc_id").alias("doc"),
        xxhash64(content).alias("digest"),
        struct("*").alias("row"),
    )
    content = sanitise_text("row.text").cast("binary")
    texts = keyed_df.select(
        *_DOCUMENT_KEYS, lit(0).cast("long").alias("start"), content.alias("content")
    )
    doc_spans_df = _aggregate_spans(
        _find_repeated_spans(texts, min_bytes, anchor_pieces, task_pieces), "spans"
    )

    schema_ddl = f"n_removed long, removed {_SPANS_TYPE}, kept binary, mended string"
    has_repeats = col("spans").isNotNull()
    removal_result = make_text_udf(spark, _remove_spans, schema_ddl)(
        when(has_repeats, content), "spans"
    )
    kept_bytes = when(has_repeats, removal_result["kept"]).otherwise(content)
    new_columns = {
        "n_bytes": F.length(content).cast("long"),
        "n_removed": removal_result["n_removed"],
        "removed": removal_result["removed"],
        "kept": kept_bytes,
        "kept_text": coalesce(removal_result["mended"], kept_bytes.cast("string")),
    }
    if passage_words is not None:
        codes = make_text_udf(spark, _encode_words, "codes binary")("content")["codes"]
        encoded_df = texts.withColumn("content", codes)
        spans = _find_repeated_spans(
            encoded_df, passage_words * WORD_CODE_BYTES, anchor_pieces, task_pieces
        )
        doc_spans_df = doc_spans_df.join(
            _aggregate_spans(spans, "coded_spans"), list(_DOCUMENT_KEYS), "full"
        )
        locate_udf = make_text_udf(
            spark, _locate_passages, f"n_words long, passages {_SPANS_TYPE}"
        )
        passage_result = locate_udf(
            when(col("coded_spans").isNotNull(), content), "coded_spans"
        )
        new_columns |= {
            "n_passage_words": passage_result["n_words"],
            "passages": passage_result["passages"],
        }

    input_columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() not in new_columns
    }
    joined_df = keyed_df.join(
        checkpoint_to_storage(doc_spans_df), list(_DOCUMENT_KEYS), "left"
    )
    return joined_df.select(
        *(column.alias(name) for name, column in (input_columns | new_columns).items())
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_pieces: int, task_pieces: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows in ``texts``."""
    if anchor_pieces < 4:
        raise ValueError(
            "anchor_pieces must be at least 4, or salted anchors may never thin out"
        )
    anchor_lengths = (max(window // 6, 1), window - window // 16, window)
    span_dfs = []
    for depth in count():
        anchor_length = anchor_lengths[min(depth, len(anchor_lengths) - 1)]
        chunks_df = checkpoint_to_storage(
            _pieces(texts, window, anchor_length, seed=depth)
        )
        stop = (col("start") + col("periodic")).alias("stop")
        span_dfs.append(
            chunks_df.filter(col("periodic") > 0).select(*_DOCUMENT_KEYS, "start", stop)
        )

        duplicate_keys_df = checkpoint_to_storage(
            chunks_df.groupBy("key").count().filter(col("count") > 1)
        )
        total_chunks, max_chunks_per_key = duplicate_keys_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_chunks:
            break
        num_salts = ceil(col("count") / anchor_pieces).alias("salts")
        candidates_df = _attach_chunk_content(
            chunks_df.join(duplicate_keys_df.select("key", num_salts), "key"), texts
        )
        salt = pmod(xxhash64(*_DOCUMENT_KEYS, "start", lit(depth)), col("salts"))
        num_partitions = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            -(-total_chunks // task_pieces),
        )
        results_df = checkpoint_to_storage(
            _index_partitions(
                candidates_df.repartition(num_partitions, "key", salt),
                window,
                anchor_length,
            )
        )
        span_dfs.append(results_df.filter(col("content").isNull()).drop("content"))
        if max_chunks_per_key <= anchor_pieces:
            break
        texts = results_df.filter(col("content").isNotNull()).drop("stop")
    return reduce(DataFrame.unionByName, span_dfs)


def _aggregate_spans(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("start", "stop")).alias(output_col)
    )


def _with_source_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("source", xxhash64("digest", "start", F.length("content")))


def _pieces(texts: DataFrame, window: int, anchor_length: int, seed: int) -> DataFrame:
    """Split ``texts`` into chunks and return their document offsets, without their content."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            chunk_arrays = []
            for row_slice in text_batch_slices(batch["content"], BATCH_BYTES):
                chunks = split_at_anchors(
                    Texts.of(batch["content"][row_slice]), window, anchor_length, seed
                )
                chunk_arrays.append(np.array(list(vars(chunks).values())))
                chunk_arrays[-1][0] += row_slice.start
            parent_indices, keys, starts, *other_columns = np.concatenate(
                chunk_arrays, axis=1
            )
            id_columns = (
                batch[name].take(parent_indices) for name in (*_DOCUMENT_KEYS, "source")
            )
            yield [
                *id_columns,
                keys,
                batch["start"].to_numpy()[parent_indices] + starts,
                *other_columns,
            ]

    column_names = (
        *_DOCUMENT_KEYS,
        "source",
        "key",
        "start",
        "length",
        "lead",
        "periodic",
    )
    return map_batches(
        _with_source_hash(texts),
        split_batches,
        ", ".join(f"{name} long" for name in column_names),
    )


def _attach_chunk_content(chunks_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join chunks to their content. Duplicate rows are capped at two copies, enough to match."""
    chunk_fields = ("key", "salts", "start", "lead", "length")
    source_chunks_df = chunks_df.groupBy(*_SOURCE_KEYS).agg(
        collect_set(struct(*chunk_fields)).alias("pieces")
    )
    first_aggs = [first(name).alias(name) for name in ("digest", "start", "content")]
    distinct_df = (
        _with_source_hash(texts)
        .groupBy(*_SOURCE_KEYS)
        .agg(*first_aggs, F.count("*").alias("copies"))
    )
    replicated_chunks = when(col("copies") > 1, concat("pieces", "pieces")).otherwise(
        col("pieces")
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            contents = Texts.of(batch["content"])
            data = contents.data.tobytes()
            chunk_lists = batch["pieces"]
            base_offsets = contents.offsets[:-1] - batch["start"].to_numpy()
            all_parent_indices = chunk_lists.value_parent_indices()
            all_chunks = chunk_lists.flatten()
            for batch_start in range(0, len(all_chunks), CHUNKS_PER_BATCH):
                parent_indices = all_parent_indices[
                    batch_start : batch_start + CHUNKS_PER_BATCH
                ].to_numpy()
                key, num_salts, start, lead, length = all_chunks[
                    batch_start : batch_start + CHUNKS_PER_BATCH
                ].flatten()
                buffer_starts = base_offsets[parent_indices] + start.to_numpy()
                content = _slice_bytes(
                    data, buffer_starts, buffer_starts + length.to_numpy()
                )
                id_columns = (
                    batch[name].take(parent_indices) for name in _DOCUMENT_KEYS
                )
                yield [*id_columns, key, num_salts, start, lead, content]

    schema_ddl = (
        ", ".join(f"{name} long" for name in (*_DOCUMENT_KEYS, *chunk_fields[:-1]))
        + ", content binary"
    )
    joined_df = distinct_df.join(source_chunks_df, list(_SOURCE_KEYS)).withColumn(
        "pieces", replicated_chunks
    )
    return map_batches(joined_df, slice_texts, schema_ddl)


def _index_partitions(
    chunks_df: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return each partition's repeated spans, plus spans with ``content`` for the next pass."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        index = TieredSuffixIndex(window, anchor_length)
        for input_batch in batches:
            for batch_start in range(0, len(input_batch), CHUNKS_PER_BATCH):
                batch = input_batch[batch_start : batch_start + CHUNKS_PER_BATCH]
                texts = Texts.of(batch["content"])
                sources = np.column_stack(
                    [batch[name].to_numpy() for name in _DOCUMENT_KEYS]
                )
                leads, starts, num_salts = (
                    batch[c].to_numpy() for c in ("lead", "start", "salts")
                )
                repeats, first_seen = index.add(texts, leads, sources, starts)
                for spans in repeats:
                    yield [
                        *spans.sources.T,
                        spans.starts,
                        spans.stops,
                        [None] * len(spans.stops),
                    ]

                is_salted = num_salts[first_seen.sources] > 1
                rows = first_seen.sources[is_salted]
                span_starts = first_seen.starts[is_salted]
                span_stops = first_seen.stops[is_salted]
                offsets = texts.offsets[rows]
                content = _slice_bytes(
                    texts.data.tobytes(), offsets + span_starts, offsets + span_stops
                )
                yield [
                    *sources[rows].T,
                    starts[rows] + span_starts,
                    starts[rows] + span_stops,
                    content,
                ]

    schema_ddl = "doc long, digest long, start long, stop long, content binary"
    return map_batches(chunks_df, index_partition, schema_ddl)


def _remove_spans(texts: Texts, spans: pa.Array) -> list:
    """Remove ``spans`` from each text.

    Returns columns for the removed byte count, the removed spans, the remaining bytes and the
    repaired text, which is null unless a span boundary split a UTF-8 character.
    """
    results = [(0, [], None, None)] * len(texts)
    for row in np.flatnonzero(np.diff(texts.offsets)):
        content = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes()
        starts, stops = merge_intervals(
            *(column.to_numpy() for column in spans[row].values.flatten())
        )
        parts = _slice_bytes(
            content, np.append(0, stops), np.append(starts, len(content))
        )
        kept_bytes = b"".join(parts)
        text = "".join(part.decode(errors="ignore") for part in parts)
        removed_spans = list(zip(starts.tolist(), stops.tolist()))
        repaired_text = None if text.encode() == kept_bytes else text
        results[row] = (
            len(content) - len(kept_bytes),
            removed_spans,
            kept_bytes,
            repaired_text,
        )
    return list(map(list, zip(*results)))


def _encode_words(texts: Texts) -> list:
    """Encode each text as ``WORD_CODE_BYTES`` bytes per word, never using ``END_SENTINEL``."""
    words = Words.of(texts)
    codes = (
        words.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_CODE_BYTES]
        % END_SENTINEL
    )
    offsets = words.offsets * WORD_CODE_BYTES
    return [_slice_bytes(codes.tobytes(), offsets[:-1], offsets[1:])]


def _locate_passages(texts: Texts, spans: pa.Array) -> list:
    """Convert word-code ``spans`` to a word count and byte ranges in each original text."""
    words = Words.of(texts)
    results = [(0, [])] * len(texts)
    for row in np.flatnonzero(np.diff(texts.offsets)):
        starts, stops = (column.to_numpy() for column in spans[row].values.flatten())
        # Round inward to whole words: a match may extend partway into the codes of differing words.
        word_starts, word_stops = merge_intervals(
            -(-starts // WORD_CODE_BYTES), stops // WORD_CODE_BYTES
        )
        starts = words.starts[words.offsets[row] + word_starts] - texts.offsets[row]
        stops = words.stops[words.offsets[row] + word_stops - 1] - texts.offsets[row]
        results[row] = int((word_stops - word_starts).sum()), list(
            zip(starts.tolist(), stops.tolist())
        )
    return list(map(list, zip(*results)))


def _slice_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
