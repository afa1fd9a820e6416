"""Store a tokenized corpus as grammar-compressed shards that support random access.

A store is a directory containing two Parquet tables:

- ``shards`` has one row per shard of about a million tokens: its document IDs, their lengths and
  the four arrays of its ``Grammar``. ``part`` identifies the ``doc_id`` range partition written by
  one task, and ``offset`` is the shard's token offset within that partition.
- ``parts`` has the token count of each partition. It is written last.
"""

import os
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.arrays import Texts, lengths_to_offsets
from tillwatch.llm.grammar import Grammar, compress
from tillwatch.llm.pieces import CachedEncoder, make_batch_encoder, read_tokenizer
from tillwatch.llm.tasks import (
    kept_between_tasks,
    map_batches,
    text_batch_slices,
    iter_rows,
    sanitise_text,
)
from tillwatch.session import get_parallelism

CHUNK_BYTES = 1 << 20
PIECES_PER_BATCH = 64

_GRAMMAR_COLUMNS = ("alphabet", "rules", "rule_lengths", "sequence")
_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
_PARTS_SCHEMA = "part int, n_tokens long"
# Each row is about 1 MB, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    eos_id: int = 0,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write shards in ``doc_id`` order.

    Null or empty text is encoded as just ``eos_id``. Documents are never split, so a long one
    produces a larger shard. Null IDs sort first, ties on ID are broken by text, and duplicate rows
    are kept. Empty input produces an empty store. Other columns are ignored. ``path`` must not
    already contain a store.
    """
    spark = documents.sparkSession
    spec = read_tokenizer(tokenizer)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        base_offset = 0
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], CHUNK_BYTES):
                ids, offsets = _build_encoder(spec)(Texts.of(batch["text"][row_slice]))
                ids = np.insert(ids, offsets[1:], eos_id)
                starts = offsets[:-1] + np.arange(len(offsets) - 1)
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                yield from zip(
                    (base_offset + starts).tolist(), doc_ids, np.split(ids, starts[1:])
                )
                base_offset += len(ids)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        part = TaskContext.get().partitionId()
        for _, shard_docs in groupby(
            encode_documents(batches), lambda doc: doc[0] // shard_tokens
        ):
            starts, doc_ids, ids = zip(*shard_docs)
            lengths = list(map(len, ids))
            grammar = compress(np.concatenate(ids)).to_bytes()
            yield [
                [value]
                for value in (part, starts[0], sum(lengths), doc_ids, lengths, *grammar)
            ]

    texts = documents.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    partitioned = texts.repartitionByRange(get_parallelism(spark), "doc_id")
    shards = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"), build_shards, _SHARDS_SCHEMA
    )
    shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")
    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_sizes.write.parquet(f"{path}/parts")


def read_token_shards(
    spark: SparkSession, path: str, span: range | None = None
) -> DataFrame:
    """Read all stored documents, or only the tokens whose corpus offsets fall within ``span``.

    With a span, only the overlapping shards and grammar rules are read, and documents are clipped
    to it.

    Returns:
        A DataFrame with ``doc_id``, ``start`` (the corpus offset of the row's first token),
        ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    """
    # Small enough to collect: one row per task that wrote the store.
    part_sizes = dict(
        sorted(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect())
    )
    boundaries = lengths_to_offsets(list(part_sizes.values())).tolist()
    part_offsets = dict(zip(part_sizes, boundaries))
    start, stop = (0, boundaries[-1]) if span is None else (span.start, span.stop)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for part, offset, doc_ids, lengths, *grammar in iter_rows(batches):
            base = part_offsets[part] + offset
            bounds = (base + lengths_to_offsets(lengths)).clip(start, stop)
            ids = Grammar.from_bytes(*grammar).expand(
                bounds[0] - base, bounds[-1] - base
            )
            doc_tokens = np.split(ids, bounds[1:-1] - bounds[0])
            in_span = np.flatnonzero(np.diff(bounds))
            packed = [doc_tokens[i].tobytes() for i in in_span]
            yield [
                [doc_ids[i] for i in in_span],
                bounds[in_span],
                np.diff(bounds)[in_span],
                packed,
            ]

    shards = _read_shards(spark, path)
    if span is not None:
        overlapping = [
            part
            for part, base in part_offsets.items()
            if base < stop and base + part_sizes[part] > start
        ]
        first = min(overlapping, default=0)
        last = max(overlapping, default=-1)
        part, offset = col("part"), col("offset")
        shards = shards.filter(
            part.between(first, last)
            & (
                (part > first)
                | (offset + col("n_tokens") > start - part_offsets.get(first, 0))
            )
            & ((part < last) | (offset < stop - part_offsets.get(last, 0)))
        )
    shards = shards.select(
        "part", "offset", "doc_ids", "doc_lengths", *_GRAMMAR_COLUMNS
    )
    return map_batches(
        shards, decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


@kept_between_tasks
def _build_encoder(spec: str) -> CachedEncoder:
    # Default to single-threaded tokenization, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        return CachedEncoder(make_batch_encoder(tokenize))
    byte_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        byte_lengths[token_id] = len(
            token.removesuffix(tokenizer.model.end_of_word_suffix or "")
        )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, then split the IDs by token byte length.

        This relies on byte-level tokens reproducing the input text exactly.
        """
        is_word = pc.match_substring_regex(pieces, r"^[ \n][\pL\pN\pP]+$").to_numpy(
            False
        )
        words = Texts.of(pieces.filter(is_word))
        chunks = Texts(
            words.data, np.append(words.offsets[:-1:PIECES_PER_BATCH], len(words.data))
        )
        ids = np.fromiter(
            chain.from_iterable(map(tokenize, chunks.strings().to_pylist())), np.int32
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(byte_lengths[ids]), words.offsets
        )
        ids_by_word = pa.ListArray.from_arrays(token_offsets, ids)
        encoded = pa.concat_arrays(
            [make_batch_encoder(tokenize)(pieces.filter(~is_word)), ids_by_word]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    return CachedEncoder(encode_pieces)
