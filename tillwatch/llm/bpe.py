"""Byte-pair encode and decode DataFrames with the streaming encoder and decoder in ``transducer``.

Results match the tokenizers library without added special tokens, truncation or padding. All three
functions treat a null text or list as empty and process texts of any length in full. Rows are
processed independently, so duplicates are preserved and empty input gives empty output. Output
columns overwrite existing columns with the same names.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.arrays import Texts
from tillwatch.llm.pieces import CachedEncoder, make_batch_encoder, read_tokenizer
from tillwatch.llm.tasks import (
    make_arrow_udf,
    kept_between_tasks,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from tillwatch.llm.transducer import StreamingDecoder, StreamingEncoder, Vocabulary

DECODE_BATCH_SIZE = 4096


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and the token count ``n_tokens``."""
    spec = read_tokenizer(tokenizer)
    schema = "token_ids array<int>, n_tokens long"
    encode_udf = make_text_udf(
        documents.sparkSession, lambda texts: _encode(spec, texts), schema
    )
    return with_struct_fields(documents, encode_udf(sanitise_text()))


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens and skipping unknown ids."""
    spec = read_tokenizer(tokenizer)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: _decode(spec, ids), "string"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids").cast("array<long>")))


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass to show each text as the model will receive it."""
    spec = read_tokenizer(tokenizer)

    def encode_and_decode(texts: Texts) -> list:
        ids, counts = _encode(spec, texts)
        return [ids, counts, _decode(spec, ids)]

    schema = "token_ids array<int>, n_tokens long, decoded string"
    round_trip_udf = make_text_udf(documents.sparkSession, encode_and_decode, schema)
    return with_struct_fields(documents, round_trip_udf(sanitise_text()))


def _encode(spec: str, texts: Texts) -> list:
    ids, offsets = _build_cached_encoder(spec)(texts)
    return [pa.ListArray.from_arrays(offsets, ids), np.diff(offsets)]


def _decode(spec: str, id_lists: pa.Array) -> pa.Array:
    decoder = StreamingDecoder(_vocabulary(spec))

    def decode_row(ids: pa.Array | None) -> str:
        starts = range(0, len(ids or ()), DECODE_BATCH_SIZE)
        chunks = (
            ids[start : start + DECODE_BATCH_SIZE].to_numpy(zero_copy_only=False)
            for start in starts
        )
        return (
            "".join(decoder.feed(chunk.tolist()) for chunk in chunks) + decoder.close()
        )

    return pa.array([decode_row(row.values) for row in id_lists], pa.string())


@kept_between_tasks
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


@kept_between_tasks
def _build_cached_encoder(spec: str) -> CachedEncoder:
    """Build a cached encoder. Caching is safe because the encoder resets after each word."""
    encoder = StreamingEncoder(_vocabulary(spec))
    return CachedEncoder(
        make_batch_encoder(lambda piece: encoder.feed(piece) + encoder.close())
    )
