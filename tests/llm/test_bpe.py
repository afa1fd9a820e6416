"""Test that the streaming encoder and decoder match the tokenizers library for any chunking."""

import random
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import bpe, transducer
from tillwatch.llm.arrays import Texts
from tillwatch.llm.pieces import CachedEncoder, make_batch_encoder, read_tokenizer
from tillwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillwatch.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    compute_required_lookahead,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *"asAΣİ1'.= \n\u00a0\u2003\u0301\u0338\u1100\u1161\u11a8🎉",
    "'ll",
    "<|endoftext|>",
]


@cache
def both(name: str):
    return Vocabulary(read_tokenizer(name)), load_reference_tokenizer(name)


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 2
    with pytest.raises(ValueError, match="used before"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


@parametrize_tokenizers
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_piecewise_encoding_matches_whole_text_encoding(name, text):
    vocabulary, reference = both(name)
    encoder = StreamingEncoder(vocabulary)
    cached_encoder = CachedEncoder(
        make_batch_encoder(lambda piece: encoder.feed(piece) + encoder.close())
    )
    assert (
        cached_encoder(Texts.of([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@parametrize_tokenizers
@pytest.mark.parametrize("alphabet", [FRAGMENTS, "a", "etaoinsh", "-=.!", "清酒é", " "])
def test_encodes_long_stream_in_bounded_memory(monkeypatch, name, alphabet):
    monkeypatch.setattr(transducer, "READ_CHARS", 128)
    (vocabulary, reference), rng = both(name), random.Random(0)
    text = "".join(rng.choices(alphabet, k=20_000))
    encoder, ids = StreamingEncoder(vocabulary), []
    for offset in range(0, len(text), 37):
        ids += encoder.feed(text[offset : offset + 37])
        assert encoder.held <= 2 * 128 + 2 * vocabulary.lookahead
    assert ids + encoder.close() == reference.encode(text, add_special_tokens=False).ids


@parametrize_tokenizers
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)))
def test_streaming_decode_matches_batch_decode(name, ids):
    vocabulary, reference = both(name)
    decoder = StreamingDecoder(vocabulary)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.close()
    assert text == reference.decode(ids, skip_special_tokens=False)


@parametrize_tokenizers
def test_dataframe_encode_and_decode_match_reference(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        generate_text("long", 100_000),
        "z" * 30_000,
    ]
    reference, expected = both(name)[1], []
    for text in texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                None,
                text,
                ids,
                len(ids),
                reference.decode(ids, skip_special_tokens=False),
            )
        )
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "token_ids", "n_tokens"
    )
    assert_same_rows(bpe.round_trip(docs, name), expected)
    assert_same_rows(bpe.decode(bpe.encode(docs, name), name), expected)
    assert bpe.round_trip(make_documents(spark, []), name).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = table(
        spark, [(None,), ([],), ([None, 64, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, BYTE_TOKENIZER).collect()] == [
        "",
        "",
        "a",
    ]
