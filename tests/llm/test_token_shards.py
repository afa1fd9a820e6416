"""Tests for lossless grammar compression and for token shards matching the tokenizer's output."""

import json
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import pieces
from tillwatch.llm.arrays import Texts
from tillwatch.llm.grammar import Grammar, compress
from tillwatch.llm.queries import BYTE_TOKENIZER, grammar_token_shards
from tillwatch.llm.token_shards import read_token_shards, write_token_shards


@given(st.lists(st.sampled_from([0, 1, 1, 7, 70_000]), max_size=300), st.data())
def test_expand_round_trips_any_slice(ids, data):
    grammar = Grammar.from_bytes(*compress(np.array(ids, int), min_uses=2).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand(0, len(grammar)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_nested_rules_have_consistent_lengths():
    grammar = compress(np.tile([5, 6, 7, 8], 4096))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 50
    lengths = [1] * len(grammar.alphabet) + grammar.rule_lengths.tolist()
    assert [
        lengths[a] + lengths[b] for a, b in grammar.rules
    ] == grammar.rule_lengths.tolist()


def test_compress_prefers_more_frequent_overlapping_pair():
    grammar = compress(
        np.array([id_ for n in range(9) for id_ in (n < 6, 2, 3, 10 + n)])
    )
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]


def test_grammar_supports_symbols_beyond_uint16_range():
    ids = np.tile(np.random.default_rng(0).permutation(60_000), 6)
    grammar = Grammar.from_bytes(*compress(ids).to_bytes())
    assert grammar.sequence.itemsize == 4
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("slots", [1, 200, 10_000])
def test_caching_and_eviction_preserve_token_ids(slots):
    encoder = pieces.CachedEncoder(
        pieces.make_batch_encoder(lambda piece: list(piece.encode())), slots
    )
    for seed in range(30):
        text = f"{generate_text(seed, 30)} {'a' * 22}{seed} b" + "\0" * seed
        assert encoder(Texts.of([text]))[0].tolist() == list(text.encode())


def test_rejects_tokenizer_without_whitespace_splitting(tmp_path):
    spec = json.loads(pieces.read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "joining.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="splits at white space"):
        pieces.read_tokenizer(str(tmp_path / "joining.json"))


def test_token_shards_round_trip_documents_and_spans(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
        *(generate_text(n, 80) for n in range(60)),
    ]
    rows = [(None, "no id"), (-1, "a"), (-1, "b"), (-1, "b"), *enumerate(texts)]
    doc_ids, texts = zip(*reversed(rows))
    source_df = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "part", "offset", "ids"
    )
    write_token_shards(source_df, str(tmp_path), BYTE_TOKENIZER, shard_tokens=1000)

    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    corpus = b""
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        expected.append((doc_id, len(corpus) // 4, len(token_ids), token_ids.tobytes()))
        corpus += token_ids.tobytes()
    assert_same_rows(read_token_shards(spark, str(tmp_path)), expected)
    end = len(corpus) // 4
    for span in (range(5, 6), range(end - 9000, end - 700), range(end, end + 5)):
        span_rows = read_token_shards(spark, str(tmp_path), span).collect()
        content = b"".join(
            row.ids for row in sorted(span_rows, key=lambda row: row.start)
        )
        assert content == corpus[4 * span.start : 4 * span.stop]


@pytest.mark.parametrize("texts", [[], [None]], ids=["empty", "null"])
def test_handles_empty_corpus_and_null_document(spark, tmp_path, texts):
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(0, 0, 1, zlib.crc32(bytes(4)))] * len(texts)
    assert grammar_token_shards(spark, str(tmp_path)).collect() == expected
