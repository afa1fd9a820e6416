"""Test repeated substring removal against a brute-force count of every sliding window."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.anchors import split_at_anchors
from tillwatch.llm.arrays import Texts
from tillwatch.llm.queries import suffix_array_dedup
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.suffix_index import TieredSuffixIndex


def reference_repeat_masks(contents: list[bytes], window: int) -> list[bytearray]:
    starts = [range(len(content) - window + 1) for content in contents]
    counts = Counter(
        hash(c[i : i + window])
        for c, doc_starts in zip(contents, starts)
        for i in doc_starts
    )
    masks = [bytearray(len(content)) for content in contents]
    for content, doc_starts, mask in zip(contents, starts, masks):
        for i in doc_starts:
            if counts[hash(content[i : i + window])] > 1:
                mask[i : i + window] = b"\1" * window
    return masks


def assert_repeats_match_reference(spark, texts, ids=None, window=400, **limits):
    contents = [(text or "").encode() for text in texts]
    expected = []
    masks = reference_repeat_masks(contents, window)
    for doc_id, content, mask in zip(ids or range(len(texts)), contents, masks):
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(content, mask) if not is_repeat
        )
        expected.append((doc_id, "clash", len(content), sum(mask), kept_bytes, spans))
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "digest", "row", "spans", "kept"
    )
    result_df = remove_repeats(docs, window, **limits)
    columns = ["doc_id", "digest", "n_bytes", "n_removed", "kept", "removed"]
    assert_same_rows(result_df.select(columns), expected)


def assert_passages_match_reference(spark, texts, ids=None, size=51, **limits):
    words = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    expected = []
    windows = [
        list(zip(*([word[0] for word in doc_words[i:]] for i in range(size))))
        for doc_words in words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, doc_words, doc_windows in zip(ids or range(len(texts)), words, windows):
        mask = bytearray(len(doc_words))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + size] = b"\1" * size
        runs = [run.span() for run in re.finditer(b"\1+", mask)]
        spans = [
            (doc_words[start].start(), doc_words[end - 1].end()) for start, end in runs
        ]
        expected.append((doc_id, sum(mask), spans))
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "coded_spans", "passages"
    )
    result_df = remove_repeats(docs, passage_words=size, **limits)
    assert_same_rows(
        result_df.select("doc_id", "n_passage_words", "passages"), expected
    )


@given(
    texts=st.lists(st.text("ab\0", max_size=60)),
    anchor=st.integers(1, 9),
    slack=st.integers(0, 9),
    batch=st.integers(1, 9),
)
def test_index_finds_all_repeats_for_any_batch_size(texts, anchor, slack, batch):
    contents = [text.encode() for text in texts]
    window = anchor + slack
    pieces = split_at_anchors(Texts.of(contents), window, anchor)
    index = TieredSuffixIndex(window, anchor)
    spans = list(zip(pieces.owners, pieces.starts, pieces.starts + pieces.periodic))
    novel_windows = []
    for n_batches, offset in enumerate(range(0, len(pieces.keys), batch), start=1):
        owners, _, starts, lengths, leads, _ = (
            v[offset : offset + batch] for v in vars(pieces).values()
        )
        chunks = [
            contents[n][start:][:length]
            for n, start, length in zip(owners, starts, lengths)
        ]
        repeats, novel = index.add(Texts.of(chunks), leads, owners, starts)
        spans += [
            span
            for repeat_spans in repeats
            for span in zip(*vars(repeat_spans).values())
        ]
        for n, start, stop in zip(*vars(novel).values()):
            novel_windows += [
                chunks[n][i:][:window] for i in range(start, stop - window + 1)
            ]
        assert sum(index.levels) == n_batches
        assert len(index.levels) == n_batches.bit_count()

    masks = [bytearray(len(content)) for content in contents]
    for owner, start, stop in spans:
        masks[owner][start:stop] = b"\1" * int(stop - start)
    assert masks == reference_repeat_masks(contents, window)
    distinct_windows = {
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    }
    assert sorted(novel_windows) == sorted(distinct_windows)


@pytest.mark.parametrize("anchor_pieces", [10_000, 6], ids=["whole", "salted"])
def test_removes_frequent_passages_in_varied_contexts(spark, anchor_pieces):
    rng = random.Random(0)

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(80)))

    passages = [generate_text(n, n_words) for n, n_words in enumerate((4, 6, 20))]
    texts = [make_noise() + rng.choice(passages) + make_noise() for _ in range(150)]
    assert_repeats_match_reference(
        spark, texts, window=48, anchor_pieces=anchor_pieces, task_pieces=100
    )


def test_handles_boundary_lengths_and_edge_case_rows(spark):
    first, second, long_text = (generate_text(n, 50_000) for n in range(3))
    texts = [
        f"<{first[:399]}>",
        f"[{first[:399]}]",
        f"<{second[:400]}>",
        f"[{second[:400]}]",
    ]
    texts += [second[1000:1200], second[1200:1400], second[1000:1400]]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 100_000,
        long_text + long_text[5000:5500],
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), None, None, 99, 99, 99, 99]
    texts += [
        first[2000:2500],
        first[3000:3500],
        *[first[4000:4500]] * 3,
        first[5000:5500],
    ]
    assert_repeats_match_reference(spark, texts, ids)


@pytest.mark.parametrize("anchor_pieces", [10_000, 6], ids=["whole", "salted"])
def test_passages_match_brute_force_ngram_counts(spark, anchor_pieces):
    rng = random.Random(0)

    def make_noise() -> str:
        return "".join(rng.choices(["a ", "b\n", "é\t ", "c"], k=rng.randrange(20)))

    passages = [generate_text(n, n_words) for n, n_words in enumerate((5, 7, 20))]
    texts = [
        make_noise() + rng.choice(passages) + " " + make_noise() for _ in range(150)
    ]
    assert_passages_match_reference(
        spark, texts, size=9, anchor_pieces=anchor_pieces, task_pieces=100
    )


def test_finds_passages_in_edge_case_rows(spark):
    repeated = generate_text("twice", 51)
    duplicate = generate_text("copied", 60)
    texts = [
        "x " * 51,
        "y " * 52,
        "a b " * 5000,
        f"{repeated} and {repeated}",
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), None, None, 99, 99, 99]
    texts += [
        repeated,
        generate_text("one", 60),
        duplicate,
        duplicate,
        generate_text("other", 60),
    ]
    assert_passages_match_reference(spark, texts, ids)
    assert_passages_match_reference(spark, [])


def test_removal_inside_multibyte_character_leaves_valid_text(spark):
    result_df = remove_repeats(
        make_documents(spark, ["1é shared é1", "2© shared è2"]), min_bytes=8
    )
    assert collect_by_key(result_df, "kept_text", "kept") == {
        "11": b"1\xc3\xa91",
        "22": b"2\xc2\xa82",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_suffix_array_dedup_returns_remaining_text_and_digest(spark, tmp_path):
    long_text = generate_text("long", 200)[:400]
    short_text = generate_text("short", 200)[:399]
    texts = [
        f"<{long_text}é>",
        f"[{long_text}è]",
        f"<{short_text}>",
        f"[{short_text}]",
        None,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    remaining = [
        (b"<\xa9>", "<>"),
        (b"[\xa8]", "[]"),
        *((t.encode(), t) for t in (*texts[2:4], "")),
    ]
    counts = [(404, 401, 1), (404, 401, 1), (401, 0, 0), (401, 0, 0), (0, 0, 0)]
    expected = [
        (n, *counts[n], sha256(b).hexdigest(), text)
        for n, (b, text) in enumerate(remaining)
    ]
    # The brackets make each text's first and last words unique.
    shared_words = [
        list(re.finditer(rb"\S+", text.encode()))[1:-1] for text in texts[:4]
    ]
    passages = [
        *(
            (len(words), [(words[0].start(), words[-1].end())])
            for words in shared_words
        ),
        (0, []),
    ]
    result_df = suffix_array_dedup(spark, str(tmp_path))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    assert result_df.columns == [*columns, "n_passage_words", "passages"]
    assert_same_rows(
        result_df,
        [
            row + passage_fields
            for row, passage_fields in zip(expected, passages, strict=True)
        ],
    )


def test_reports_passage_over_fifty_words_below_removal_threshold(spark, tmp_path):
    over_limit = " ".join(f"a{n}" for n in range(51))
    at_limit = " ".join(f"b{n}" for n in range(50))
    wrapped = over_limit.replace(" ", "\r\n")
    texts = [
        f"é {over_limit} one",
        f"{wrapped} two",
        f"three {at_limit} four",
        f"five {at_limit} six",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = suffix_array_dedup(spark, str(tmp_path))
    assert collect_by_key(
        result_df, "text", "n_removed", "n_passage_words", "passages"
    ) == {
        texts[0]: (0, 51, [(3, 3 + len(over_limit))]),
        texts[1]: (0, 51, [(0, len(wrapped))]),
        texts[2]: (0, 0, []),
        texts[3]: (0, 0, []),
    }
