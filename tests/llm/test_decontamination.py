"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import SEED_MASKS, MIN_MATCHES, WINDOW, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlaps(text: str, items: list[str]) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    overlaps = []
    for item_id, item_words in enumerate(
        re.findall(r"\w+", item.lower()) for item in items
    ):
        covered = bytearray(len(words))
        for shift in range(-len(item_words), len(words)):
            positions = range(max(shift, 0), min(shift + len(item_words), len(words)))
            matches = [i for i in positions if words[i] == item_words[i - shift]]
            for first, last in zip(matches, matches[MIN_MATCHES - 1 :]):
                if last - first < WINDOW:
                    covered[first : last + 1] = b"\1" * (last + 1 - first)
        overlaps += [
            (item_id, run.start(), len(run[0])) for run in re.finditer(b"\1+", covered)
        ]
    return overlaps


def test_seed_masks_tolerate_all_allowed_substitutions():
    seed_positions = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for replaced in combinations(range(WINDOW), WINDOW - MIN_MATCHES):
        assert any(positions.isdisjoint(replaced) for positions in seed_positions)


@pytest.mark.parametrize("block_bytes", [10**6, 700], ids=["one block", "several"])
def test_overlaps_match_brute_force_search(spark, block_bytes):
    rng = random.Random(0)
    items = [generate_text(n, 14 + 5 * n) for n in range(8)]
    texts = []
    for n in range(120):
        edited_items = (
            replace_words(item, *rng.sample(range(50), n % 20))
            for item in rng.sample(items, n % 3)
        )
        texts.append(
            " ".join(
                [generate_text(-n, n % 7), *edited_items, generate_text(n / 2, n % 5)]
            )
        )
    benchmark_df = table(spark, [*enumerate(items), (0, items[0])], BENCHMARK_SCHEMA)
    result_df = find_overlaps(make_documents(spark, texts), benchmark_df, block_bytes)
    expected = [reference_overlaps(text, items) for text in texts]
    assert 40 < sum(map(bool, expected)) < 80
    assert collect_by_key(result_df, "doc_id", "overlaps", "contaminated") == {
        n: (overlaps, bool(overlaps)) for n, overlaps in enumerate(expected)
    }


def test_handles_edge_case_rows_and_short_items(spark):
    item = generate_text("item", 30)
    eight_words = "one two three four five six seven éight"
    items = [
        (None, item),
        (1, eight_words),
        (2, "far too short"),
        (3, None),
        (4, ""),
        (5, "la " * 20),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "far too short",
        replace_words(eight_words, 2),
        item[: len(item) // 4],
    ]
    contaminated = [item, item, f"{generate_text('long', 200_000)} {item}"]
    contaminated += [eight_words.upper().replace(" ", "—"), "la " * 5000]
    docs = make_documents(
        spark, clean + contaminated, [None] * len(clean + contaminated)
    )
    docs = with_conflicting_columns(docs, "row", "overlaps", "contaminated")
    result_df = find_overlaps(docs, table(spark, items, BENCHMARK_SCHEMA)).select(
        "text", "row", "contaminated"
    )
    assert_same_rows(
        result_df,
        [(text, "clash", text in contaminated) for text in clean + contaminated],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    text = generate_text(0, 40)
    result_df = find_overlaps(
        make_documents(spark, [text]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert result_df.collect() == [(0, text, [], False)]
    assert (
        find_overlaps(
            make_documents(spark, []), table(spark, [(0, text)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
