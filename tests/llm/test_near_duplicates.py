"""Test that MinHash signatures estimate similarity and clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.texts import (
    make_documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import near_duplicates
from tillwatch.llm.arrays import Texts
from tillwatch.llm.components import connected_components
from tillwatch.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillwatch.llm.probminhash import Shingles


def reference_similarity(first: str, second: str, size: int = 5) -> float:
    x, y = (
        Counter(zip(*(text.split()[n:] for n in range(size))))
        for text in (first, second)
    )
    weight_pairs = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def reference_components(n_nodes: int, edges) -> dict[int, int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


@given(st.lists(st.text("abcde", min_size=1).map(" ".join), min_size=2, max_size=2))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = Shingles.of(Texts.of(texts), 1)
    expected = reference_similarity(*texts, size=1)
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.may_reach(expected)[0, 1] == (expected > 0)


@given(st.lists(st.text("abcde", min_size=1).map(" ".join), min_size=3, max_size=3))
def test_distance_satisfies_triangle_inequality(texts):
    shingles = Shingles.of(Texts.of(texts), 1)
    a, b, c = (1 - shingles.similarity(*pair) for pair in combinations(range(3), 2))
    assert abs(a - b) <= c + 1e-12


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a b", "a b b b c"),
        (
            generate_text(0, 900),
            replace_words(generate_text(0, 900), *range(0, 900, 4)),
        ),
    ],
    ids=["weighted", "long"],
)
def test_register_match_rate_estimates_similarity(texts):
    first, second = Shingles.of(Texts.of(texts), 1).signatures(8192)
    assert np.mean(first == second) == pytest.approx(
        reference_similarity(*texts, size=1), abs=0.02
    )
    (unbatched,) = Shingles.of(Texts.of(texts[1:]), 1).signatures(8192)
    assert np.array_equal(unbatched, second)


def test_connected_components_on_chains_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(60, 200), 2) for _ in range(110)),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    components_df = connected_components(
        table(spark, directed_edges, "node long, parent long")
    )
    expected = {
        node: root
        for node, root in reference_components(200, edges).items()
        if node != root
    }
    assert collect_by_key(components_df, "node", "parent") == expected


@pytest.mark.parametrize("tile_load", [100_000, 3000], ids=["calm", "crowded"])
def test_clusters_match_all_pairs_comparison(spark, tile_load):
    rng = random.Random(1)
    texts = [generate_text(n, 150) for n in range(5)]
    for n in range(120):
        positions = rng.sample(range(150), rng.choice([0, 1, 2, 3, 4, 5]))
        texts.append(replace_words(rng.choice(texts), *positions, mark=f"v{n}x"))
    rng.shuffle(texts)
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(texts[a], texts[b]) > 0.8 - 1e-9
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), MatchConfig(tile_load=tile_load)
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == reference_components(
        len(texts), edges
    )


@pytest.fixture
def checked(monkeypatch) -> list[int]:
    """Record the number of tile rows passed to each exact similarity check."""
    row_counts = []
    original_check = near_duplicates._check

    def check_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_check(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_check", check_spy)
    return row_counts


def test_work_scales_linearly_with_group_size(spark, checked):
    similar_texts = [
        replace_words(generate_text("near", 200), n % 200, mark=f"v{n}x")
        for n in range(600)
    ]
    shared_prefix_texts = [
        f"{generate_text('passage', 90)} {generate_text(n, 20)}" for n in range(600)
    ]
    docs = make_documents(
        spark, similar_texts + shared_prefix_texts + [generate_text("copy", 50)] * 600
    )
    clusters = collect_by_key(
        cluster_near_duplicates(docs, MatchConfig(tile_load=20_000)),
        "doc_id",
        "class_id",
    )
    assert clusters == dict(enumerate([0] * 600 + [*range(600, 1200)] + [1200] * 600))
    assert sum(checked) < 8 * 600


def test_similar_large_clusters_stay_separate_without_all_pairs_comparison(
    spark, checked
):
    first = generate_text("form", 400)
    second = replace_words(first, *range(0, 400, 20))
    assert 0.55 < reference_similarity(first, second) < 0.65
    texts = [
        replace_words(text, n, mark=f"v{n}x")
        for text in (first, second)
        for n in range(400)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), MatchConfig(tile_load=10_000)
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == dict(
        enumerate([0] * 400 + [400] * 400)
    )
    assert sum(checked) < 8 * 800


def test_single_edge_merges_large_clusters(spark, checked):
    def make_text(start: int, doc_id: int) -> str:
        return " ".join([*(f"w{n}" for n in range(start, start + 100)), f"end{doc_id}"])

    # Texts match when offset by nine words but not by eighteen, so 9 and 18 are the only bridge.
    starts = [0] * 30 + [27] * 30 + [9, 18]
    texts = [make_text(start, doc_id) for doc_id, start in enumerate(starts)]
    config = MatchConfig(shingle_words=1, bands=1, band_registers=1, tile_load=2000)
    assert len(set(Shingles.of(Texts.of(texts), 1).signatures(1).ravel())) == 1
    clusters_df = cluster_near_duplicates(make_documents(spark, texts), config)
    assert collect_by_key(clusters_df, "doc_id", "class_id") == dict.fromkeys(
        range(len(texts)), 0
    )
    assert len(checked) == 2


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    at_threshold = " ".join("abcdefghijklm")
    rows = [
        (1, None, True),
        (2, "", True),
        (3, "", True),
        (4, "two words", True),
        (5, " two\nwords", False),
        (6, "words two", True),
        (7, long_text, True),
        (8, replace_words(long_text, 5, 70_000), False),
        (9, at_threshold, True),
        (9, at_threshold, False),
        (10, replace_words(at_threshold, 12), False),
        (11, "one id", False),
        (11, "two texts", True),
        (None, "two words", True),
    ]
    ids, texts, _ = zip(*rows)
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "class_id", "row", "place"
    )
    expected = [
        (doc_id, text, *["clash"] * 3) for doc_id, text, is_kept in rows if is_kept
    ]
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
