"""Test text statistics against a reference, and both quality models on unseen documents."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_by_key
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.arrays import Texts
from tillwatch.llm.discriminant import Discriminant, class_moments, score_quality
from tillwatch.llm.isolation_forest import Forest, apply_quality_rules
from tillwatch.llm.statistics import count_texts

LABELS_SCHEMA = "doc_id long, quality int"
BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def counted(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(["a ", "a\n", "é#" * 5, "\r"])).map("".join)
    )
)
def test_statistics_match_reference(texts):
    assert list(zip(*count_texts(Texts.of(texts))[:5])) == list(map(counted, texts))


def test_base_rules_handle_edge_case_rows_without_labels(spark):
    repeated_prefix = "a b c d e a b c d e "
    boundary_texts = [" ".join(map(str, range(n))) for n in (9, 10, 39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts[:2],
        repeated_prefix + boundary_texts[2],
        repeated_prefix + boundary_texts[3],
    ]
    texts += ["a " * 9, "a " * 9, generate_text("long", 200_000)]
    ids = [None, 1] * 8 + [2]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "n_words", "kept", "quality"
    )
    result_df = apply_quality_rules(
        docs, table(spark, [(None, 0), (1, None)], LABELS_SCHEMA)
    )
    passing = {boundary_texts[1], repeated_prefix + boundary_texts[3], texts[-1]}
    expected = [
        (n, *counted(t), t not in passing, t in passing) for n, t in zip(ids, texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", *BASE_STAT_COLUMNS, "base_failed", "kept"), expected
    )


def test_anomaly_score_increases_with_distance():
    sample = np.column_stack(
        [np.random.default_rng(0).normal(size=(999, 2)), np.zeros(999)]
    )
    points = np.array([[0, 0, 0], [2, 0, 0], [0, 0, 5], [0, 0, 50]], float)
    scores = Forest.grow(sample, trees=50, tree_rows=128, seed=0).scores(points)
    assert (np.diff(scores) > 0).all()
    assert scores[0] < 0.5 < 0.85 < scores[-1] < 1


def test_discriminant_matches_bayes_rule_on_two_gaussians(spark):
    rng = np.random.default_rng(0)
    classes = [rng.normal(1, 3, (40, 3)), rng.normal(0, 1, (160, 3))]
    rows = [
        (label, row.tolist())
        for label, samples in enumerate(classes)
        for row in samples
    ]
    moments = class_moments(table(spark, rows, "quality int, features array<double>"))
    points, weights = rng.normal(0, 2, (20, 3)), []
    for samples in classes:
        covariance = np.cov(samples.T, bias=True)
        centered = points - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        weights += [
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        ]
    scores = Discriminant.fit(moments, pooling=0, shrinkage=0).scores(points)
    assert scores == pytest.approx(weights[1] / sum(weights), abs=1e-3)


def test_both_models_reject_unseen_low_quality_text(spark):
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: t.replace(" ", "$$$ "),
    ]
    texts = [
        (
            generate_text(n, 60 + n)
            if n % 5
            else corruptions[n % 3](generate_text(n, 60 + n))
        )
        for n in range(400)
    ]
    labels_df = table(
        spark, [(n, int(n % 5 > 0)) for n in range(0, 400, 2)], LABELS_SCHEMA
    )
    expected = {n: n % 5 > 0 for n in range(400)}
    docs = make_documents(spark, texts)
    assert (
        collect_by_key(apply_quality_rules(docs, labels_df), "doc_id", "kept")
        == expected
    )
    assert (
        collect_by_key(score_quality(docs, labels_df), "doc_id", "predicted")
        == expected
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(3, 1), (3, 1), (None, 0), (4, None)], 2 / 3),
        ([(3, 0), (4, 1)], None),
    ],
)
def test_scores_edge_case_rows_with_few_labels(spark, labels, score):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 200_000), "x", "x"]
    docs = make_documents(spark, texts, [*range(len(texts) - 2), None, None])
    docs = with_conflicting_columns(docs, "score", "features", "quality")
    scores = [
        row.score
        for row in score_quality(docs, table(spark, labels, LABELS_SCHEMA)).collect()
    ]
    assert len(scores) == len(texts)
    assert all(0 <= value <= 1 for value in scores)
    assert score is None or scores == pytest.approx([score] * len(texts))


@pytest.mark.parametrize("operator", [apply_quality_rules, score_quality])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(make_documents(spark, []), table(spark, [], LABELS_SCHEMA)).collect()
        == []
    )


def test_accuracy_on_sample_dataset(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    qda_df = queries.quadratic_discriminant_quality(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    assert (
        np.mean([r.predicted == r.quality for r in qda_df.filter("held_out").collect()])
        > 0.95
    )
    forest_df = queries.isolation_forest_rules(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    assert (
        np.mean(
            [r.kept == r.quality for r in forest_df.filter("NOT base_failed").collect()]
        )
        > 0.97
    )
