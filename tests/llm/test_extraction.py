"""Test HTML parsing, exact marginal inference and text extraction from unseen synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import generate_text, table, with_conflicting_columns
from tillwatch.llm.dom import parse
from tillwatch.llm.dom_features import extract_node_features
from tillwatch.llm.extraction import extract_main_text, fit_content_model
from tillwatch.llm.tree_model import TreeModel, Trees

LABELLED_PAGES_SCHEMA = "html string, text string"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e", ["a bc d e"]),
        ("a<br>\n<br/>b<br>c", ["a", "b c"]),
        ("<p><b>one<br><P>two</p>three", ["one", "two", "three"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&nosuch;", ["<p> &amp; éé &nosuch;"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ('<a href="x>y" title=\'"\'>1 < 2</a>', ["1 < 2"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button><p>d</button>',
            ["b"],
        ),
        ("<svg><path/><text>a</text></svg>b<svg/>c<script>never closed", ["bc"]),
        ("a</div></p>b<div", ["a", "b"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


MARKUP = '<p> </p> <div> </div> <li> <td> <tr> <h1> </h2> <a\thref> </a> <b> </b> <svg> < > " = x'


@given(st.lists(st.sampled_from(MARKUP.split(" ")) | st.text(max_size=3)).map("".join))
def test_arbitrary_markup_parses_to_tree_with_finite_features(html):
    nodes = parse(html)
    assert all(0 <= node.parent < i for i, node in enumerate(nodes) if i)
    assert np.isfinite(extract_node_features([nodes, nodes]).features).all()


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 2, 2, 5, 5])
    depths = np.array([0, 1, 1, 2, 2, 0, 1])
    kinds = np.array([0, 1, 0, 1, 0, 0, 1])
    trees = Trees(parents, depths, kinds, rng.normal(size=(7, 4)))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    weights, nodes = np.zeros((7, 3)), np.arange(7)
    for states in map(np.array, product(range(3), repeat=7)):
        node_scores = (trees.features @ model.node_weights)[nodes, states]
        edge_scores = model.link_weights[kinds, states[parents], states] * (depths > 0)
        weights[nodes, states] += np.exp(node_scores.sum() + edge_scores.sum())
    marginals, _, log_partition = model.infer(trees)
    assert marginals == pytest.approx(weights / weights[0].sum())
    assert log_partition == pytest.approx(np.log(weights[0].sum()))


def page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text() -> str:
        return " ".join(generate_text(rng.random(), rng.choice([1, 8, 50])).split())

    lines = [random_text() for _ in range(1 + (paragraphs or rng.randint(1, 6)))]
    advert = f'<div class="advert">{random_text()}</div>'
    body = "".join(
        f"<p>{line}</p>" + advert * (rng.random() < 0.2) for line in lines[1:]
    )
    tag = rng.choice(["article", "div"])
    comments = "".join(
        f"<div><p>{random_text()}</p></div>" for _ in range(rng.randint(0, 5))
    )
    parts = [
        f'<div><a href="/">{random_text()}</a> <a href="/a">{random_text()}</a></div>',
        f"<{tag}><h1>{lines[0]}</h1>{body}</{tag}>",
        f'<section id="comments">{comments}</section>',
        f"<aside><p>{random_text()}</p></aside>",
    ]
    rng.shuffle(parts)
    return f"<div>{''.join(parts)}</div><footer>{random_text()}</footer>", "\n".join(
        lines
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    training_pages = [*map(page, range(120)), (None, "a"), ("<p>a", None), ("", "")]
    model = fit_content_model(table(spark, training_pages, LABELLED_PAGES_SCHEMA))
    deep_html, deep_text = page(-1)
    pages = [*map(page, range(200, 240)), page(200), page(0, paragraphs=10_000)]
    pages += [(None, ""), ("", ""), ("<nav><a href=/>home</a></nav>", "")]
    pages += [(deep_html + "<div>" * 5000, deep_text)]
    pages_df = with_conflicting_columns(
        table(spark, pages, LABELLED_PAGES_SCHEMA), "text", "n_chars"
    )
    assert_same_rows(
        extract_main_text(pages_df, model), [(*row, len(row[1])) for row in pages]
    )
    assert extract_main_text(table(spark, [], "html string"), model).collect() == []


def test_drops_comments_marked_up_as_nested_articles(spark):
    def make_nested_page(seed: int) -> tuple[str, str]:
        title, *texts = (
            " ".join(generate_text((seed, n), 20).split()) for n in range(3 + seed % 4)
        )
        *leading, last = (f"<p>{text}</p>" for text in texts)
        # A nested article that holds all the content is the main body and must be kept.
        if seed % 3 == 0:
            body = f"<section><article>{''.join(leading)}{last}</article></section>"
            lines = texts
        else:
            body = f"{''.join(leading)}<section><article>{last}</article></section>"
            lines = texts[:-1]
        return f"<article><h1>{title}</h1>{body}</article>", "\n".join([title, *lines])

    model = fit_content_model(
        table(spark, map(make_nested_page, range(60)), LABELLED_PAGES_SCHEMA)
    )
    unseen_pages = [make_nested_page(seed) for seed in range(100, 112)]
    extracted_df = extract_main_text(
        table(spark, unseen_pages, LABELLED_PAGES_SCHEMA), model
    )
    assert_same_rows(extracted_df.drop("n_chars"), unseen_pages)


def test_fit_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(table(spark, [], LABELLED_PAGES_SCHEMA))
