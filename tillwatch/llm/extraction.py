"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node is classified as *boilerplate*, *content*, or a *wrapper* around the element containing
all content. Parent-child potentials add context, so a short paragraph can be kept because it is in
an article, and a long one dropped because it is in a comment thread.
"""

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import Texts, lengths_to_offsets, offsets_to_parent_indices
from tillwatch.llm.dom import parse
from tillwatch.llm.dom_features import NUM_LINK_TYPES, extract_node_features
from tillwatch.llm.tasks import (
    bounded_sample,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from tillwatch.llm.tree_model import TreeModel

STATES = BOILERPLATE, WRAPPER, CONTENT = range(3)
# Blocks below this probability are always dropped, so a boilerplate-only page yields no text.
MIN_RELATIVE_PROBABILITY = 0.15


def fit_content_model(
    labelled_pages: DataFrame,
    sample_size: int = 1000,
    penalty: float = 0.5,
    steps: int = 150,
) -> TreeModel:
    """Fit the content model on a hash-based sample of at most ``sample_size`` pages.

    Each row holds a page's ``html`` and its main ``text``, one block per line. Rows with a null in
    either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    sample = bounded_sample(labelled_pages.select("html", "text").dropna(), sample_size)
    if not sample:
        raise ValueError("There are no labelled pages to learn from")
    pages = [parse(row.html) for row in sample]
    content_lines = [set(row.text.split("\n")) - {""} for row in sample]
    trees = extract_node_features(pages)
    is_content = [
        node.text in lines for page, lines in zip(pages, content_lines) for node in page
    ]

    offsets = lengths_to_offsets([len(page) for page in pages])
    content_counts = trees.sum_below(np.array(is_content))
    roots = offsets[offsets_to_parent_indices(offsets)]
    has_all_content = (
        (content_counts == content_counts[roots])
        & (trees.depths > 0)
        & (trees.kinds == 0)
    )
    is_wrapper = np.bincount(trees.parents, has_all_content, len(content_counts)) > 0
    labels = np.select(
        [content_counts == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT
    )
    return TreeModel.fit(trees, labels, len(STATES), NUM_LINK_TYPES, penalty, steps)


def predict_main_texts(
    model: TreeModel, pages: list[str], threshold: float = 0.5
) -> list[str]:
    """Return the main text of each page, one content block per line.

    A block is kept if its probability is at least ``threshold`` times the page's maximum. The
    relative cutoff avoids dropping everything when probability is split across candidate articles.
    """
    trees = [parse(page) for page in pages]
    marginals, _, _ = model.infer(extract_node_features(trees))
    content_probs = iter(marginals[:, CONTENT].tolist())
    texts = []
    for nodes in trees:
        blocks = [
            (prob, node.text) for node, prob in zip(nodes, content_probs) if node.text
        ]
        cutoff = max(threshold * max(blocks, default=[0])[0], MIN_RELATIVE_PROBABILITY)
        texts.append("\n".join(text for prob, text in blocks if prob >= cutoff))
    return texts


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add the main ``text`` and its ``n_chars`` from ``html``, replacing any columns of those names.

    Pages are parsed in full regardless of length or depth, and malformed markup is parsed on a
    best-effort basis. Null, empty and content-free pages yield an empty string. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output.
    """

    def extract_batch(batch: Texts) -> list:
        texts = predict_main_texts(model, batch.strings().to_pylist(), threshold)
        return [texts, list(map(len, texts))]

    extract_udf = make_text_udf(
        pages.sparkSession, extract_batch, "text string, n_chars long"
    )
    return with_struct_fields(pages, extract_udf(sanitise_text("html")))
