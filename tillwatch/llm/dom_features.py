"""DOM node features for the content model, derived from tags, attributes, text and tree position."""

import re
from functools import lru_cache

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tillwatch.llm.dom import HEADING_TAGS, Node
from tillwatch.llm.tree_model import Trees

# Tags grouped by role. Unlisted block tags default to the first group, "container".
TAG_GROUPS = {
    "container": "div",
    "section": "section",
    "article": "article",
    "main": "main",
    "root": "#root",
    "text": "#text",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "inset": "blockquote caption figcaption figure pre",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "td th",
    "header": "header",
    "form": "fieldset form search",
    "margin": "address aside dialog footer menu nav",
}
# Common keywords in class, id and role attributes, grouped by the page region they indicate.
NAME_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "heading": "head header headline title",
    "menu": "breadcrumb breadcrumbs crumbs links logo masthead menu nav navbar navigation pager "
    "pagination skip tags toolbar topbar",
    "margin": "aside bottom colophon complementary contentinfo copyright foot footer legal more "
    "popular rail recommended related share sharing side sidebar social teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted "
    "promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus feedback reactions replies reply "
    "respond responses thread",
}
# Boilerplate phrases, matched only in short text blocks.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies?|copyright|newsletter|posted by"
    r"|privacy|read more|related|reply|share|sign (?:in|up)|sponsored|subscribe)\b"
    r"|\b(?:says|wrote):",
    re.IGNORECASE,
)
_BOILERPLATE_CUE_CHARS = 200
_STORY_CHARS = 250
_SITE_HEADER_DEPTH = 8
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_GROUP_IDS = {group: group_id for group_id, group in enumerate(TAG_GROUPS)}
_GROUP_ID_BY_TAG = {
    tag: _TAG_GROUP_IDS[group]
    for group, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
_GROUP_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(NAME_GROUPS.values())
    for word in words.split()
}
_PROSE_GROUP_IDS = [
    _TAG_GROUP_IDS[group]
    for group in ("paragraph", "title", "heading", "inset", "list", "item")
]

# Child-to-parent edges are typed by the child: container, prose element or text node.
NUM_LINK_TYPES = 3


def extract_node_features(pages: list[list[Node]]) -> Trees:
    """Compute features for every node in ``pages``, preserving node order."""
    nodes = [node for page in pages for node in page]
    offsets = lengths_to_offsets([len(page) for page in pages])
    roots = offsets[offsets_to_parent_indices(offsets)]
    raw_features = [
        (
            node.parent,
            node.depth,
            _GROUP_ID_BY_TAG.get(node.tag, 0),
            node.depth and _name_bitmask(node.names),
        )
        + (len(node.text), node.linked, node.controls, *_text_flags(node.text))
        for node in nodes
    ]
    (
        parents,
        depths,
        tags,
        name_bits,
        chars,
        link_chars,
        controls,
        has_cue,
        ends_sentence,
    ) = np.array(raw_features).T
    is_text = tags == _TAG_GROUP_IDS["text"]
    is_prose = np.isin(tags, _PROSE_GROUP_IDS)
    trees = Trees(roots + np.maximum(parents, 0), depths, is_prose + 2 * is_text)
    parents = trees.parents

    is_headline = np.concatenate(list(map(_headline_mask, pages)))
    sibling_groups = roots + np.concatenate(list(map(_first_matching_siblings, pages)))
    is_repeated = np.bincount(sibling_groups)[sibling_groups] > 1
    subtree_chars, subtree_link_chars, n_blocks = map(
        trees.sum_below, (chars, link_chars, is_text)
    )
    has_headline = trees.sum_below(is_headline) > 0
    is_boilerplate = (name_bits >= _GROUP_BIT_BY_WORD["menu"]) | np.isin(
        tags, [_TAG_GROUP_IDS["margin"], _TAG_GROUP_IDS["form"]]
    )
    is_boilerplate |= _comment_mask(trees, tags, has_headline)
    # A page-level wrapper may be named after its sidebar, so do not flag it as boilerplate.
    is_boilerplate &= ~has_headline & (subtree_chars < subtree_chars[roots])
    in_boilerplate = trees.sum_above(is_boilerplate) > 0
    non_link_chars = chars - link_chars
    content_chars = trees.sum_below(non_link_chars * ~in_boilerplate)

    # The story container is the smallest element with the headline and additional text. The densest
    # element is the one with the most text in its direct child paragraphs.
    is_story_candidate = has_headline & (
        content_chars > trees.sum_below(is_headline * content_chars)
    )
    is_story = is_story_candidate & (
        np.bincount(parents, is_story_candidate & (depths > 0), len(nodes)) == 0
    )
    # A story may continue in siblings with the same tag and first name token.
    is_story |= (np.bincount(sibling_groups, is_story)[sibling_groups] > 0) & [
        bool(node.names) for node in nodes
    ]
    prose_chars = np.bincount(
        parents, content_chars * (is_prose | (n_blocks == 1)) * (depths > 0), len(nodes)
    )
    prose_chars *= ~is_prose & (
        (n_blocks > 1) | (content_chars == content_chars[roots])
    )
    max_prose_chars = np.maximum.reduceat(prose_chars, offsets[:-1])[
        offsets_to_parent_indices(offsets)
    ]
    density = prose_chars / np.maximum(max_prose_chars, 1)
    headlines_seen = np.cumsum(is_headline)
    before_headline = (
        has_headline[roots] & (headlines_seen == headlines_seen[roots]) & ~has_headline
    )
    is_repeated_container = (
        is_repeated
        * ~is_prose
        * ~is_text
        * (n_blocks > 1)
        * (tags != _TAG_GROUP_IDS["table"])
    )
    has_content_hint = np.isin(
        tags, [_TAG_GROUP_IDS["article"], _TAG_GROUP_IDS["main"]]
    ) | (name_bits == _GROUP_BIT_BY_WORD["content"])
    has_content_hint &= ~is_boilerplate
    link_density = subtree_link_chars / np.maximum(subtree_chars, 1)
    block_divisor = np.maximum(n_blocks, 1)
    in_story = trees.sum_above(is_story) > 0
    # Require enough text and few links: a heading above a tagline and a menu is likely the site name.
    has_valid_story = (
        trees.sum_below(
            is_story & (content_chars > _STORY_CHARS) & (link_density < 0.2)
        )[roots]
        > 0
    )

    features = np.column_stack(
        [
            np.log1p(subtree_chars) / 5,
            np.log1p(n_blocks) / 2,
            link_density,
            (link_density > 0.9) & ~is_text,
            content_chars / np.maximum(content_chars[roots], 1),
            density,
            trees.sum_below(density == 1) > 0,
            trees.sum_above(density == 1) > 0,
            is_headline,
            has_headline,
            before_headline,
            is_story,
            in_story,
            in_story & has_valid_story,
            ~in_story & ~has_headline & has_headline[roots],
            ~in_story & ~has_headline & has_valid_story,
            trees.sum_above(has_content_hint) > 0,
            (trees.sum_below(has_content_hint)[roots] > 0)
            & (trees.sum_above(has_content_hint) == 0),
            is_boilerplate,
            in_boilerplate,
            is_repeated,
            is_repeated_container,
            np.bincount(parents, is_repeated_container, len(nodes)) > 0,
            np.minimum(trees.sum_below(controls) / block_divisor, 1),
            trees.sum_below(has_cue) / block_divisor,
            trees.sum_below(ends_sentence) / block_divisor,
            trees.sum_below(tags == _TAG_GROUP_IDS["paragraph"]) / block_divisor > 0.5,
            subtree_chars == 0,
        ]
    ).astype(np.float32)
    # Interaction terms let the model weight each feature differently for containers and prose.
    container_features = features * (trees.kinds == 0)[:, None]
    name_groups = (name_bits[:, None] >> np.arange(len(NAME_GROUPS)) & 1).astype(bool)
    tag_groups = tags[:, None] == np.arange(len(TAG_GROUPS))
    return trees.with_features(
        np.hstack([tag_groups, name_groups, features, container_features])
    )


def _comment_mask(
    trees: Trees, tags: np.ndarray, has_headline: np.ndarray
) -> np.ndarray:
    """Flag nested ``article`` elements, the HTML convention for user comments.

    The enclosing article must contain the headline and paragraphs of its own.
    """
    is_article = tags == _TAG_GROUP_IDS["article"]
    is_secondary = is_article & ~has_headline
    is_main_paragraph = (tags == _TAG_GROUP_IDS["paragraph"]) & (
        trees.sum_above(is_secondary) == 0
    )
    is_main_article = (
        is_article & has_headline & (trees.sum_below(is_main_paragraph) > 0)
    )
    return is_secondary & (trees.sum_above(is_main_article) > 0)


@lru_cache(maxsize=4096)
def _name_bitmask(names: str) -> int:
    return sum(
        {
            _GROUP_BIT_BY_WORD.get(word.lower(), 0)
            for word in _NAME_WORD_PATTERN.findall(names)
        }
    )


def _text_flags(text: str) -> tuple[bool, bool]:
    """Return whether ``text`` looks like boilerplate and whether it ends in sentence punctuation."""
    has_cue = (
        0 < len(text) <= _BOILERPLATE_CUE_CHARS
        and _BOILERPLATE_PATTERN.search(text) is not None
    )
    return has_cue, text.endswith((".", "!", "?", '"', "”", "。"))


def _headline_mask(page: list[Node]) -> np.ndarray:
    """Flag the heading that best matches the page title, falling back to the longest ``h1``."""
    candidates = []
    for node in page[1:]:
        tag = page[node.parent].tag
        if node.text and tag in HEADING_TAGS:
            matches_title = node.text in page[0].names and 3 * len(node.text) >= len(
                page[0].names
            )
            if matches_title or tag == "h1":
                score = 2 * matches_title + (tag == "h1") - 2 * (node.linked > 0)
                candidates.append(
                    (
                        score - 4 * _in_site_header(page, node),
                        len(node.text),
                        -node.parent,
                    )
                )
    mask = np.zeros(len(page))
    if candidates and max(candidates)[0] >= 0:
        mask[-max(candidates)[-1]] = 1
    return mask


def _in_site_header(page: list[Node], node: Node) -> bool:
    """Return whether a heading is in the site header rather than an article header."""
    ancestors = []
    while len(ancestors) < _SITE_HEADER_DEPTH and (node := page[node.parent]).depth:
        ancestors.append(node)
    name_bits = [_name_bitmask(node.names) for node in ancestors]
    if _GROUP_BIT_BY_WORD["content"] in name_bits or any(
        node.tag in ("article", "main") for node in ancestors
    ):
        return False
    header_bits = (_GROUP_BIT_BY_WORD["header"], _GROUP_BIT_BY_WORD["menu"])
    return any(
        node.tag == "header" or bits in header_bits
        for node, bits in zip(ancestors[1:], name_bits[1:])
    )


def _first_matching_siblings(page: list[Node]) -> list[int]:
    """Return, for each node, the index of the first sibling with the same tag and first name token."""
    keys = [(node.parent, node.tag, node.names.partition(" ")[0]) for node in page]
    first_index_by_key = {}
    return [first_index_by_key.setdefault(key, index) for index, key in enumerate(keys)]
