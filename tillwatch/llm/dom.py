"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tag names, grouped by parsing behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "tfoot": {"td", "th", "tr", "tbody"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a text block if the tag is ``#text``. Parents precede their children.

    Attributes:
        names: The element's class, id, role and itemprop values, separated by spaces.
        linked: Number of text characters inside links.
        controls: Number of form controls directly inside the element.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    linked: int = 0
    controls: int = 0


def parse(page: str) -> list[Node]:
    """Parse ``page`` into nodes in document order. The root's ``names`` holds the page title.

    Accepts any string. Character references are decoded, and whitespace and ``<br>`` within a block
    collapse to one space, but consecutive ``<br>`` tags end the block. Scripts, styles, form
    controls and hidden elements produce no text.
    """
    builder = _TreeBuilder()
    for token_type, value, attributes in _tokens(page):
        if token_type == "text":
            builder.add_text(value)
        elif token_type == "start":
            builder.start(value, attributes)
        elif token_type == "end":
            builder.end(value)
        elif token_type == "title" and not builder.nodes[0].names:
            builder.nodes[0].names = " ".join(_unescape_html(value).split())
    builder.end_text()
    return builder.nodes


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    pos = int(page.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield "text", page[pos : match.start()], ""
        pos = match.end()
        if match[2]:
            tag = match[2].lower()
            yield "end" if match[1] else "start", tag, match[3]
            if tag in RAW_TEXT_TAGS and not match[1] and not match[3].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
                yield tag, page[pos : end_match.start()], ""
                pos = end_match.end()
    yield "text", page[pos:], ""


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element, with the index of the node holding its content and its inherited state."""

    tag: str
    node: int
    unseen: bool = False
    link: bool = False
    inline_names: str = ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("#root", -1, 0)]
        self._stack = [_OpenElement("#root", 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        self._names: set[str] = set()

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._parts.append(text := _unescape_html(text))
            if visible_chars := len(text.strip()):
                self._linked += visible_chars * element.link
                self._after_break = False
                self._names.add(element.inline_names)

    def end_text(self) -> None:
        """Flush the text block. If one inline element wraps it all, it inherits that element's names."""
        if self._names:
            parent = self._stack[-1].node
            text = " ".join("".join(self._parts).split())
            names = self._names.pop() if len(self._names) == 1 else ""
            depth = self.nodes[parent].depth + 1
            link_chars = min(self._linked, len(text))
            self.nodes.append(Node("#text", parent, depth, names, text, link_chars))
        self._parts, self._linked, self._names = [], 0, set()

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end_text()
            self._end_implied(tag)
        parent = self._stack[-1]
        self.nodes[parent.node].controls += tag in FORM_CONTROL_TAGS
        if tag == "br" and not parent.unseen:
            self._break_line()
        if (
            tag in VOID
            or tag in RAW_TEXT_TAGS
            or attributes.endswith("/")
            and tag not in BLOCK_TAGS | {"a"}
        ):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        skip_text = parent.unseen or is_hidden or tag in NON_PROSE_TAGS
        in_link = parent.link or (tag == "a" and "href" in attributes.lower())
        element = _OpenElement(tag, parent.node, skip_text, in_link)
        if tag in BLOCK_TAGS:
            element.node = len(self.nodes)
            self.nodes.append(
                Node(tag, parent.node, self.nodes[parent.node].depth + 1, names)
            )
        else:
            element.inline_names = parent.inline_names or names
        self._stack.append(element)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._block() in HEADING_TAGS:
            tag = self._block()
        if tag in BLOCK_TAGS:
            self.end_text()
        # An inline end tag does not close a block opened inside it, unless that block is hidden.
        while self._open[tag]:
            if (
                tag not in BLOCK_TAGS
                and self._stack[-1].tag in BLOCK_TAGS
                and not self._stack[-1].unseen
            ):
                break
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _break_line(self) -> None:
        if self._after_break:
            self.end_text()
        self._parts.append(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].unseen and any(map(self._open.get, NON_PROSE_TAGS)):
            return
        while (
            (block := self._block()) == "p"
            or block in HEADING_TAGS
            or block in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(block)

    def _block(self) -> str:
        return self.nodes[self._stack[-1].node].tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(filter(None, map(values.get, ("class", "id", "role", "itemprop"))))
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
