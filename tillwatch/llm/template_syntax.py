"""Parser and abstract syntax tree (AST) for chat templates.

``{{ value }}`` outputs a value and ``{# ... #}`` is a comment. Statements use ``{% ... %}``:
``for name in value``, ``if``, ``elif``, ``else``, ``set name = value`` and ``generation``, which
marks the text to train on. Blocks close with ``endfor`` and so on. A ``-`` inside a delimiter
strips adjacent whitespace. Expressions are literals, lists, names, ``value.field``, ``value[key]``,
``value | filter``, ``a if test else b``, and the operators in ``PRECEDENCE_LEVELS``.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass

# Operators from lowest to highest precedence.
PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("%",),
)
LITERALS = {"true": True, "false": False, "none": None}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_RE = re.compile(
    r"\{(?P<kind>[{%])(?P<left>-?)"
    rf"""(?P<code>(?:{_STRING_PATTERN}|[^'"])*?)"""
    r"(?P<right>-?)(?P<end>[}%])\}"
    r"|\{#.*?#\}",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts a disallowed operation."""


@dataclass(frozen=True)
class Constant:
    """A literal value known at parse time."""

    value: object


@dataclass(frozen=True)
class Name:
    """A variable reference."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    operation: str
    operands: tuple


Expression = Constant | Name | Apply


@dataclass(frozen=True)
class Output:
    """A statement that outputs literal text or a ``{{ ... }}`` expression."""

    value: Expression


@dataclass(frozen=True)
class Assign:
    """A variable assignment, scoped to the enclosing loop iteration or else the template."""

    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    """An if/else statement."""

    test: Expression
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    """A block rendered once per item. Inside it, ``loop`` describes the current iteration."""

    name: str
    items: Expression
    body: tuple


@dataclass(frozen=True)
class Generation:
    """A block whose text is included in the loss mask."""

    body: tuple


Statement = Output | Assign | Branch | Loop | Generation


def parse(source: str) -> tuple[Statement, ...]:
    """Parse a template into an AST."""
    return _block(_tokenize_template(source), ())[0]


def _tokenize_template(source: str) -> deque:
    """Split a template into ``Output`` for text and expressions, and ``_Code`` for statements."""
    segments, pos, trim_leading = deque(), 0, False
    for tag in [*_TAG_RE.finditer(source), None]:
        text = source[pos : tag.start() if tag else None]
        mismatched = (
            tag and tag["kind"] and tag["kind"] + tag["end"] not in ("{}", "%%")
        )
        if mismatched or re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag after position {pos} is not closed")
        text = text.lstrip() if trim_leading else text
        segments.append(
            Output(Constant(text.rstrip() if tag and tag["left"] else text))
        )
        if tag:
            pos, trim_leading = tag.end(), bool(tag["right"])
            if tag["kind"]:
                parser = _Code(tag["code"])
                segments.append(
                    Output(parser.whole_expression()) if tag["kind"] == "{" else parser
                )
    return segments


def _block(
    segments: deque, end_tags: tuple[str, ...]
) -> tuple[tuple, str, "_Code | None"]:
    """Parse up to one of ``end_tags``. Return the statements, the matched tag and its parser."""
    body = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, Output):
            body.append(segment)
        elif end_tag := segment.accept(*end_tags):
            if end_tag != "elif":
                segment.finish()
            return tuple(body), end_tag, segment
        else:
            body.append(_parse_statement(segment, segments))
    if end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return tuple(body), "", None


def _parse_statement(parser: "_Code", segments: deque) -> Statement:
    match parser.expect("if", "for", "set", "generation"):
        case "if":
            return _parse_branch(parser, segments)
        case "for":
            name = parser.name()
            parser.expect("in")
            return Loop(
                name, parser.whole_expression(), _block(segments, ("endfor",))[0]
            )
        case "set":
            name = parser.name()
            parser.expect("=")
            return Assign(name, parser.whole_expression())
    parser.finish()
    return Generation(_block(segments, ("endgeneration",))[0])


def _parse_branch(parser: "_Code", segments: deque) -> Branch:
    condition = parser.whole_expression()
    body, end_tag, end_tag_parser = _block(segments, ("elif", "else", "endif"))
    if end_tag == "elif":
        return Branch(condition, body, (_parse_branch(end_tag_parser, segments),))
    return Branch(
        condition, body, _block(segments, ("endif",))[0] if end_tag == "else" else ()
    )


class _Code:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._tokens = deque(_TOKEN_RE.findall(source))

    def accept(self, *options: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in options
            else None
        )

    def expect(self, *options: str) -> str:
        return self.accept(*options) or self._fail(" or ".join(options))

    def name(self) -> str:
        return (
            self._tokens.popleft()
            if self._next().isidentifier()
            else self._fail("a name")
        )

    def finish(self) -> None:
        if self._tokens:
            self._fail("the end of the tag")

    def whole_expression(self) -> Expression:
        expr = self._expression()
        self.finish()
        return expr

    def _expression(self) -> Expression:
        expr = self._operation(0)
        if not self.accept("if"):
            return expr
        condition = self._operation(0)
        self.expect("else")
        return Apply("if", (condition, expr, self._expression()))

    def _operation(self, level: int) -> Expression:
        if level == len(PRECEDENCE_LEVELS):
            return self._suffixes(self._atom())
        if PRECEDENCE_LEVELS[level] == ("not",):
            negated = self.accept("not")
            expr = self._operation(level if negated else level + 1)
            return Apply("not", (expr,)) if negated else expr
        expr = self._operation(level + 1)
        while operator := self.accept(*PRECEDENCE_LEVELS[level]):
            expr = Apply(operator, (expr, self._operation(level + 1)))
        return expr

    def _suffixes(self, expr: Expression) -> Expression:
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                expr = Apply("[]", (expr, Constant(self.name())))
            elif operator == "[":
                expr = Apply("[]", (expr, self._expression()))
                self.expect("]")
            else:
                name = self.name()
                expr = Apply(
                    f"|{name}", (expr, *(self._list(")") if self.accept("(") else ()))
                )
        return expr

    def _atom(self) -> Expression:
        if self.accept("("):
            expr = self._expression()
            self.expect(")")
            return expr
        if self.accept("["):
            return Apply("list", self._list("]"))
        if keyword := self.accept(*LITERALS):
            return Constant(LITERALS[keyword])
        if self._next().isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._next().startswith(("'", '"')):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n"))
            )
        return Name(self.name())

    def _list(self, end_token: str) -> tuple:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _next(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def _fail(self, expected: str):
        raise TemplateError(
            f"Expected {expected} at {self._next()!r} in {self._source!r}"
        )
