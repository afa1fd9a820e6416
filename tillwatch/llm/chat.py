"""Format conversations for training, with turn markers, escaped control strings and a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tillwatch.llm.tasks import to_column_batches, map_batches, iter_rows, sanitise_text
from tillwatch.llm.template_compiler import Renderer, compile_template
from tillwatch.llm.template_syntax import TemplateError

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the patterns needed to parse its output.

    Attributes:
        template: Template source. It has access to ``messages`` (iterable only once, each with a
            ``role`` and ``text``), the ``constants``, ``add_generation_prompt`` and the ``escape``
            filter.
        control_strings: Strings that must be escaped in message text. Each must have at least two
            characters and no backslash.
        turn_patterns: Per-role regex that matches a whole turn and captures its text. The pattern
            for ``None`` is the fallback for all other roles, and captures the role first.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_patterns: Mapping[str | None, str]
    constants: Mapping[str, object] = field(default_factory=dict)

    def escape(self, text: str | None) -> str:
        """Double each backslash, and insert one after the first character of each control string."""
        return self._control_starts.sub(r"\g<0>\\", text or "")

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the escaping added by ``escape``."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def renderer(self, add_generation_prompt: bool = False) -> Renderer:
        """Compile the template."""
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        return compile_template(self.template, constants, {"escape": self.escape})

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in ``formatted``."""
        roles = [
            name
            for role in self.turn_patterns
            for name in [role] * (1 + (role is None))
        ]
        for match in self._any_turn.finditer(formatted):
            role = roles[match.lastindex - 1]
            role = self.unescape(match[match.lastindex - 1]) if role is None else role
            yield role, self.unescape(match[match.lastindex])

    @cached_property
    def _control_starts(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))

    @cached_property
    def _any_turn(self) -> re.Pattern:
        return re.compile("|".join(self.turn_patterns.values()), re.DOTALL)


INSTRUCT_FORMAT = ChatFormat(
    template="""
        {{- begin }}
        {%- for message in messages %}
            {%- set text = message.text | escape %}
            {%- if message.role == 'user' %}[INST] {{ text }} [/INST]
            {%- elif message.role == 'assistant' %}
                {{- reply ~ ' ' }}{% generation %}{{ text }}{% endgeneration %}{{ end }}
            {%- else %}[ROLE]{{ message.role | escape }}[SAYS] {{ text }} [/SAYS]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}{{ reply ~ ' ' }}{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/SAYS]",
    ),
    turn_patterns={
        "user": r"\[INST\] (.*?) \[/INST\]",
        "assistant": r"\[REPLY\] (.*?)</s>",
        None: r"\[ROLE\](.*?)\[SAYS\] (.*?) \[/SAYS\]",
    },
    constants={"begin": "<s>", "end": "</s>", "reply": "[REPLY]"},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT_FORMAT,
    add_generation_prompt: bool = False,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to the rows of each ``conv_id``, ordered by ``turn``.

    Spark sorts the turns and the template streams over them, so a conversation never has to fit in
    memory. Once a part reaches ``part_chars`` characters, a new row starts at the next turn.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    Empty input gives empty output. Other columns are ignored.

    Returns:
        ``conv_id``, a 0-based ``part``, ``formatted``, and ``loss_spans``: the start and stop of
        each span included in the training loss, as code point offsets within the part.
    """
    # Fail fast on the driver if the template is invalid, rather than in a task.
    chat_format.renderer(add_generation_prompt)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = chat_format.renderer(add_generation_prompt)
        for conv_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            messages = _SinglePassIterable(
                {"role": role, "text": text} for _, role, text in rows
            )
            for part_index, part in enumerate(
                _parts(render({"messages": messages}), part_chars)
            ):
                yield conv_id, part_index, *part

    text_cols = [sanitise_text(name).alias(name) for name in ("role", "text")]
    df = turns.select(col("conv_id").cast("long"), "turn", *text_cols).repartition(
        "conv_id"
    )
    sort_keys = ("conv_id", asc_nulls_last("turn"), "role", "text")
    df = df.sortWithinPartitions(*sort_keys).drop("turn")
    spans_field = "loss_spans array<struct<start: long, stop: long>>"
    schema = f"conv_id long, part int, formatted string, {spans_field}"
    return map_batches(
        df, lambda batches: to_column_batches(render_partition(batches)), schema
    )


def audit_conversations(
    parts: DataFrame, chat_format: ChatFormat = INSTRUCT_FORMAT, presorted: bool = False
) -> DataFrame:
    """Parse formatted conversations and compute checksums for comparison with the source.

    Set ``presorted`` to skip a shuffle when ``parts`` comes directly from ``format_conversations``.

    Returns:
        Per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and text, each followed
        by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans;
        and ``formatted_chars``.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, _, formatted, spans in rows:
                formatted_chars += len(formatted)
                for role, text in chat_format.turns(formatted):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in spans:
                    text = chat_format.unescape(formatted[span["start"] : span["stop"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    df = parts.select("conv_id", "part", "formatted", "loss_spans")
    if not presorted:
        df = df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return map_batches(
        df, lambda batches: to_column_batches(audit_partition(batches)), schema
    )


def _parts(fragments: Iterable, part_chars: int) -> Iterator[tuple[str, list]]:
    texts = []
    spans = []
    n_chars = 0
    should_flush = False
    for fragment in fragments:
        if fragment is None:
            should_flush = n_chars >= part_chars
        elif fragment[0]:
            if should_flush:
                yield "".join(texts), spans
                texts = []
                spans = []
                n_chars = 0
                should_flush = False
            text, in_loss_mask = fragment
            if in_loss_mask:
                spans.append((n_chars, n_chars + len(text)))
            texts.append(text)
            n_chars += len(text)
    yield "".join(texts), spans


class _SinglePassIterable:
    """An iterable that raises on a second pass instead of silently yielding nothing."""

    def __init__(self, items: Iterator):
        self._unread = [items]

    def __iter__(self) -> Iterator:
        if not self._unread:
            raise TemplateError("A template can go through the messages only once")
        return self._unread.pop()
