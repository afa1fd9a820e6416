"""Streaming byte-pair encoding (BPE) and decoding with bounded buffers.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a merge list needs only
a fixed lookahead. The tokenizers library supplies the normalizer and pre-tokenizer, so that Unicode
is classified exactly as it was in training. This module applies the merges.
"""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

from tokenizers import Tokenizer

# Number of characters the encoder buffers before splitting them into words.
READ_CHARS = 2048


def compute_required_lookahead(merges: list[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token before it is guaranteed to be stable.

    Future input affects earlier tokens only through a chain of merges of increasing rank, each
    consuming the token just before the unstable suffix. ``unstable_len[token]`` is the length of
    the longest unstable suffix that can start with that token. The last symbol read is always
    unstable, since it changes if the word ends there.

    Raises:
        ValueError: If a merge produces a token used by an earlier merge, as no bound then holds.
    """
    unstable_len = defaultdict(lambda: 1)
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The token {left + right!r} is used before a merge makes it"
            )
        used_tokens.update((left, right))
        unstable_len[left] = max(unstable_len[left], unstable_len[right] + len(left))
        unstable_len[left + right] = max(unstable_len[left + right], unstable_len[left])
    return max(unstable_len.values(), default=1)


class Vocabulary:
    """Encoder and decoder data loaded from a tokenizer's JSON. Each symbol represents one byte."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        tokenizer = Tokenizer.from_str(spec)
        model = config["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.lookahead = compute_required_lookahead(merges)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_rank = len(merges)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Number of characters on either side that can affect which word a character belongs to.
        self.context = 2 * max(map(len, self._special), default=0) + 8

        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        self.separator = b"" if config["decoder"] else b" "
        symbol_to_byte = _build_symbol_to_byte_map() if config["decoder"] else {}
        self.spellings = {
            token_id: _token_to_bytes(token, symbol_to_byte)
            for token, token_id in (self.ids | self._special).items()
        }

    def words(self, text: str) -> list[str | int]:
        """Normalize and pre-tokenize ``text`` into symbol strings, with special tokens as IDs."""
        words = []
        for segment in self._at_special.split(text):
            if segment in self._special:
                words.append(self._special[segment])
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def merge(self, tokens: list[str]) -> list[str]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank, no_rank = self._ranks.get, self._no_rank
        ranks = [get_rank(pair, no_rank) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) < no_rank:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_rank)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_rank)
        return tokens


class StreamingEncoder:
    """Incremental encoder from text to token IDs. Output does not depend on how input is chunked.

    Buffers fewer than ``2 * READ_CHARS`` characters of text and up to twice the lookahead of an
    incomplete word. The exception is a contiguous run of combining marks, which must be normalized
    as a unit.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._text = self._word = ""

    @property
    def held(self) -> int:
        """The number of buffered characters and symbols."""
        return len(self._text) + len(self._word)

    def feed(self, text: str) -> list[int]:
        """Consume a chunk of text and return the token IDs that are now stable."""
        ids = []
        for start in range(0, len(text), READ_CHARS):
            self._text += text[start : start + READ_CHARS]
            if len(self._text) >= READ_CHARS and (safe_split := self._last_safe_cut()):
                pos, inside_word = safe_split
                self._read(self._text[:pos], inside_word, ids)
                self._text = self._text[pos:]
        return ids

    def close(self) -> list[int]:
        """Flush the buffer and return the remaining token IDs. The encoder can then be reused."""
        ids = []
        self._read(self._text, False, ids)
        self._text = ""
        return ids

    def _last_safe_cut(self) -> tuple[int, bool] | None:
        """Return the last safe split position and whether it falls inside a word, or None.

        A safe split may divide one word but otherwise leaves pre-tokenization unchanged.
        """
        text = self._text
        split_words = self._vocabulary.words
        context = self._vocabulary.context
        for pos in range(len(text) - context, max(len(text) - READ_CHARS, context), -1):
            if unicodedata.category(text[pos]).startswith("M"):
                continue
            before = text[pos - context : pos]
            after = text[pos : pos + context]
            left = split_words(before)
            right = split_words(after)
            expected = split_words(before + after)
            if left + right == expected:
                return pos, False
            fragments = left[-1:] + right[:1]
            joinable = list(map(type, fragments)) == [str, str]
            if joinable and expected == [*left[:-1], "".join(fragments), *right[1:]]:
                return pos, True
        return None

    def _read(self, text: str, inside_word: bool, ids: list[int]) -> None:
        vocabulary = self._vocabulary
        words = vocabulary.words(text)
        for word_number, word in enumerate(words, start=1):
            if isinstance(word, int):
                ids.append(word)
                continue
            self._word += word
            while len(self._word) > 2 * vocabulary.lookahead:
                self._emit_stable(ids)
            if not (inside_word and word_number == len(words)):
                symbols = list(self._word)
                symbols[-1] += vocabulary.word_end
                ids += map(vocabulary.ids.__getitem__, vocabulary.merge(symbols))
                self._word = ""

    def _emit_stable(self, ids: list[int]) -> None:
        """Emit the leading tokens of a long word that are followed by a full lookahead window."""
        lookahead = self._vocabulary.lookahead
        consumed = 0
        for token in self._vocabulary.merge(list(self._word[: 2 * lookahead])):
            if consumed + len(token) > lookahead:
                break
            ids.append(self._vocabulary.ids[token])
            consumed += len(token)
        self._word = self._word[consumed:]


class StreamingDecoder:
    """Incremental decoder from token IDs to text. Buffers at most one incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unfinished = self._gap = b""

    def feed(self, ids: Iterable[int | None]) -> str:
        """Consume token IDs and return the fully decoded characters. Unknown IDs are skipped."""
        separator = self._vocabulary.separator
        token_bytes = separator.join(
            filter(None, map(self._vocabulary.spellings.get, ids))
        )
        if not token_bytes:
            return ""
        content = self._unfinished + self._gap + token_bytes
        complete_len = len(content) - _count_incomplete_utf8_bytes(content)
        self._unfinished, self._gap = content[complete_len:], separator
        return content[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, replacing a truncated character with U+FFFD."""
        remainder = self._unfinished.decode(errors="replace")
        self._unfinished = self._gap = b""
        return remainder


def _count_incomplete_utf8_bytes(content: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence."""
    for num_bytes, byte in enumerate(reversed(content[-3:]), start=1):
        if not 0x80 <= byte < 0xC0:
            expected_bytes = 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
            return num_bytes if num_bytes < expected_bytes else 0
    return 0


def _token_to_bytes(token: str, symbol_to_byte: dict[str, int]) -> bytes:
    return (
        bytes(map(symbol_to_byte.get, token))
        if symbol_to_byte.keys() >= set(token)
        else token.encode()
    )


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and symbols from U+0100 up to the rest."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_visible = sorted(set(range(256)) - set(visible))
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_visible)}
    return {chr(byte): byte for byte in visible} | remapped
