"""Cached tokenization that encodes each distinct word once, since words repeat heavily in a corpus.

The supported tokenizers never merge a word with the whitespace or punctuation after it. A text can
therefore be split into pieces at those boundaries, and the pieces' token ids concatenated.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    GOLDEN,
    WHITE_SPACE,
    Texts,
    byte_lookup_table,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

CACHE_SLOTS = 1 << 21
# Maximum piece size that fits, along with its length, in a cache key of three 64-bit integers.
KEY_BYTES = 23
MAX_PROBES = 6
IDS_PER_SLOT = 3

# Pre-tokenizer regex used by tokenizers that mark word ends and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer settings for which splitting into pieces is safe.
_SUPPORTED_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
_PUNCTUATION = b".,;:!?#$%&*)"
_SPACE = byte_lookup_table(WHITE_SPACE)
_MARK = byte_lookup_table(_PUNCTUATION)
_LETTER_BYTES = byte_lookup_table(string.ascii_letters.encode())
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = byte_lookup_table(b"\x80\x81\x9a\xc2")


def read_tokenizer(path: str) -> str:
    """Read a byte-level BPE tokenizer's JSON. Relative paths start at ``TOKENIZER_DIR``, if set.

    Raises:
        ValueError: If the tokenizer has a step or option that could merge across piece boundaries.
    """
    content = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    spec = json.loads(content)
    steps = []
    for stage in filter(None, (spec["normalizer"], spec["pre_tokenizer"])):
        steps += stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    unsafe_model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsafe_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    added_token_bytes = "".join(
        token["content"] for token in spec["added_tokens"]
    ).encode()
    is_supported = (
        spec["model"]["type"] == "BPE"
        and all(
            any(allowed.items() <= step.items() for allowed in _SUPPORTED_NORMALISERS)
            for step in steps
        )
        and any(step["type"] == "ByteLevel" for step in steps)
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(map(spec["model"].get, unsafe_model_options))
        and not any(
            any(map(token.get, unsafe_token_options)) for token in spec["added_tokens"]
        )
        and set(WHITE_SPACE + _PUNCTUATION).isdisjoint(added_token_bytes)
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that splits at white space"
        )
    return content


def make_batch_encoder(
    encode: Callable[[str], list[int]],
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap a single-piece encoder as a batch encoder for ``CachedEncoder``."""
    return lambda pieces: pa.array(
        map(encode, pieces.to_pylist()), pa.list_(pa.int32())
    )


class CachedEncoder:
    """Encodes texts piece by piece, calling ``encode`` only on cache misses.

    The cache is a hash table with vectorised lookups and a fixed number of ``slots``, about 50
    bytes each. Keys are the raw bytes of each piece. The cache is cleared when it fills up.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], slots: int = CACHE_SLOTS
    ):
        self._encode, self._slots = encode, slots
        self._forget()

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if self._entries > 0.7 * self._slots or self._used > IDS_PER_SLOT * self._slots:
            self._forget()
        boundaries = _find_piece_boundaries(texts)
        keys = _build_cache_keys(texts, boundaries)
        spans = self._look_up(keys)
        miss_idx = np.flatnonzero(spans < 0)
        uncached = (
            Texts(texts.data, boundaries).strings().take(miss_idx).dictionary_encode()
        )
        dictionary_idx = uncached.indices.to_numpy()
        spans[miss_idx] = self._store(self._encode(uncached.dictionary))[dictionary_idx]
        distinct_idx = miss_idx[np.unique(dictionary_idx, return_index=True)[1]]
        self._remember(keys[:, distinct_idx], spans[distinct_idx])

        lengths = spans & 0xFFFFFFFF
        token_ids = self._ids[concat_ranges(spans >> 32, lengths)]
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _forget(self) -> None:
        # Each row holds a key and a span: the packed offset and length of its ids in ``_ids``.
        self._table = np.zeros((self._slots + MAX_PROBES, 4), np.uint64)
        self._ids = np.zeros((IDS_PER_SLOT + 1) * self._slots, np.int32)
        self._entries = self._used = 0

    def _store(self, encoded: pa.ListArray) -> np.ndarray:
        offsets = self._used + lengths_to_offsets(encoded.value_lengths().to_numpy())
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]] = encoded.flatten().to_numpy()
        self._used = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        spans = np.full(keys.shape[1], -1)
        pending = np.arange(len(spans))
        slots = self._first_slots(keys)
        for _ in range(MAX_PROBES):
            *slot_keys, slot_spans = self._table.take(slots, axis=0).T
            is_occupied = slot_keys[2] > 0
            is_hit = (
                is_occupied
                & (slot_keys[0] == keys[0])
                & (slot_keys[1] == keys[1])
                & (slot_keys[2] == keys[2])
            )
            spans[pending] = np.where(is_hit, slot_spans.view(np.int64), -1)
            collisions = np.flatnonzero(is_occupied & ~is_hit)
            pending = pending[collisions]
            slots = slots[collisions] + 1
            keys = keys.take(collisions, axis=1)
        return spans

    def _remember(self, keys: np.ndarray, spans: np.ndarray) -> None:
        is_cacheable = keys[2] > 0
        rows = np.vstack([keys, spans.astype(np.uint64)]).T[is_cacheable]
        slots = self._first_slots(keys)[is_cacheable]
        self._entries += len(rows)
        for _ in range(MAX_PROBES):
            free_idx = np.flatnonzero(self._table[slots, 2] == 0)
            insert_idx = free_idx[np.unique(slots[free_idx], return_index=True)[1]]
            self._table[slots[insert_idx]] = rows[insert_idx]
            rows = np.delete(rows, insert_idx, axis=0)
            slots = np.delete(slots, insert_idx) + 1

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64((keys[2] * GOLDEN + keys[1]) * GOLDEN + keys[0])
        return ((hashes >> 32) * self._slots >> 32).astype(np.int64)


def _find_piece_boundaries(texts: Texts) -> np.ndarray:
    """Return piece offsets, splitting at whitespace after a word and punctuation after a letter."""
    data = texts.data
    is_space = _SPACE.take(texts.data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
    is_boundary[after_multibyte] = ~_UNICODE_SPACE_BYTES[data[after_multibyte - 2]]
    punctuation_idx = 1 + np.flatnonzero(_MARK.take(data[1:]))
    is_boundary[punctuation_idx] = _LETTER_BYTES[data[punctuation_idx - 1]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _build_cache_keys(texts: Texts, boundaries: np.ndarray) -> np.ndarray:
    """Pack each piece's bytes and length into three rows. The last is 0 if the piece is too long."""
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    keys = np.zeros((3, len(starts)), np.uint64)
    for row, byte_offset in enumerate((0, 8, 16)):
        idx = np.flatnonzero((lengths > byte_offset) & (lengths <= KEY_BYTES))
        keys[row, idx] = texts.first_bytes(
            starts[idx] + byte_offset, lengths[idx] - byte_offset
        )
    keys[2] |= (lengths * (lengths <= KEY_BYTES)).astype(np.uint64) << 56
    return keys
