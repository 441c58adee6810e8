"""Split texts at pre-token boundaries so that each distinct pre-token is tokenized only once.

A BPE tokenizer first splits a text into pre-tokens with a regex and never merges across them. Pre-tokens are highly
repetitive in natural language. This module finds the boundaries of the usual letter, digit and symbol patterns that
can be detected from adjacent bytes. Some boundaries next to non-ASCII characters are missed. That leaves a few
pre-tokens joined but does not affect the result, since the tokenizer still splits its input.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedwright.llm.spans import (
    TextBatch,
    to_list_array,
    counts_to_offsets,
    flatten_list_array,
    concat_ranges,
)

# Config of word-splitting tokenizers, which lowercase their input and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Config of byte-level tokenizers, whose pre-tokens include their leading space.
_BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Latin and Cyrillic words that need no further normalization or splitting, with one pattern per tokenizer type.
_PLAIN_WORD = "^[a-zß-öø-ÿа-џ]+$"
_PLAIN_SPACED_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Both tokenizer types map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_ENCODE_BATCH_SIZE = 8192
_SLOTS = 1 << 20
_PROBES = 6
_REMEMBERED_IDS = 4 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PreTokenizer:
    """Pre-tokenize and encode texts using a ``tokenizers`` JSON file, whose content is serialized with this object.

    Special token strings in a text are encoded as their tokens. No tokens are added, and there is no padding or
    truncation. For configs other than the two types above, texts are not split, which is slower but still exact.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config.get("added_tokens", [])
        splitter = config.get("pre_tokenizer") or {}
        normalizer = config.get("normalizer") or {}
        self._specials = [token["content"] for token in added_tokens]
        has_no_match_flags = not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        is_byte_level = (
            has_no_match_flags
            and not normalizer
            and _BYTE_SPLITTER.items() <= splitter.items()
        )
        self._by_words = (
            has_no_match_flags
            and not any(
                token["normalized"] or set(token["content"]) & set(string.whitespace)
                for token in added_tokens
            )
            and (normalizer.get("normalizers"), splitter.get("pretokenizers"))
            == (_WORD_NORMALIZERS, _WORD_SPLITTERS)
        )
        self._cuts = _build_split_table(self._specials) & (
            is_byte_level or self._by_words
        )
        self._plain_word = None
        if (is_byte_level or self._by_words) and all(
            set(special) & set(string.punctuation) for special in self._specials
        ):
            self._plain_word = _PLAIN_SPACED_WORD if is_byte_level else _PLAIN_WORD

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the dictionary index of each occurrence, and per-text offsets."""
        text_batch = TextBatch(texts)
        data = text_batch.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Non-ASCII whitespace starts with one of these lead bytes, and a run of whitespace must not be split.
        is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
        is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
        is_boundary[text_batch.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = text_batch.cut_at(boundaries).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_batch.offsets),
        )

    def normalize(self, pre_tokens: pa.Array) -> pa.Array:
        """Normalize ASCII case and whitespace where this tokenizer ignores them."""
        if not self._by_words:
            return pre_tokens
        trimmed = pc.ascii_trim_whitespace(pre_tokens)
        normalized = lowered = pc.ascii_lower(trimmed)
        for special in self._specials:
            normalized = pc.if_else(
                pc.match_substring(lowered, special.encode().lower().decode()),
                trimmed,
                normalized,
            )
        return normalized

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(
            map(len, self._tokenized(pre_tokens)), np.int64, len(pre_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and per-text offsets. Null is treated as empty."""
        distinct, indices, offsets = self.split(texts)
        ids = self._memory.recall(distinct, self._tokenized).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _tokenized(self, strings: pa.Array) -> Iterator[list[int]]:
        """Yield each string's token IDs. Plain words go directly to the model, which takes a third of the time."""
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch, model_tokenize = (
                strings.slice(start, _ENCODE_BATCH_SIZE),
                self._tokenizer.model.tokenize,
            )
            plain_mask = np.zeros(len(batch), bool)
            if self._plain_word:
                plain_mask = pc.match_substring_regex(batch, self._plain_word).to_numpy(
                    zero_copy_only=False
                )
            non_plain_strings = batch.filter(~plain_mask).to_pylist()
            encodings = iter(
                self._tokenizer.encode_batch_fast(
                    non_plain_strings, add_special_tokens=False
                )
            )
            for word, is_plain in zip(
                batch.cast(pa.large_binary()).to_pylist(), plain_mask.tolist()
            ):
                if is_plain:
                    yield [
                        token.id
                        for token in model_tokenize(
                            word.decode("latin-1").translate(_BYTE_LEVEL_ALPHABET)
                        )
                    ]
                else:
                    yield next(encodings).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_Memory":
        return _Memory()


class _Memory:
    """Per-worker cache of token IDs by pre-token, limited to 32 MB.

    Entries are never evicted, since the first pre-tokens seen include all the common ones. The cache is a hash table
    with linear probing: one hash selects the slot, and a second 64-bit hash is the tag that identifies the entry.
    """

    def __init__(self):
        self.tags = np.zeros(_SLOTS, np.uint64)
        self.places = np.zeros((_SLOTS, 2), np.int32)
        self.ids = np.zeros(_REMEMBERED_IDS, np.int32)
        self.used = 0

    def recall(
        self, pre_tokens: pa.Array, tokenize: Callable[[pa.Array], Iterator[list[int]]]
    ) -> pa.ListArray:
        """Return the token IDs of each of the distinct ``pre_tokens``, tokenizing only the cache misses."""
        text_batch = TextBatch(pre_tokens)
        slot_hashes, tags = (
            text_batch.hashes(text_batch.offsets[:-1], text_batch.offsets[1:], seed)
            for seed in (0, 1)
        )
        slots = (slot_hashes % _SLOTS).view(np.int64)
        tags = tags | 1
        pending = np.arange(len(slots))
        for _ in range(_PROBES):
            stored_tags = self.tags[slots[pending]]
            pending = pending[(stored_tags != 0) & (stored_tags != tags[pending])]
            slots[pending] = (slots[pending] + 1) % _SLOTS
        is_miss = self.tags[slots] != tags

        starts, counts = self.places[slots[~is_miss]].T
        cached_ids = to_list_array(
            self.ids[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )
        new_ids = pa.array(
            tokenize(pre_tokens.filter(is_miss)),
            cached_ids.type,
            size=int(is_miss.sum()),
        )
        self._keep(slots[is_miss], tags[is_miss], new_ids)
        indices = (
            np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _keep(
        self, slots: np.ndarray, tags: np.ndarray, id_lists: pa.ListArray
    ) -> None:
        slots, indices = np.unique(slots, return_index=True)
        is_free = self.tags[slots] == 0
        slots, indices = slots[is_free], indices[is_free]
        ids, offsets = flatten_list_array(id_lists.take(indices))
        if self.used + len(ids) <= len(self.ids):
            self.ids[self.used : self.used + len(ids)] = ids
            self.places[slots] = np.column_stack(
                [self.used + offsets[:-1], np.diff(offsets)]
            )
            self.tags[slots], self.used = tags[indices], self.used + len(ids)


def _build_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table whose entry ``256 * a + b`` is true if a text can be split between bytes ``a`` and ``b``."""
    letters, digits, symbols, whitespace = (
        list(characters.encode())
        for characters in (
            string.ascii_letters,
            string.digits,
            string.punctuation,
            string.whitespace,
        )
    )
    can_split = np.zeros((256, 256), bool)
    can_split[ord(" ") + 1 :, whitespace] = True
    can_split[np.ix_(letters, digits + symbols)] = True
    can_split[np.ix_(digits, letters + symbols)] = True
    can_split[np.ix_(symbols, letters + digits)] = True
    can_split[ord("'"), letters] = False
    for special in special_tokens:
        for pair in pairwise(special.encode()):
            can_split[pair] = False
    return can_split.ravel()
