"""Tokenization with the `tokenizers` library, using a per-task cache of encoded words."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.hashing import is_whitespace
from waybill.llm.ragged import RaggedArray

# Punctuation that is never merged into a token with the preceding letter.
PUNCTUATION_MARKS = ".,;:!?"
# Larger slices contain a higher share of duplicate words, so deduplication saves more work.
ENCODER_SLICE_BYTES = 4 * 2**20

_WORDS_PER_BATCH = 512
_MAX_CACHE_BYTES = 32 * 2**20
# Matches words that the byte-level pre-tokenizer does not split further.
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_smallest_id_dtype(max_id: int) -> str:
    """Return the NumPy dtype for intermediate token ids: uint16 if `max_id` fits, else uint32."""
    return "<u2" if max_id < 2**16 else "<u4"


def encode_each(tokenizer: Tokenizer, words: Sequence[str]) -> RaggedArray:
    """Encode each word independently, returning one row of token ids per word."""
    ids = [np.zeros(0, np.uint32)]
    counts = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return RaggedArray(np.concatenate(ids), np.concatenate(counts))


class TextEncoder:
    """A caching encoder that matches the library's whole-text output but is several times faster.

    Byte-level BPE never merges across certain character pairs. Texts are split into words at those
    boundaries, and each word's token ids are stored in a size-bounded cache. For any other kind of
    tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._may_cut = _supports_word_splitting(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the uint32 token ids of each text, with `end_id` appended."""
        data = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_word_boundaries(data.values)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            RaggedArray(data.values, np.diff(boundaries))
            .to_binary()
            .dictionary_encode()
        )

        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        ids_by_word = self._ids.take(cache_indices)
        n_words = np.diff(np.searchsorted(boundaries, data.offsets))
        n_ids = RaggedArray(ids_by_word.counts, n_words).sums()
        return RaggedArray(
            np.insert(ids_by_word.values, np.cumsum(n_ids), end_id), n_ids + 1
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode any cache misses in the distinct `words` and return each word's cache index."""
        if (
            self._words.nbytes + sum(array.nbytes for array in self._ids)
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        cache_indices = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(cache_misses).cast(pa.string())
        is_latin = pc.match_substring_regex(new_words, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_pretokenized = is_latin & self._may_cut
        for mask, encode in (
            (is_pretokenized, _encode_pretokenized),
            (~is_pretokenized, encode_each),
        ):
            selected_words = new_words.filter(pa.array(mask))
            cache_indices[cache_misses[mask]] = len(self._words) + np.arange(
                len(selected_words)
            )
            new_ids = encode(self._tokenizer, selected_words.to_pylist())
            self._words = pa.concat_arrays(
                [self._words, selected_words.cast(pa.binary())]
            )
            self._ids = RaggedArray(*map(np.concatenate, zip(self._ids, new_ids)))
        return cache_indices


def _encode_pretokenized(tokenizer: Tokenizer, words: Sequence[str]) -> RaggedArray:
    """Like `encode_each`, but call the model directly for words that need no further splitting."""
    code_points = _BYTE_TO_UNICODE[
        np.frombuffer("|".join([*words, ""]).encode(), np.uint8)
    ]
    ids, counts = [], []
    for tokens in map(
        tokenizer.model.tokenize, str(code_points, "utf-16-le").split("|")[:-1]
    ):
        ids += [token.id for token in tokens]
        counts.append(len(tokens))
    return RaggedArray(np.array(ids, np.uint32), np.array(counts, np.int64))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer always splits.

    A split is guaranteed where whitespace follows a visible character, after a single line feed
    between two visible characters, and where one of `PUNCTUATION_MARKS` follows an ASCII letter.
    """
    # Two-byte UTF-8 characters from U+00C0 up are all visible; some longer ones are whitespace.
    is_two_byte_lead = data - 0xC3 <= 0xDF - 0xC3
    is_visible = (data - 0x21 <= 0x7E - 0x21) | is_two_byte_lead
    is_visible[1:] |= is_two_byte_lead[:-1]
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = np.logical_or.reduce(
        [data == mark for mark in PUNCTUATION_MARKS.encode()]
    )
    is_boundary = (is_visible[:-1] & is_whitespace(data[1:])) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[1:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer whose added tokens neither are nor span words."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    if (
        config["type"] != "ByteLevel"
        or config["add_prefix_space"]
        or not config["use_regex"]
    ):
        return False
    return not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or token.content.isalpha()
        or any(
            character.isspace() or character in PUNCTUATION_MARKS
            for character in token.content
        )
        for token in tokenizer.get_added_tokens_decoder().values()
    )
