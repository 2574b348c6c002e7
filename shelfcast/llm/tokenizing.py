"""Batch tokenization that caches the token ids of each distinct word."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.arrays import to_list_array
from shelfcast.llm.text import (
    binary_array,
    is_in_byte_set,
    raw_bytes,
    split_words_batched,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 200

# Words of ASCII and Latin-1 letters, which normalize and split the same in every Unicode version.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
PROBE_TEXT = "  It's 2024:\tÉté,  STRAßE... (naïve)!?\nword-break 3×4 ΟΔΟΣ 文字, é. <|endoftext|>x "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(folder, name)


class CachingEncoder:
    """Encodes texts using a `tokenizers` JSON definition, appending `eos_id` to each text.

    A lowercasing BPE with an end-of-word suffix encodes each word independently, so token ids can
    be cached per word. Falls back to encoding whole texts if the two methods give different
    results on a probe text.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = np.array([eos_id], ID_TYPE).tobytes()
        # Cached words and their token ids. The empty string is the end-of-text sentinel.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([self._end], pa.binary())
        self.is_word_by_word = self._prepare_for_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as bytes and the offsets that delimit each text."""
        return self._by_word(texts) if self.is_word_by_word else self._by_text(texts)

    def _prepare_for_words(self) -> bool:
        tokenizer = self._tokenizer
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not word_suffix:
            return False
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(word_suffix)]
        ] = True
        self._merges_only = Tokenizer(tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in special_chars
        ).encode()
        probe = pa.array([PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encoded]

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        bounds = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        encoded = []
        for line in pc.binary_join(
            to_list_array(words.cast(pa.string()), bounds), " "
        ).to_pylist():
            (encoding,) = self._merges_only.encode_batch_fast(
                [line], add_special_tokens=False
            )
            encoded += encoding.ids
        ids = np.array(encoded, ID_TYPE)
        return binary_array(
            ids, ID_BYTES * np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode_each(texts.to_pylist())
        return raw_bytes(pa.array([ids + self._end for ids in encoded]))

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Add a space between an ASCII letter and punctuation; the tokenizer splits there anyway."""
        data, bounds = raw_bytes(texts)
        punct_positions = np.flatnonzero(is_in_byte_set(data[1:], self._marks)) + 1
        split_points = punct_positions[
            (data[punct_positions - 1] | 0x20) - ord("a") < 26
        ]
        buffers = bounds + np.searchsorted(split_points, bounds), np.insert(
            data, split_points, ord(" ")
        )
        return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Tokenize and cache new words, then return the cache index of each vocabulary word."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._words, self._ids = self._words[:1], self._ids[:1]
        is_plain = np.asarray(pc.match_substring_regex(vocabulary, PLAIN_WORD))
        plain_words = pc.utf8_lower(vocabulary.filter(is_plain))
        other_words = vocabulary.filter(~is_plain)
        merged = pa.concat_arrays(
            [self._words, plain_words, other_words]
        ).dictionary_encode()
        n_cached, self._words = len(self._words), merged.dictionary
        cache_indices = np.empty(len(vocabulary), np.int32)
        cache_indices[np.argsort(~is_plain, kind="stable")] = merged.indices.to_numpy()[
            n_cached:
        ]
        other_start = cache_indices[is_plain].max(initial=n_cached - 1) + 1
        plain_ids = self._encode_plain(self._words[n_cached:other_start])
        other_ids = pa.array(
            self._encode_each(self._words[other_start:].to_pylist()), pa.binary()
        )
        self._ids = pa.concat_arrays([self._ids, plain_ids, other_ids])
        return cache_indices

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words_batched(self._with_marks_apart(texts))
        cache_indices = np.insert(
            self._learn(words.vocabulary).take(words.ids), words.bounds[1:], 0
        )
        data, offsets = raw_bytes(self._ids.take(cache_indices))
        return data, offsets[words.bounds + np.arange(len(words.bounds))]
