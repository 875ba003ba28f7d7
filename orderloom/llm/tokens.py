"""Encode texts with a byte-level BPE tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    split_batch,
    get_bytes_and_offsets,
    release_memory,
)

# Cache size limit, enough for about a million words and their token ids.
_MEMORY_BYTES = 48 * 1024 * 1024
_WORD_BATCH_SIZE = 4096
_BYTES_AT_ONCE = 2 * 1024 * 1024
_MAX_CHUNKS = 256

_BLANKS = b" \n"
_PUNCTUATION = b".,!?;:"
# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ``ids`` of several texts, with text and sentence start offsets."""

    ids: np.ndarray
    text_offsets: np.ndarray
    sentence_starts: np.ndarray


class WordEncoder:
    """A caching encoder that matches whole-text tokenization at a fraction of the cost.

    A byte-level tokenizer never merges across the start of a space or newline before a word, nor
    between a letter and a punctuation mark. Texts are split at those boundaries, and the token ids
    of each piece are cached.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not is_plain_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            or any(
                set(token.content.encode()) & set(_BLANKS + _PUNCTUATION)
                for token in added_tokens
            )
        ):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE without a normalizer."
            )
        self._no_word_start = _WHITESPACE_LEAD_BYTES + bytes(
            t.content.encode()[0] for t in added_tokens
        )
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one or more texts in chunks, since intermediate arrays far exceed the input."""
        parts = [
            self._encode_some(chunk) for chunk in split_batch(texts, _BYTES_AT_ONCE)
        ]
        release_memory()
        offsets = lengths_to_offsets([len(part.ids) for part in parts])
        return EncodedBatch(
            np.concatenate([part.ids for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.text_offsets) for part in parts])
            ),
            np.concatenate(
                [part.sentence_starts + offset for part, offset in zip(parts, offsets)]
            ),
        )

    def _encode_some(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = get_bytes_and_offsets(texts)
        text = data.tobytes()
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[:-2] = (
            _byte_mask(text, _BLANKS)[:-1] > _byte_mask(text, self._no_word_start)[1:]
        )
        is_boundary[1:-1] |= (
            _byte_mask(text, string.ascii_letters.encode())[:-1]
            & _byte_mask(text, _PUNCTUATION)[1:]
        )
        # Trailing whitespace does not precede a word, regardless of how the next text starts.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        packed_ids, byte_offsets = get_bytes_and_offsets(
            self._look_up(binary_array(data, boundaries))
        )
        id_offsets = byte_offsets // 4
        first_bytes = data[boundaries[:-1]].tobytes()
        previous_bytes = data[boundaries[:-1] - 1].tobytes()
        is_sentence_start = _byte_mask(first_bytes, b"\n") | _byte_mask(
            first_bytes, b" "
        ) & _byte_mask(previous_bytes, b".!?\n")
        return EncodedBatch(
            packed_ids.view("<u4"),
            id_offsets[np.searchsorted(boundaries, offsets)],
            id_offsets[:-1][is_sentence_start],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. The hash table is built on ``words``, not the cache."""
        dict_encoded = words.dictionary_encode()
        matches = pc.index_in(self._known["word"], dict_encoded.dictionary)
        cached_indices = matches.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(matches.is_valid())
        new_indices = np.delete(np.arange(len(dict_encoded.dictionary)), cached_indices)
        new_ids = self._learn(dict_encoded.dictionary.take(new_indices))
        sort_order = np.argsort(np.concatenate([cached_indices, new_indices]))
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(sort_order)
            .take(dict_encoded.indices)
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        ids = pa.chunked_array(
            map(self._tokenize, batches), pa.large_binary()
        ).combine_chunks()
        if self._known.nbytes < _MEMORY_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": words, "ids": ids})]
            )
        if self._known["ids"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids_per_word = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(ids_per_word), "<u4")
        return binary_array(
            ids, 4 * lengths_to_offsets(np.fromiter(map(len, ids_per_word), np.int64))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return WordEncoder(definition)


def _byte_mask(text: bytes, values: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in values for byte in range(256))), bool
    )
