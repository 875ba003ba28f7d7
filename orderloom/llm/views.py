"""Two feature views of a document for co-training: text content and page metadata.

Every feature is in the range [0, 1] and is quantized to one byte.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Columns,
    binary_array,
    map_batches,
    find_segment_indices,
    get_bytes_and_offsets,
    sanitize_text,
)
from orderloom.llm.words import LOWERCASE_WHITESPACE_TABLE, TokenizedTexts

_TRIGRAM_BUCKETS = 256
_FIELD_BUCKETS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Smoothing term added to the text length in ratios, so very short texts give only a weak signal.
_PRIOR_BYTES = 64

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    set(string.punctuation) - set(".,!?"),
)
_CHARACTER_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)], float
)

VIEW_WIDTHS = {
    "content": _TRIGRAM_BUCKETS + 1,
    "metadata": _FIELD_BUCKETS + len(_CHARACTER_CLASSES) + 2,
}


def build_document_views(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``doc_id`` with both views of its full text, packed into binary columns.

    ``content`` holds hashed trigram frequencies and the fraction of consecutively repeated words.
    ``metadata`` has no lexical features: it holds the page's hashed ``fields``, its size, its
    compressibility and its character class distribution.
    """
    field_hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in fields
    ]
    projected = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        F.array(*field_hashes).cast("array<long>").alias("fields"),
    )
    return map_batches(
        projected, _compute_batch_views, "doc_id long, content binary, metadata binary"
    )


def unpack_view(view: str, packed: pa.Array) -> np.ndarray:
    """Decode a packed view into its feature matrix."""
    return get_bytes_and_offsets(packed)[0].reshape(-1, VIEW_WIDTHS[view]) / np.float32(
        255
    )


def _compute_batch_views(batch: pa.RecordBatch) -> Columns:
    data, offsets = get_bytes_and_offsets(batch["text"])
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(batch)), sizes)
    smoothed_sizes = sizes[:, None] + _PRIOR_BYTES

    data_u32 = data.astype(np.uint32)
    trigrams = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * _HASH_MULTIPLIER >> 24
    in_bounds = rows[:-2] == rows[2:]
    trigram_counts = _compute_histograms(
        rows[2:][in_bounds], trigrams[in_bounds], len(batch)
    )
    content = [
        np.sqrt(trigram_counts / smoothed_sizes),
        _compute_repeated_word_ratio(batch["text"]),
    ]

    fields = np.zeros((len(batch), _FIELD_BUCKETS))
    buckets = (
        batch["fields"].flatten().to_numpy().reshape(len(batch), -1) % _FIELD_BUCKETS
    )
    np.put_along_axis(fields, buckets, 1, axis=1)
    class_counts = _compute_histograms(rows, data, len(batch)) @ _CHARACTER_CLASS_MATRIX
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [codec.compress(text.as_buffer()).size for text in batch["text"]]
    )
    space_savings = (sizes - compressed_sizes) / (sizes + _PRIOR_BYTES)
    metadata = [
        fields,
        np.sqrt(class_counts / smoothed_sizes),
        np.log1p(sizes) / 16,
        space_savings,
    ]
    return {
        "doc_id": batch["doc_id"],
        "content": _pack_features(content),
        "metadata": _pack_features(metadata),
    }


def _compute_histograms(
    rows: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.bincount(rows << 8 | values, minlength=num_rows << 8).reshape(
        num_rows, 256
    )


def _compute_repeated_word_ratio(texts: pa.Array) -> np.ndarray:
    """Return the smoothed fraction of words in each text that repeat the previous word."""
    words = TokenizedTexts.of(texts, LOWERCASE_WHITESPACE_TABLE)
    hashes = words.hashes()
    repeat_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    rows = find_segment_indices(words.firsts, repeat_indices)
    counts = np.bincount(
        rows[repeat_indices > words.firsts[rows]], minlength=len(texts)
    )
    return counts / (words.counts + _PRIOR_BYTES / 8)


def _pack_features(features: list[np.ndarray]) -> pa.Array:
    matrix = np.rint(np.column_stack(features).clip(0, 1) * 255).astype(np.uint8)
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
