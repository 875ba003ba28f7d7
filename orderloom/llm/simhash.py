"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code keys."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from orderloom.llm.batches import Columns, select_id_and_text, index_ranges, map_batches
from orderloom.llm.golay import MAX_DISTANCE, bit_patterns, fuzzy_keys
from orderloom.llm.words import LOWERCASE_WHITESPACE_TABLE, TokenizedTexts
from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.graphs import find_connected_components
from orderloom.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_bucket_size: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest connected id).

    Fingerprints are connected when they differ in at most ``max_distance`` bits. They are
    deduplicated first, so exact copies add no comparisons, then bucketed by Golay key and verified.
    Buckets of ``hot_bucket_size`` or more members skip pairwise comparison without losing
    connectivity.

    There is one output row per input row, and other columns are ignored. Null and empty texts have
    fingerprint 0 and so form one group. Rows that share an id count as one document, which merges
    the groups of all its texts. A row with a null id adds no edges; it takes the group of an equal
    fingerprint, if there is one. An empty input returns no rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}.")
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )
    edges = union_by_name(
        _build_edges(nodes, max_distance, hot_bucket_size),
        _build_same_id_edges(fingerprints, nodes),
    )
    components = nodes.join(find_connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return attach(fingerprints, components, "fingerprint", "left")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, with A to Z lowercased. Every shingle in the text counts, including duplicates. A
    text with fewer than ``shingle_words`` words is a single shingle.
    """
    batch_fn = partial(_fingerprint_batch, shingle_words)
    return map_batches(
        select_id_and_text(docs), batch_fn, "doc_id long, fingerprint long"
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"], LOWERCASE_WHITESPACE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    row_indices = np.repeat(np.arange(len(batch)), shingle_counts)
    shingle_starts = index_ranges(words.firsts[:-1], shingle_counts)
    digests = _hash_slices(
        words.joined,
        words.starts[shingle_starts],
        words.starts[shingle_starts + widths[row_indices]] - 1,
    )

    # Counting byte values takes an eighth of the work of counting individual bits.
    row_indices <<= 8
    histograms = (
        np.bincount(row_indices | byte, minlength=len(batch) << 8) for byte in digests.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    packed = np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": packed.view(">i8").ravel().astype(np.int64),
    }


def _hash_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 8-byte big-endian XXH64 digest of each slice of ``text``."""
    digests = bytearray()
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        digests += b"".join(
            [xxh64_digest(text[start:end], _SEED) for start, end in spans]
        )
    return np.frombuffer(digests, np.uint8).reshape(-1, 8)


def _build_edges(
    nodes: DataFrame, max_distance: int, hot_bucket_size: int
) -> DataFrame:
    """Return enough verified edges to connect all fingerprint pairs within ``max_distance``."""
    schema = "key long, node long, fingerprint long"
    keyed_nodes = map_batches(
        nodes, partial(_generate_bucket_keys, max_distance), schema
    )
    shared_keys = materialize(
        keyed_nodes.groupBy("key").count().where(F.col("count") > 1)
    )
    members = materialize(keyed_nodes.join(shared_keys, "key"))
    is_hot_bucket = F.col("count") >= hot_bucket_size
    candidates = union_by_name(
        _bucket_pairs(members.where(~is_hot_bucket)),
        _midpoint_candidate_pairs(members.where(is_hot_bucket), max_distance),
    )
    node, other = F.col("node"), F.col("other.node")
    is_within_distance = (
        _hamming_distance("fingerprint", "other.fingerprint") <= max_distance
    )
    return candidates.where(is_within_distance & (node != other)).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("root")
    )


def _build_same_id_edges(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each id with multiple fingerprints to their representative nodes."""
    has_multiple = (F.min("fingerprint") != F.max("fingerprint")).alias("varies")
    multi_fingerprint_ids = materialize(
        fingerprints.groupBy("doc_id").agg(has_multiple).where("varies")
    )
    roots = nodes.withColumnRenamed("node", "root")
    doc_roots = fingerprints.join(multi_fingerprint_ids, "doc_id", "left_semi").join(
        roots, "fingerprint"
    )
    return doc_roots.where(F.col("doc_id") > F.col("root")).select(
        F.col("doc_id").alias("node"), "root"
    )


def _generate_bucket_keys(max_distance: int, batch: pa.RecordBatch) -> Columns:
    row_indices, keys = fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance)
    exploded = batch.take(row_indices)
    return {
        "key": keys,
        "node": exploded["node"],
        "fingerprint": exploded["fingerprint"],
    }


def _bucket_pairs(members: DataFrame) -> DataFrame:
    others = members.select("key", F.struct("node", "fingerprint").alias("other"))
    pairs = members.join(others, "key").where(F.col("node") > F.col("other.node"))
    return pairs.select("node", "fingerprint", "other")


def _midpoint_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate pairs that connect hot buckets. The output is linear in the member count.

    Two matching fingerprints share a midpoint within half the distance of each. Both then also
    match the fingerprint closest to that midpoint, so they only need to be paired with that one.
    """
    patterns = np.array(bit_patterns(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    flip_masks = F.from_json(F.lit(str(patterns.tolist())), "array<long>")
    midpoints = (
        members.select("node", "fingerprint")
        .distinct()
        .withColumn("flip", F.explode(flip_masks))
        .withColumn("midpoint", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    )
    closest = F.min(F.struct(F.bit_count("flip"), "node", "fingerprint"))
    hubs = midpoints.groupBy("midpoint").agg(
        closest.alias("hub"), F.count("*").alias("size")
    )
    pairs = attach(midpoints, hubs.where(F.col("size") > 1), "midpoint")
    other = F.struct("hub.node", "hub.fingerprint").alias("other")
    return pairs.select("node", "fingerprint", other)


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))
