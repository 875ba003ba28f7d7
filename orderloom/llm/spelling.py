"""Group spelling variants using single-edit candidates pruned by a Bloom filter.

Words are not compared pairwise. Each word generates hundreds of candidate edits, almost none of
which are in the vocabulary. Candidates are checked map-side against a Bloom filter of the words of
that length. Only the positives are shuffled, joined to the vocabulary and verified by exact string
comparison. The filter therefore affects the cost but never the result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_stream,
    sanitize_text,
)
from orderloom.llm.blocked_bloom import ShardedBloom
from orderloom.llm.edits import EqualLengthWords
from orderloom.operators.frames import attach, estimate_task_count
from orderloom.scratch import materialize

# Regex character class for the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# Words of this length or longer are rare, so they share one shard.
_MAX_SHARD_WORD_LENGTH = 32


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more ``letters``.

    Only A to Z are lowercased. Null and empty texts produce no rows, long texts are not truncated,
    duplicate rows are kept, null ids pass through, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letters}{{{max(1, min_length)},}}+"), 0
    )
    # For ASCII strings, Spark's ``lower`` is much faster than ``translate``.
    lowercased = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase))
    words = select_id_and_text(docs).select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", lowercased)


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` that meets both minimums, with its count ``n``.

    Map-side aggregation prevents very frequent words from causing skew. Null words are dropped.
    """
    eligible_words = occurrences.where(F.length("word") >= min_length)
    return (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, dominance: int = 5, *, filter_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours
    if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most
    frequent neighbour, with ties broken by code point order, if that neighbour is at least
    ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is the end
    of the chain of forms, or the word itself if it has no form.

    ``filter_bytes`` limits the data collected and broadcast. The cost per word is its length times
    the number of distinct letters in the vocabulary, so words may be of any length.

    Null words, empty words and rows without a positive count are dropped. Counts of duplicate words
    are summed. Other columns are ignored, and an empty vocabulary returns no rows.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or forms could lead in a circle."
        )
    words = _build_keyed_vocabulary(vocabulary)
    most_frequent = F.min(
        F.struct((-F.col("near_n")).alias("rarity"), "near", "near_n")
    )
    neighbours = (
        _find_single_edit_pairs(words, filter_bytes)
        .groupBy("word")
        .agg(F.count_distinct("near").alias("n_near"), most_frequent.alias("best"))
    )
    is_dominant = F.col("best.near_n") >= dominance * F.col("n")
    forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, F.col("best.near_n")).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    forms_with_roots = forms.join(_resolve_roots(forms, dominance), "word", "left")
    return forms_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def likely_edits(words: DataFrame, filter_bytes: int) -> DataFrame:
    """Return the hashed edits of keyed words that pass the Bloom filter. No others are shuffled."""
    sharded = words.withColumn(
        "shard", F.least("length", F.lit(_MAX_SHARD_WORD_LENGTH))
    )
    bloom = ShardedBloom.of(
        sharded, dict(sharded.groupBy("shard").count().collect()), filter_bytes
    )
    # Safe to collect: the number of distinct letters is bounded by Unicode.
    letters = words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct()
    alphabet = sorted(letter for (letter,) in letters.collect())
    # Range-partition by length so that each task needs only a few filter shards.
    partitioned = words.drop("n").repartitionByRange(
        estimate_task_count(words), "length", "key"
    )
    return map_stream(
        partitioned.sortWithinPartitions("length"),
        partial(_probe_bloom_filter, bloom, alphabet),
        "key long, place int, letter string, near_key long",
    )


def _build_keyed_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Materialize the distinct words with their count, ``length`` and hash ``key``."""
    word_counts = (
        vocabulary.select(sanitize_text("word").alias("word"), F.col("n").cast("long"))
        .where((F.col("word") != "") & (F.col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.length("word").alias("length"))
    )
    return materialize(
        map_stream(
            word_counts, _with_hash_keys, "word string, n long, length int, key long"
        )
    )


def _find_single_edit_pairs(words: DataFrame, filter_bytes: int) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for words one edit apart, in both directions.

    Hash collisions can produce duplicate pairs.
    """
    targets = words.select("key", "word", "n").toDF("near_key", "near", "near_n")
    # Join to the targets first to drop false positives before joining the source words.
    candidates = (
        likely_edits(words, filter_bytes).join(targets, "near_key").join(words, "key")
    )
    neighbour = F.col("near")
    edited = F.overlay("word", "letter", "place", 1)
    verified = candidates.where((edited == neighbour) & (F.col("word") != neighbour))
    reversed_pair = F.struct(
        neighbour.alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")
    )
    return verified.select(
        F.inline(F.array(F.struct("word", "near", "near_n"), reversed_pair))
    )


def _resolve_roots(forms: DataFrame, dominance: int) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Each hop multiplies the count by at least ``dominance``, so the range of counts bounds the chain
    length. Each join doubles the hops covered, so even 64-bit counts need at most six joins.
    """
    edges = forms.where(F.col("form").isNotNull())
    min_count, max_count = edges.agg(F.min("n"), F.max("form_n")).first()
    pointers = edges.select("word", F.col("form").alias("root"))
    hops = 1
    while min_count and min_count * dominance ** (hops + 1) <= max_count:
        joined = attach(pointers, pointers.toDF("root", "further"), "root", "left")
        pointers = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops *= 2
    return pointers


def _split_by_length(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _with_hash_keys(batches: Batches) -> Iterator[Columns]:
    for batch in _split_by_length(batches):
        keys = EqualLengthWords(batch["word"]).keys().view(np.int64)
        yield dict(zip(batch.column_names, batch.columns), key=keys)


def _probe_bloom_filter(
    bloom: ShardedBloom, alphabet: Sequence[str], batches: Batches
) -> Iterator[Columns]:
    for batch in _split_by_length(batches):
        for edits in EqualLengthWords(batch["word"]).edits(alphabet):
            if len(
                hits := bloom.passes(
                    min(edits.length, _MAX_SHARD_WORD_LENGTH), edits.keys
                )
            ):
                yield {
                    "key": batch["key"].take(edits.rows[hits]),
                    "place": edits.places[hits] + 1,
                    "letter": pa.repeat(edits.letter, len(hits)),
                    "near_key": edits.keys[hits].view(np.int64),
                }
