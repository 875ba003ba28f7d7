"""Deduplicate labelled texts so that repeated examples are not overweighted in training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Columns,
    select_id_and_text,
    index_ranges,
    map_batches,
    lengths_to_offsets,
)
from orderloom.llm.sampling import bounded_sample, deduplicate_labels
from orderloom.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    TokenizedTexts,
    hash_shingles,
)
from orderloom.scratch import materialize

# MinHash LSH parameters. Two texts with a shingle Jaccard similarity of 0.9 almost always share a
# band. At 0.5, the probability is about 1 in 16.
_SHINGLE_WORDS, _BANDS, _BAND_HASHES = 3, 16, 8
_PERMUTATIONS = hash_shingles(np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64), 1) | 1


def sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Deduplicate, then sample up to ``limit`` examples (``digest``, ``label``, ``text``).

    Exact duplicates become one example, with label 1 taking precedence on conflict. Near duplicates
    are removed only within a class, because the few words that differ may determine the label.
    """
    texts = select_id_and_text(docs)
    digest = F.unhex(F.sha2("text", 256))
    schema = "doc_id long, digest binary, bands array<long>"
    # The labels may be too large to broadcast, so shuffle only IDs and signatures for the join.
    signatures = map_batches(
        texts.withColumn("digest", digest), _with_minhash_bands, schema
    )
    labelled = signatures.join(deduplicate_labels(labels), "doc_id")
    exact_deduped = labelled.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    deduped = materialize(_drop_near_duplicates(materialize(exact_deduped)))
    sampled = texts.join(
        F.broadcast(bounded_sample(deduped, "doc_id", limit)), "doc_id"
    )
    return (
        sampled.where(digest == F.col("digest"))
        .select("digest", "label", "text")
        .distinct()
    )


def _drop_near_duplicates(signatures: DataFrame) -> DataFrame:
    """Drop texts that share an LSH band with a text that has the same label and a smaller ID."""
    doc_bands = signatures.withColumn("band", F.explode("bands"))
    doc_bands = doc_bands.withColumn("band", F.xxhash64("label", "band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    collisions = materialize(buckets.where(F.col("size") > 1))
    duplicates = doc_bands.join(collisions, "band").where(
        F.col("doc_id") > F.col("first")
    )
    return signatures.drop("bands").join(
        duplicates.select("digest").distinct(), "digest", "left_anti"
    )


def _with_minhash_bands(batch: pa.RecordBatch) -> Columns:
    """Compute MinHash LSH bands over each full text. Texts shorter than a shingle get no bands."""
    words = TokenizedTexts.of(batch["text"], LOWERCASE_PUNCTUATION_TABLE)
    counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
    shingles = hash_shingles(words.hashes(), _SHINGLE_WORDS)
    shingles = shingles[index_ranges(words.firsts[:-1], counts)]
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    )
    bands = hash_shingles(minhashes.ravel().view(np.uint64), _BAND_HASHES)[
        ::_BAND_HASHES
    ]
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "bands": pa.ListArray.from_arrays(
            lengths_to_offsets(_BANDS * (counts > 0)), bands
        ),
    }
