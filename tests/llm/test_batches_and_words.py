"""Tests for the array helpers used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    limit_arrow_batch_size,
    map_batches,
    split_batch,
)
from orderloom.llm.bloom import BloomFilter
from orderloom.llm.logistic import fit_dense, sigmoid
from orderloom.llm.sampling import bounded_sample, range_bounds
from orderloom.llm.words import LOWERCASE_PUNCTUATION_TABLE, TokenizedTexts
from tests.helpers import collect_tuples
from tests.llm.helpers import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 .\n\x00É 😀"), min_size=1))
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["sliced away", *texts])[1:], LOWERCASE_PUNCTUATION_TABLE
    )
    for row, text in enumerate(texts):
        token_indices = range(tokenized.firsts[row], tokenized.firsts[row + 1])
        assert [tokenized.phrase(i, i + 1) for i in token_indices] == words_of(text)


def test_split_batch_limits_chunk_size_and_preserves_rows():
    texts = ["x" * size for size in (10, 3 * BATCH_BYTES, 10, *[BATCH_BYTES // 3] * 7)]
    chunks = list(split_batch(pa.array(texts)))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= BATCH_BYTES for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).select("id", F.xxhash64("id").alias("hash"))
    bloom = BloomFilter.of(hashes_df.where("id < 20000"), "hash", 20_000)
    matches = bloom.likely_members(hashes_df.orderBy("id").toArrow()["hash"].to_numpy())
    assert matches[:20_000].tolist() == list(range(20_000))
    assert len(matches) < 20_010


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ [2.0, -1.0, 0.0] + 0.5)
    model = fit_dense(features, labels.astype(int), ridge=0.1)
    assert np.allclose([*model.weights, model.bias], [2, -1, 0, 0.5], atol=0.1)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(10_000)
    sample = sorted(collect_tuples(bounded_sample(df, "id", 50)))
    assert len(sample) == 50
    assert sorted(collect_tuples(bounded_sample(df.repartition(7), "id", 50))) == sample
    sizes = np.diff([0, *range_bounds(df, "id", 1000), 10_000])
    assert len(sizes) == 10
    assert sizes.max() < 2000


def test_arrow_batch_size_is_limited_unless_session_overrides_it(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def get_batch_sizes(session) -> list[int]:
        limit_arrow_batch_size(session)
        df = session.range(100, numPartitions=1).select(
            F.repeat(F.lit("x"), 100_000).alias("t")
        )
        return [
            n_rows
            for (n_rows,) in collect_tuples(df.mapInArrow(count_rows, "rows long"))
        ]

    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    default_session.conf.unset(ARROW_BATCH_BYTES_CONF)
    map_batches(default_session.range(1), dict, "id long")
    assert default_session.conf.get(ARROW_BATCH_BYTES_CONF, None) is None
    sizes = get_batch_sizes(default_session)
    assert sum(sizes) == 100 and max(sizes) < 25
    assert get_batch_sizes(tuned_session) == [100]
