"""Tests that spelling variants match a character-by-character reference implementation."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import jobs, spelling
from orderloom.llm.blocked_bloom import ShardedBloom
from orderloom.llm.edits import EqualLengthWords
from orderloom.llm.spelling import count_words, group_variants, extract_words
from orderloom.llm.statements import SPELLING_VARIANTS
from tests.helpers import assert_rows_equal, create_df, run_sql, collect_tuples
from tests.llm.helpers import with_conflicting_columns, documents

VOCABULARY_SCHEMA = "word string, n long"


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_variants(counts: dict[str, int], dominance: int = 5) -> list[tuple]:
    # Block on prefix and suffix: a single edit cannot change both unless the word is very short.
    affix_len = min(map(len, counts), default=0) // 2
    by_affix = defaultdict(set)
    affixes = {
        word: (word[:affix_len], word[len(word) - affix_len :]) for word in counts
    }
    for word, affix in ((word, affix) for word in counts for affix in affixes[word]):
        by_affix[affix].add(word)
    neighbors = {
        w: [c for c in by_affix[p] | by_affix[s] if is_within_one_edit(w, c)]
        for w, (p, s) in affixes.items()
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    corrections = {
        w: c
        for w, c in top_neighbor.items()
        if c and counts[c] >= dominance * counts[w]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def key_of(word: str) -> int:
    return EqualLengthWords(pa.array([word])).keys()[0]


@settings(deadline=None, database=None)
@given(st.text("\x00abé😀", min_size=2, max_size=9))
def test_edit_key_matches_key_of_edited_word(word):
    variants = []
    for edits in EqualLengthWords(pa.array([word])).edits("\x00abé😀"):
        edited = [word[:pos] + edits.letter + word[pos + 1 :] for pos in edits.places]
        assert list(edits.keys) == list(map(key_of, edited))
        variants += edited
    assert len(variants) == len(set(variants))
    assert all(
        is_within_one_edit(word, v) and (len(v), v) < (len(word), word)
        for v in variants
    )


def test_bloom_shard_accepts_members_and_limits_false_positives_within_byte_budget(
    spark,
):
    hashed_df = spark.range(40_000).select(
        "id", (F.col("id") % 2).alias("shard"), F.xxhash64("id")
    )
    members_df = hashed_df.toDF("id", "shard", "key")
    keys = members_df.orderBy("id").toArrow()["key"].to_numpy().view(np.uint64)
    for max_bytes, max_false_positives in ((10**9, 40), (8_000, 19_000)):
        bloom = ShardedBloom.of(members_df, {0: 20_000, 1: 20_000}, max_bytes)
        hits_by_shard = Counter(bloom.passes(1, keys) % 2)
        assert hits_by_shard[1] == 20_000 and hits_by_shard[0] <= max_false_positives
        assert (
            sum(shard.value.nbytes - 8 for shard in bloom.shards.values()) <= max_bytes
        )
        assert not len(bloom.passes(2, keys))


@pytest.mark.parametrize(("dominance", "filter_bytes"), [(5, 10**6), (2, 0)])
def test_variants_match_brute_force_regardless_of_filter_saturation(
    spark, dominance, filter_bytes
):
    rng = Random(dominance)
    words = [
        "".join(w) for length in range(1, 6) for w in product("aé￮😀", repeat=length)
    ]
    counts = {
        word: rng.choice([1, 2, 5, 10, 25, 250, 9000])
        for word in rng.sample(words, 400)
    }
    counts |= {"x" * length: 5 ** (36 - length) for length in range(28, 37)}
    vocabulary_df = with_conflicting_columns(
        create_df(spark, counts.items(), VOCABULARY_SCHEMA)
    )
    result = group_variants(vocabulary_df, dominance, filter_bytes=filter_bytes)
    assert_rows_equal(result, reference_variants(counts, dominance))


def test_distinguishes_words_with_hash_collisions(spark):
    # The Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    word, complement = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    assert key_of(word) == key_of(complement)
    counts = {
        word: 50,
        complement: 5,
        word + "c": 1,
        complement + "c": 1,
        "z" * 200_000: 9,
        "z" * 200_001: 1,
    }
    assert_rows_equal(
        group_variants(create_df(spark, counts.items(), VOCABULARY_SCHEMA)),
        reference_variants(counts),
    )


def test_most_edits_are_filtered_before_shuffle(spark, monkeypatch):
    rng = Random(0)
    original_likely_edits = spelling.likely_edits
    candidate_dfs = []
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)): 5 for _ in range(3000)
    }

    def spy_likely_edits(*args):
        candidate_dfs.append(original_likely_edits(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(spelling, "likely_edits", spy_likely_edits)
    result = group_variants(create_df(spark, words.items(), VOCABULARY_SCHEMA))
    assert result.where("n_near > 0").count() == 0
    assert candidate_dfs[0].count() < len(words) / 5


def test_handles_edge_case_inputs(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "ÉCOLES, Écoles×2 short"),
        *[(3, "aaaaaa-AAAAAA_b")] * 2,
    ]
    counts_df = count_words(extract_words(documents(spark, texts)), min_count=1)
    assert_rows_equal(counts_df, [("Écoles", 1), ("Écoles×", 1), ("aaaaaa", 4)])

    edge_cases = [
        (None, 9),
        ("", 9),
        ("ab", None),
        ("ac", 0),
        ("a", 1),
        ("b", 2),
        ("b", 3),
    ]
    assert_rows_equal(
        group_variants(create_df(spark, edge_cases, VOCABULARY_SCHEMA)),
        reference_variants({"a": 1, "b": 5}),
    )
    assert collect_tuples(group_variants(create_df(spark, [], VOCABULARY_SCHEMA))) == []
    with pytest.raises(ValueError):
        group_variants(counts_df, dominance=1)


def test_job_matches_reference_sql(spark, sample_tables):
    columns, expected = run_sql(sample_tables, SPELLING_VARIANTS)
    result = jobs.spelling_variants(spark, sample_tables)
    assert result.columns == columns
    assert any(correction for _, correction, *_ in expected)
    assert_rows_equal(result, expected)
