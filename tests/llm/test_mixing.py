"""Source mixing meets the targets of a reference implementation to the nearest word."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from orderloom.llm import jobs, mixing
from orderloom.llm.mixing import plan_mix, assign_round_robin_weights
from orderloom.llm.statements import MIX_TARGETS
from tests.helpers import (
    assert_rows_equal,
    dicts,
    create_df,
    get_initial_plan,
    run_sql,
    collect_tuples,
)
from tests.llm.helpers import with_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    caps = {source: Fraction(max_epochs) * size for source, size in sizes.items()}
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(budget) * sum(
        sizes.values()
    )
    while excess and (
        below_cap := [s for s in sizes if targets[s] < caps[s] and weights.get(s)]
    ):
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[s] for s in below_cap)
            )
        excess = sum(max(0, targets[source] - caps[source]) for source in sizes)
        targets = {
            source: min(target, caps[source]) for source, target in targets.items()
        }
    return targets


def generate_skewed_corpus(rng: Random) -> list[tuple]:
    """Generate rows with one dominant source, many small sources and a few very long documents."""
    sources = rng.choices(
        ["hot", None, *"abcdefghijkl"], [300, 9, *range(1, 13)], k=3000
    )
    sizes = rng.choices([0, 1, 7, 40, 5000], [5, 20, 50, 24, 1], k=len(sources))
    return [
        (doc_id, source, "w " * sizes[doc_id]) for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(1.5, 2), (0.3, 2.5), (9, 3), (0, 1)]
)
def test_allocations_meet_reference_targets(strained, budget, max_epochs):
    rng = Random(1)
    rows = generate_skewed_corpus(rng)
    sizes = Counter()
    sampled_words = Counter()
    partial_copies = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    weights = {source: rng.choice([1, 2, 5, 40]) for source in sizes if source != "a"}
    docs = with_conflicting_columns(create_df(strained, rows, SOURCE_DOCS_SCHEMA))
    weights_df = create_df(strained, weights.items(), WEIGHTS_SCHEMA)
    targets = reference_targets(sizes, weights, budget, max_epochs)

    allocations = dicts(
        plan_mix(docs, weights_df, budget=budget, max_epochs=max_epochs).takings()
    )
    assert sorted(row["doc_id"] for row in allocations) == list(range(len(rows)))
    for row in allocations:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["copies"] - round(row["target"]) // sizes[source] <= 1
        assert row["taken"] <= -(-max_epochs // 1) * row["size"]
        sampled_words[source] += row["taken"]
        partial_copies[source] += row["part_words"] > 0
    assert all(
        abs(sampled_words[source] - target) < 0.501
        for source, target in targets.items()
    )
    assert max(partial_copies.values()) <= 1


def test_sampling_is_unbiased_and_deterministic_per_seed(spark):
    docs = create_df(
        spark,
        [(n, "a", "w " * (1 + 9 * (n % 2))) for n in range(4000)],
        SOURCE_DOCS_SCHEMA,
    )
    weights_df = create_df(spark, [("a", 1)], WEIGHTS_SCHEMA)

    def sample_ids(df, seed: int) -> set[int]:
        allocations = plan_mix(df, weights_df, budget=0.25, seed=seed).takings()
        return {
            doc_id
            for (doc_id,) in collect_tuples(allocations.where("taken > 0"), "doc_id")
        }

    baseline_ids = sample_ids(docs, seed=1)
    assert baseline_ids == sample_ids(docs.repartition(7), seed=1)
    assert len(baseline_ids & sample_ids(docs, seed=2)) == pytest.approx(250, abs=60)
    stratum_counts = Counter((doc_id % 2, doc_id < 2000) for doc_id in baseline_ids)
    assert list(stratum_counts.values()) == pytest.approx([250] * 4, abs=60)


def test_output_texts_match_allocated_word_counts(spark):
    rows = [
        (n, "ab"[n % 2], "\n" + " \t".join(f"w{i}" for i in range(n)))
        for n in range(40)
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SOURCE_DOCS_SCHEMA))
    mix = plan_mix(
        docs, create_df(spark, [("a", 9), ("b", 1)], WEIGHTS_SCHEMA), budget=1.37
    )
    word_counts = defaultdict(list)
    for doc_id, _, epoch, text in sorted(collect_tuples(mix.texts(docs))):
        word_counts[doc_id].append(len(text.split()))
        assert rows[doc_id][2].startswith(text) and epoch == len(word_counts[doc_id])
    allocations = dicts(mix.takings().where("taken > 0"))
    assert any(row["part_words"] for row in allocations)
    assert word_counts == {
        row["doc_id"]: [row["size"]] * row["copies"]
        + [row["part_words"]] * (row["part_words"] > 0)
        for row in allocations
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "mute", None),
        (2, "mute", ""),
        (3, "unweighed", "w"),
        (None, "long", "w " * 10**6),
    ]
    rows += [(4, None, "one two three four")] * 2
    weights = [
        ("mute", 1),
        ("long", 500_000),
        (None, 1),
        (None, 3),
        ("absent", 7),
        ("long", None),
    ]
    weights += [("unweighed", invalid) for invalid in (-1, float("nan"), float("inf"))]
    docs = create_df(spark, rows, SOURCE_DOCS_SCHEMA)
    weights_df = create_df(spark, weights, WEIGHTS_SCHEMA)
    allocations = plan_mix(docs, weights_df, budget=500_004 / 1_000_009).takings()
    expected = [(1, 0), (2, 0), (3, 0), (None, 500_000), (4, 4), (4, 0)]
    assert_rows_equal(allocations.select("doc_id", "taken"), expected)
    assert collect_tuples(plan_mix(docs.limit(0), weights_df).takings()) == []
    with pytest.raises(ValueError):
        plan_mix(docs, weights_df, max_epochs=0)


def test_source_with_duplicate_rows_meets_target_with_full_copies(strained):
    rows = [(None, "copies", "one two three")] * 2001 + [(7, None, "word")] * 10
    docs = with_conflicting_columns(
        create_df(strained, [*rows, (8, "plain", "a b c d")], SOURCE_DOCS_SCHEMA)
    )
    weights_df = create_df(
        strained, [("copies", 6003), (None, 10), ("plain", 4)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(docs, weights_df, budget=1.3)

    expected_allocations = {
        (None, 6): 600,
        (None, 4): 1,
        (None, 3): 1400,
        (7, 2): 3,
        (7, 1): 7,
        (8, 5): 1,
    }
    assert (
        Counter(collect_tuples(mix.takings(), "doc_id", "taken"))
        == expected_allocations
    )
    expected_texts = {"one two three": 2601, "one": 1, "word": 13, "a b c d": 1, "a": 1}
    assert (
        Counter(
            text for (text,) in collect_tuples(mix.texts(docs.repartition(5)), "text")
        )
        == expected_texts
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "￮", "😀", None]
    docs = create_df(
        spark, [(1, name, "") for name in names[::-1] * 2], SOURCE_DOCS_SCHEMA
    )
    assert_rows_equal(
        assign_round_robin_weights(docs, (5, 2, 1, 7)),
        zip(names, [5.0, 2.0, 1.0, 7.0, 5.0, 2.0]),
    )


def test_job_matches_reference_sql_without_python_udfs(
    spark, sample_tables, monkeypatch
):
    materialize, plans = mixing.materialize, []

    def materialize_spy(df):
        plans.append(get_initial_plan(df))
        return materialize(df)

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    result = jobs.source_mix(spark, sample_tables)
    texts = jobs.mixed_texts(spark, sample_tables)
    columns, expected = run_sql(sample_tables, MIX_TARGETS)
    assert_rows_equal(result.select(columns), expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", "".join([*plans, get_initial_plan(result)])
    )
    assert "Exchange hashpartitioning" not in get_initial_plan(texts)
