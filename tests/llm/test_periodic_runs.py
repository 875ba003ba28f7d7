"""Periodic run detection matches a brute-force search over every period and offset."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom import scratch
from orderloom.llm import jobs
from orderloom.llm.periodic_runs import collapse_runs
from orderloom.llm.run_tiles import RunRule, z_function
from tests.helpers import assert_rows_equal, dicts, read_table, collect_tuples
from tests.llm.helpers import documents, generate_text


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(ids) // rule.min_repeats + 1):
        matches = np.concatenate([[False], ids[:-period] == ids[period:], [False]])
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long = ends - starts + period >= max(
            rule.min_words, rule.min_repeats * period
        )
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            runs.setdefault((start, end - start + period), period)
    run_tuples = [(start, length, period) for (start, length), period in runs.items()]
    return sorted(run_tuples, key=lambda run: (run[0], run[2]))


def reference_collapse(
    doc_id: int | None, text: str | None, rule: RunRule = RunRule()
) -> tuple:
    words = split(text)
    runs = reference_runs(words, rule)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        runs,
        " ".join(w for i, w in enumerate(words) if i not in dropped),
    )


def generate_nested_repeats(rng: Random, depth: int = 3) -> list[str]:
    """Generate nested repeats from a small vocabulary, with random truncation and substitutions."""
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 4))
    phrase = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    words = (phrase * 7)[: rng.randint(len(phrase), 7 * len(phrase))]
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] = "blemish"
    return words


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1)), st.integers(1, 40))
def test_z_function_matches_brute_force(values, count):
    def common_prefix_length(offset: int) -> int:
        return max(
            n
            for n in range(len(values) + 1)
            if values[:n] == values[offset : offset + n]
        )

    assert (
        z_function(values, count)
        == [common_prefix_length(offset) for offset in range(len(values))][:count]
    )


@pytest.mark.parametrize(
    ("rule", "tile_words"),
    [(RunRule(), 4096), (RunRule(), 1), (RunRule(2, 2), 16), (RunRule(40, 3), 50)],
)
def test_runs_match_brute_force_across_tile_sizes(spark, rule, tile_words):
    rng = Random(tile_words)
    texts = [" ".join(generate_nested_repeats(rng)) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(150)]
    result = collapse_runs(
        documents(spark, enumerate(texts)), rule, tile_words=tile_words
    )
    assert_rows_equal(
        result, [reference_collapse(*doc, rule) for doc in enumerate(texts)]
    )


def test_detects_minimum_length_run_at_every_offset(spark):
    texts = [
        " ".join(
            [
                *(f"x{n}" for n in range(offset)),
                *(f"w{n % period}" for n in range(length)),
            ]
        )
        for period in (1, 2, 3, 4, 7, 8, 15, 16)
        for offset in range(2 * period + 4)
        for length in (max(6, 4 * period), max(6, 4 * period) - 1)
    ]
    expected = [reference_collapse(*doc) for doc in enumerate(texts)]
    assert [len(runs) for _, _, runs, _ in expected] == [1, 0] * (len(texts) // 2)
    assert_rows_equal(collapse_runs(documents(spark, enumerate(texts))), expected)


def test_handles_edge_case_rows(spark):
    repeated = "\tgo on\n" * 4 + "go on\x00 "
    texts = [
        (1, None),
        (2, ""),
        (3, " \r\n"),
        (None, repeated),
        (None, "x " * 6),
        (4, repeated),
        (4, repeated),
    ]
    assert_rows_equal(
        collapse_runs(documents(spark, texts)),
        [reference_collapse(*doc) for doc in texts],
    )
    assert collect_tuples(collapse_runs(documents(spark, []))) == []
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)


def test_merges_long_runs_across_tiles(spark):
    phrase = " ".join(f"w{i}" for i in range(30_000))
    texts = [(1, "start " + "ha " * 200_000 + "end"), (2, f"{phrase} " * 5 + "w0")]
    expected = [
        (1, 200_002, [(1, 200_000, 1)], "start ha end"),
        (2, 150_001, [(0, 150_001, 30_000)], phrase),
    ]
    assert_rows_equal(collapse_runs(documents(spark, texts)), expected)


def test_non_repetitive_text_is_not_materialized_or_shuffled(spark, monkeypatch):
    rng = Random(0)
    materialize = scratch.materialize
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    texts = [generate_text(rng, 300) for _ in range(200)] + [
        generate_text(rng, 20_000) + " la" * 9
    ]
    assert collapse_runs(documents(spark, enumerate(texts))).count() == 201
    [[candidate]] = map(dicts, materialized)
    assert sum(tile["size"] for tile in candidate["tiles"]) < 50


def test_summary_reports_first_longest_run(spark):
    texts = [(1, "x x x x x x a b a b a b a b c c c c c c c c"), (2, None)]
    digests = [
        sha256(t.encode()).hexdigest()
        for t in ("0,6,1\n6,8,2\n14,8,1\n", "x a b c", "")
    ]
    expected = [
        (1, 3, 6, 8, 2, 4000, *digests[:2]),
        (2, 0, *[None] * 4, *[digests[2]] * 2),
    ]
    assert_rows_equal(
        jobs.summarize_runs(collapse_runs(documents(spark, texts))), expected
    )


def test_job_matches_brute_force(spark, sample_tables):
    docs = read_table(sample_tables, "documents")
    expected = [reference_collapse(doc["doc_id"], doc["text"]) for doc in docs]
    assert any(runs for _, _, runs, _ in expected)
    assert_rows_equal(jobs.collapsed_texts(spark, sample_tables), expected)
