"""The prefix-filtered join finds every match that a brute-force comparison finds."""

import math
from hashlib import sha256
from random import Random

import pytest

from orderloom.llm import jobs
from orderloom.llm.decontamination import contamination, find_overlaps
from orderloom.llm.statements import VERBATIM_CONTAMINATION
from tests.helpers import assert_rows_equal, create_df, run_sql
from tests.llm.helpers import with_conflicting_columns, documents, words_of, write_table

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(20))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, list(items), "item_id long, text string")
    )


def digest(item_ids: list[str]) -> str:
    return sha256(",".join(item_ids).encode()).hexdigest()


def brute_force_overlaps(texts, items, window_words, shingle_words, min_containment):
    def get_shingles(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    for item_id, item in enumerate(map(words_of, items)):
        length = min(len(item), window_words or len(item))
        for probe in get_shingles(item, length) if item else ():
            probe_shingles = get_shingles(probe, min(shingle_words, length))
            for doc_id, words in enumerate(map(words_of, texts)):
                for start in range(max(1, len(words) - length + 1)):
                    window = tuple(words[start : start + length])
                    num_shared = len(
                        probe_shingles
                        & get_shingles(window, min(shingle_words, length))
                    )
                    if num_shared >= math.ceil(
                        min_containment * len(probe_shingles) - 1e-9
                    ):
                        span = (start, start + len(window))
                        yield doc_id, str(item_id), *span, num_shared / len(
                            probe_shingles
                        ), window == probe


@pytest.mark.parametrize(
    ("window", "width", "share"), [(13, 5, 0.8), (None, 3, 0.7), (6, 2, 1)]
)
def test_overlaps_match_brute_force(spark, window, width, share):
    rng = Random(4)

    def generate_words(num_words: int) -> str:
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        generate_words(num_words) for num_words in (0, 3, 4, 5, 12, 13, 14, 25)
    ] + ["a " * 15]
    texts = [
        generate_words(rng.randint(0, 150)) + item + generate_words(rng.randint(0, 3))
        for item in items
    ]
    texts += [items[-2][3:], items[-3][:-4], "a " * 300, ""]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)).coalesce(2),
        create_benchmark_df(spark, enumerate(items)),
        window_words=window,
        shingle_words=width,
        min_containment=share,
    )
    actual = overlaps.matches.join(overlaps.items, "probe_id")
    columns = ["doc_id", "item_id", "start", "end", "containment", "verbatim"]
    expected = set(brute_force_overlaps(texts, items, window, width, share))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(actual.select(columns).distinct(), expected)


def test_contamination_boundary_cases(spark):
    thirteen_gram = " ".join(BENCHMARK_ITEM.split()[2:15])
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "Tiny item"),
    ]
    items += [(4, None), (5, "?!"), (None, "lone")]
    cases = [
        (1, thirteen_gram.upper() + " x" * 247, 260, 13, ["10", "9"], True),
        (2, thirteen_gram + " x" * 248, 261, 13, ["10", "9"], False),
        (3, thirteen_gram.removesuffix(" w14"), 12, 0, [], False),
        (4, f"{BENCHMARK_ITEM}; tiny-ITEM", 22, 22, ["10", "3", "9"], True),
        (5, None, 0, 0, [], False),
        (6, "item tiny", 2, 0, [], False),
        (6, "item tiny", 2, 0, [], False),
        (7, "x " * 1_000_000 + thirteen_gram, 1_000_013, 13, ["10", "9"], False),
        (None, "lone", 1, 1, [], True),
    ]
    docs = documents(spark, [case[:2] for case in cases]).coalesce(1)
    result = contamination(find_overlaps(docs, create_benchmark_df(spark, items)))
    expected = [
        (doc_id, *rest, len(rest[2]), digest(rest[2])) for doc_id, _, *rest in cases
    ]
    assert_rows_equal(result.drop("n_near"), expected)
    assert result.where("doc_id = 3").first().n_near == 12


@pytest.mark.parametrize("items", [50, 200])
def test_shared_prompt_does_not_fan_out_matches(spark, tmp_path, monkeypatch, items):
    prompt = " ".join(BENCHMARK_ITEM.split()[:15])
    captured = []
    questions = [
        (n, f"{prompt} " + " ".join(f"q{n}x{i}" for i in range(9)))
        for n in range(items)
    ]
    doc_rows = [(n, f"as{n} they say {prompt} and so{n} on") for n in range(4 * items)]
    write_table(tmp_path, "benchmark", create_benchmark_df(spark, questions))
    write_table(tmp_path, "documents", documents(spark, doc_rows))
    monkeypatch.setattr(
        jobs, "contamination", lambda o: captured.append(o) or contamination(o)
    )
    result = jobs.benchmark_contamination(spark, str(tmp_path))
    assert_rows_equal(result.select("n_hit", "n_items"), [(15, items)] * len(doc_rows))
    assert captured[0].matches.count() == 3 * len(doc_rows)


def test_empty_benchmark_reports_no_contamination(spark):
    overlaps = find_overlaps(
        documents(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark, [])
    )
    assert_rows_equal(
        contamination(overlaps), [(1, 20, 0, 0, [], False, 0, digest([]))]
    )


def test_job_matches_reference_sql(spark, sample_tables):
    columns, expected = run_sql(sample_tables, VERBATIM_CONTAMINATION)
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        jobs.benchmark_contamination(spark, sample_tables).select(columns), expected
    )
