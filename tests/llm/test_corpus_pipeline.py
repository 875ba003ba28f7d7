"""Each pipeline stage drops the documents it targets and preserves all others."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.scratch import materialize
from tests.helpers import assert_rows_equal, get_final_plan, create_df, collect_tuples
from tests.llm.helpers import with_conflicting_columns, generate_text, write_table

DOCS_SCHEMA = "text string, doc_id long, lang string, source string"
CLEAN = range(300)
TOXIC = range(300, 360)
JUNK = range(360, 420)
COPY, NEAR_COPY, LEAK, LONG = 500, 501, 502, 503


@pytest.fixture
def corpus(spark, tmp_path):
    """Synthetic documents with injected defects. "zorbwit" is a placeholder for a toxic word."""
    rng = Random(0)
    texts = {key: generate_text(rng, rng.randint(60, 900)) for key in range(420)}
    texts |= {key: f"{texts[key]} zorbwit" for key in TOXIC}
    texts |= {key: texts[key].replace(" ", "### ") for key in JUNK}
    item = generate_text(rng, 30)
    texts |= {COPY: texts[0], NEAR_COPY: texts[1].replace(" ", "  ", 1)}
    texts |= {
        LEAK: f"{generate_text(rng, 80)} {item}",
        LONG: f"{generate_text(rng, 5000)} {item}",
    }
    labels = [
        (key, int(key not in JUNK), int(key in TOXIC)) for key in range(420) if key % 3
    ]
    write_table(
        tmp_path,
        "labels",
        create_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    write_table(
        tmp_path,
        "benchmark",
        create_df(spark, [(1, item)], "item_id long, text string"),
    )
    rows = [(text, key, None, "site") for key, text in texts.items()]
    return with_conflicting_columns(create_df(spark, rows + rows[:3], DOCS_SCHEMA))


def test_each_stage_drops_only_its_target_documents(spark, corpus, tmp_path):
    docs, remaining_ids = corpus, {key for (key,) in collect_tuples(corpus, "doc_id")}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [TOXIC, JUNK, (COPY, NEAR_COPY), (LEAK,)], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == corpus.dtypes
        assert {key for (key,) in collect_tuples(docs, "doc_id")} == remaining_ids
    pieces = pack(spark, docs, str(tmp_path))
    packed = pieces.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens"))
    assert_rows_equal(packed, [(key, True) for key in [*CLEAN, LONG]])


def test_pipeline_packs_only_clean_documents(spark, corpus, tmp_path):
    write_table(tmp_path, "documents", corpus)
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    assert_rows_equal(first_pieces.select("doc_id"), zip([*CLEAN, LONG]))


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tmp_path):
    rows = [("same text", 1), ("other words", 2), ("SAME text", 3)]
    docs = materialize(
        create_df(spark, [(*row, None, None) for row in rows], DOCS_SCHEMA)
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert_rows_equal(deduplicated.select("doc_id"), [(1,), (2,)])
    assert "hashpartitioning" not in get_final_plan(deduplicated)


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_by_id_is_independent_of_row_order(spark, tmp_path, direction):
    rows = [("b", 1, "de", "one"), ("a", 1, "fr", "two"), ("a", 1, "en", "three")]
    docs = with_conflicting_columns(
        create_df(spark, rows[::direction], DOCS_SCHEMA)
    ).coalesce(1)
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert deduplicated.dtypes == docs.dtypes
    assert collect_tuples(deduplicated, "source") == [("three",)]


def test_every_stage_handles_edge_case_rows(spark, corpus, tmp_path):
    edge_cases = [
        (None, 1),
        ("", 2),
        ("no id", None),
        ("on and on. " * 200_000, 3),
        ("a", 4),
        ("a", 4),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(*row, None, None) for row in edge_cases], DOCS_SCHEMA)
    )
    results = {
        name: stage(spark, docs, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES
    }
    for name in ("toxicity", "quality", "decontamination"):
        assert_rows_equal(results[name], collect_tuples(docs))
    assert_rows_equal(
        results["simhash_near_dedup"].select("doc_id"), [(1,), (3,), (4,)]
    )
    assert_rows_equal(
        results["packing"].where("start = 0").select("doc_id"),
        [row[1:] for row in edge_cases],
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, corpus, tmp_path):
    write_table(tmp_path, "documents", corpus.limit(0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
