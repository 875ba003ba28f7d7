"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.quality import (
    CoTrainingConfig,
    co_train,
    build_labelled_views,
    score_quality,
)
from orderloom.llm.toxicity import fit_toxicity
from tests.helpers import (
    assert_rows_equal,
    dicts,
    get_final_plan,
    create_df,
    read_table,
    collect_tuples,
)
from tests.llm.helpers import with_conflicting_columns, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "doc_id long, text string, lang string, source string"
# Synthetic placeholder for an insult.
INSULT = "zorbwit"
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "İ😀\x00"),
    (4, "İ😀\x00"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = Random(0)
    texts = [
        (doc_id, f"{generate_text(rng, 30)} {INSULT * (doc_id % 5 == 0)}")
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, texts * 2), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_toxicity_precision_and_recall_on_held_out_split(spark, large_tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_tables, "labels")}
    rows = dicts(jobs.toxicity_scores(spark, large_tables))
    assert len(rows) == len(read_table(large_tables, "documents"))
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows
    )
    held_out_rows = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    y_pred, y_true = np.array(
        [(r["predicted"], labels[r["doc_id"]]) for r in held_out_rows]
    ).T
    assert y_pred @ y_true / y_pred.sum() > 0.93
    assert y_pred @ y_true / y_true.sum() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    labels_df = jobs.read_table(spark, sample_tables, "labels")
    flipped = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    expected = collect_tuples(jobs.toxicity_scores(spark, sample_tables))
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)), expected)


def test_detects_insult_regardless_of_position_or_inflection(spark, insult_model):
    long_text = "calm " * 500_000
    texts = [
        long_text + INSULT.upper(),
        f"such {INSULT}tery!",
        long_text,
        INSULT[:3],
        INSULT[3:],
    ]
    scores_df = (
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select(insult_model.score("text"))
    )
    scores = [score for (score,) in collect_tuples(scores_df)]
    assert min(scores[:2]) > 0.5 > 0.1 > scores[2]
    assert max(scores[3:]) < min(scores[:2])
    assert "Exchange" not in get_final_plan(scores_df)
    assert insult_model.ratios[0] > 3


def test_detects_word_that_is_toxic_only_at_high_frequency(spark):
    rng = Random(2)

    def build_text(n_repeats: int, n_words: int) -> str:
        return " ".join(
            f"{generate_text(rng, n_words // n_repeats)} {INSULT}"
            for _ in range(n_repeats)
        )

    texts = [
        (doc_id, build_text(4 if doc_id % 5 == 0 else 1, 60)) for doc_id in range(300)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    test_df = documents(
        spark, enumerate([build_text(3, 60), build_text(1, 60), build_text(3, 6000)])
    )
    scores = dict(collect_tuples(test_df.select("doc_id", model.score("text"))))
    assert scores[0] > 0.8
    assert max(scores[1], scores[2]) < 0.3


def test_edge_case_texts_get_baseline_score(spark, insult_model):
    scores = collect_tuples(
        documents(spark, EDGE_CASE_TEXTS).select(insult_model.score("text"))
    )
    assert len(scores) == len(EDGE_CASE_TEXTS)
    assert len(set(scores)) == 1
    assert 0 < scores[0][0] < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 0), (3, 0)]])
def test_toxicity_is_zero_without_positive_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert set(collect_tuples(docs_df.select(model.score("text")))) == {(0.0,)}


def test_quality_is_accurate_and_calibrated_on_held_out_split(spark, large_tables):
    labels_df = jobs.read_labels(spark, large_tables, "quality")
    docs_df = jobs.read_table(spark, large_tables, "documents")
    scores_df = score_quality(docs_df, labels_df.where(~jobs.is_held_out()))
    held_out_pdf = scores_df.join(
        labels_df.where(jobs.is_held_out()), "doc_id"
    ).toPandas()
    assert scores_df.count() == docs_df.count()
    for column in ("score", "content_score", "metadata_score"):
        assert ((held_out_pdf[column] >= 0.5) == held_out_pdf.label).mean() > 0.98
        assert abs(held_out_pdf[column].mean() - held_out_pdf.label.mean()) < 0.02


def test_co_training_learns_patterns_absent_from_labelled_data(spark):
    """An unlabelled spam pattern shares a source with labelled spam and exposes a second source."""
    rng = Random(1)
    page_types = [("", "library")] * 3 + [
        ("$$$", "farm"),
        ("qxqxq", "farm"),
        ("qxqxq", "mirror"),
    ]
    pages = [
        (doc_id, generate_text(rng, 60).replace(" ", f"{spam_suffix} "), "en", source)
        for doc_id, (spam_suffix, source) in enumerate(page_types * 120)
    ]
    labels_df = create_df(
        spark, [(k, int(k % 6 < 3)) for k in range(360) if k % 6 < 4], LABELS_SCHEMA
    )
    views_df = build_labelled_views(
        create_df(spark, pages, PAGES_SCHEMA), labels_df, ["lang", "source"]
    )

    def score_unlabelled_spam(model) -> float:
        return (
            model.score(views_df)
            .where("doc_id % 6 >= 4")
            .agg(F.avg("content_score"))
            .first()[0]
        )

    model = co_train(views_df, CoTrainingConfig(picks=100, min_confidence=0.6))
    assert (
        score_unlabelled_spam(model)
        < 0.1
        < score_unlabelled_spam(co_train(views_df, CoTrainingConfig(exchanges=0)))
    )
    for pseudo_labels in model.pseudo_labels.values():
        assert 0 < len(pseudo_labels) <= 3 * 2 * 100
        assert all(doc_id >= 360 or doc_id % 6 >= 4 for doc_id in pseudo_labels)


@pytest.mark.parametrize("tasks", [1, 7])
def test_pseudo_label_selection_deduplicates_documents(spark, tasks):
    rng = Random(3)
    # The spam pages are synthetic.
    page_types = [(" ", "library"), ("$$$ ", "farm")] * 100
    pages = [
        (generate_text(rng, 60).replace(" ", sep), "en", source)
        for sep, source in page_types
    ]
    pages += [(generate_text(rng, 60).replace(" ", "$$$$$$ "), "en", "farm")] * 500
    labels_df = create_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    docs_df = create_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    views_df = build_labelled_views(docs_df, labels_df, ["lang", "source"]).repartition(
        tasks
    )
    model = co_train(
        views_df, CoTrainingConfig(exchanges=1, picks=60, min_confidence=0.6)
    )
    for pseudo_labels in model.pseudo_labels.values():
        assert {doc_id for doc_id, label in pseudo_labels.items() if label == 0} == {
            *range(101, 200, 2),
            200,
        }


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (3, 1), (3, 0), (4, 1), (5, 1)]]
)
def test_all_edge_case_rows_get_quality_scores(spark, labels):
    pages = [
        (doc_id, text, None, None)
        for doc_id, text in [*EDGE_CASE_TEXTS, (5, "long " * 500_000)]
    ]
    scores_df = score_quality(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert_rows_equal(scores_df.select("doc_id"), [page[:1] for page in pages])
    scores = {score for (score,) in collect_tuples(scores_df, "score")}
    assert all(0 < score < 1 for score in scores)
    assert labels or scores == {0.5}
