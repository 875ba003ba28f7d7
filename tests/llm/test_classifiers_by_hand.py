"""Check classifier counts, ratios, features and pseudo-labels against plain Python references."""

import math
import re
import string
import tracemalloc
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from orderloom.llm import quality, toxicity
from orderloom.llm.quality import CoTrainingConfig, co_train, build_labelled_views
from orderloom.llm.toxicity import GRAM_LENGTHS, fit_toxicity
from orderloom.llm.views import build_document_views
from orderloom.scratch import materialize
from tests.helpers import dicts, create_df, collect_tuples
from tests.llm.helpers import ascii_lower, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "doc_id long, text string, lang string, source string"
MULTIPLIER, BUCKETS = 0x9E3779B1, 2**22


def features_of(text: str) -> set[int]:
    normalized = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", " ", f" {text.lower()} ")
    counts = Counter()
    for length in GRAM_LENGTHS:
        for start in range(len(normalized) - length + 1):
            ngram_hash = 0
            for character in normalized[start : start + length]:
                ngram_hash = (ngram_hash + ord(character)) * MULTIPLIER % 2**32
            counts[ngram_hash >> 10] += 1
    frequent = [
        bucket for bucket, n in counts.items() if n > 1 and 1000 * n >= len(normalized)
    ]
    return {*counts, *(BUCKETS + bucket for bucket in frequent)}


def test_toxicity_model_matches_reference_ratios_and_converges(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FITTING_TASK_BYTES", 1000)
    rng, ridge = Random(0), 3.0
    # "zorbwit" is a placeholder for an insult.
    labels = [int(doc_id % 4 == 0) for doc_id in range(120)]
    texts = [
        generate_text(rng, 25) + " Zorbwit!" * label * rng.randint(0, 3)
        for label in labels
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs_df, create_df(spark, enumerate(labels), LABELS_SCHEMA), ridge=ridge
    )

    feature_sets = list(map(features_of, texts))
    counts = [Counter(), Counter()]
    ratios = {}
    for features, label in zip(feature_sets, labels):
        counts[label].update(features)
    totals = [class_counts.total() + 1 for class_counts in counts]
    priors = [total / sum(totals) for total in totals]
    for feature in counts[0] | counts[1]:
        observed = [class_counts[feature] for class_counts in counts]
        if (
            2
            * sum(
                n * math.log(n / sum(observed) / p)
                for n, p in zip(observed, priors)
                if n
            )
            >= 12
        ):
            p_clean, p_toxic = (
                (n + 2 * p) / total for n, p, total in zip(observed, priors, totals)
            )
            ratios[feature] = math.log(p_toxic / p_clean)
    assert ratios and dict(zip(model.features.tolist(), model.ratios)) == pytest.approx(
        ratios
    )

    matrix = np.array(
        [
            [ratios[f] * (f in features) for f in model.features]
            for features in feature_sets
        ]
    )
    probabilities = 1 / (1 + np.exp(-matrix @ model.weights - model.bias))
    scores = dict(collect_tuples(docs_df.select("doc_id", model.score("text"))))
    assert scores == pytest.approx(dict(enumerate(probabilities)))
    residuals = probabilities - np.where(labels, 31 / 32, 1 / 92)
    assert (
        np.abs([*(residuals @ matrix + ridge * model.weights), residuals.sum()]).max()
        < 0.2
    )


def test_long_training_texts_are_not_collected_to_driver(spark):
    rng = Random(1)
    # Use two disjoint synthetic vocabularies so that nearly every n-gram predicts the label.
    vocabularies = [
        ["".join(rng.choices(alphabet, k=6)) for _ in range(400)]
        for alphabet in ("abcde", "vwxyz")
    ]
    texts = [
        (doc_id, " ".join(rng.choices(vocabularies[doc_id % 2], k=4000)))
        for doc_id in range(600)
    ]
    docs_df = materialize(documents(spark, texts))
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(580)], LABELS_SCHEMA
    )
    tracemalloc.start()
    try:
        model = fit_toxicity(docs_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.features) > 20_000
    assert peak_bytes < 50 * model.weights.nbytes
    held_out_scores = collect_tuples(
        docs_df.where("doc_id >= 580").select("doc_id", model.score("text"))
    )
    assert all(round(score) == doc_id % 2 for doc_id, score in held_out_scores)


def test_document_views_match_reference_features(spark):
    texts = ["", "ab", "Go go GO, go 42 times!\nÉé é\t#", generate_text(Random(2), 400)]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\n",
        ".,",
        "!?",
    ]
    char_classes.append(re.sub("[.,!?]", "", string.punctuation))
    for row in dicts(
        build_document_views(documents(spark, enumerate(texts)).coalesce(1), ["label"])
    ):
        text = texts[row["doc_id"]]
        data, words = text.encode(), ascii_lower(text).split()
        trigrams = [
            int.from_bytes(data[start : start + 3]) for start in range(len(data) - 2)
        ]
        counts = Counter(trigram * MULTIPLIER % 2**32 >> 24 for trigram in trigrams)
        content_features = [
            math.sqrt(counts[bucket] / (len(data) + 64)) for bucket in range(256)
        ]
        content_features.append(
            sum(a == b for a, b in pairwise(words)) / (len(words) + 8)
        )
        char_features = [
            math.sqrt(sum(map(text.count, chars)) / (len(data) + 64))
            for chars in char_classes
        ]
        char_features.append(math.log1p(len(data)) / 16)
        assert list(row["content"]) == [
            round(255 * value) for value in content_features
        ]
        assert list(row["metadata"][64:-1]) == [
            round(255 * value) for value in char_features
        ]
        assert sorted(row["metadata"][:64]) == [0] * 63 + [255]


def test_pseudo_labels_match_exact_top_k_and_labelled_duplicates_count_once(spark):
    rng = Random(3)
    # The spam pages are synthetic.
    page_types = [(" ", "library"), ("$$$ ", "farm")] * 150
    pages = [
        (generate_text(rng, 40).replace(" ", sep), "en", source)
        for sep, source in page_types
    ]

    def train_models(n_duplicates: int):
        rows = [
            *enumerate(pages),
            *((1000 + 2 * n, pages[0]) for n in range(n_duplicates)),
        ]
        labels = [
            (doc_id, 1 - doc_id % 2) for doc_id, _ in rows if not 80 <= doc_id < 300
        ]
        docs_df = create_df(
            spark, [(doc_id, *page) for doc_id, page in rows], PAGES_SCHEMA
        )
        views_df = build_labelled_views(
            docs_df, create_df(spark, labels, LABELS_SCHEMA), ["lang", "source"]
        )
        return (
            views_df.where("label is null"),
            co_train(views_df, CoTrainingConfig(exchanges=0)).views,
        )

    (unlabelled_df, models), (_, models_with_duplicates) = train_models(
        0
    ), train_models(500)
    assert all(
        (models[view].weights == models_with_duplicates[view].weights).all()
        for view in models
    )

    expected = set()
    for teacher, student in (("content", "metadata"), ("metadata", "content")):
        weights, bias = models[teacher].weights, models[teacher].bias
        logits = {
            r["doc_id"]: weights @ list(r[teacher]) / 255 + bias
            for r in dicts(unlabelled_df)
        }
        ranked_ids = sorted(logits, key=logits.get)
        expected |= {(student, 0, doc_id) for doc_id in ranked_ids[:9]} | {
            (student, 1, doc_id) for doc_id in ranked_ids[-9:]
        }
    pseudo_labels = quality._select_pseudo_labels(
        unlabelled_df.repartition(5), models, 9, 0.5
    ).to_pylist()
    assert {
        (row["pupil"], row["label"], row["doc_id"]) for row in pseudo_labels
    } == expected
