"""Test that training examples are deduplicated and models retain all informative n-grams."""

from random import Random

from orderloom.llm import jobs
from orderloom.llm.copies import sample_distinct_examples
from orderloom.llm.toxicity import fit_toxicity
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from tests.llm.helpers import DOCS_SCHEMA, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def test_recall_is_robust_to_exact_and_near_duplicates_of_long_toxic_text(
    spark, large_tables
):
    docs_df = jobs.read_table(spark, large_tables, "documents").select("doc_id", "text")
    labels_df = jobs.read_labels(spark, large_tables, "toxic")
    rng = Random(0)
    text = docs_df.where("doc_id = 1436").first().text

    # Generate each synthetic near-duplicate by replacing ten words.
    def generate_near_duplicate() -> str:
        words = text.split(" ")
        for i in rng.sample(range(len(words)), 10):
            words[i] = generate_text(rng, 1)
        return " ".join(words)

    duplicates = list(
        enumerate([text] * 150 + [generate_near_duplicate() for _ in range(150)], 10**9)
    )
    duplicate_labels_df = create_df(
        spark, [(doc_id, 1) for doc_id, _ in duplicates], LABELS_SCHEMA
    )
    model = fit_toxicity(
        docs_df.union(create_df(spark, duplicates, DOCS_SCHEMA)),
        labels_df.where(~jobs.is_held_out()).union(duplicate_labels_df),
    )
    held_out_df = docs_df.join(labels_df.where(jobs.is_held_out()), "doc_id")
    outcomes = collect_tuples(
        held_out_df.select("label", model.score("text") >= jobs.TOXICITY_THRESHOLD)
    )
    true_pos, false_neg, false_pos = map(
        outcomes.count, [(1, True), (1, False), (0, True)]
    )
    assert true_pos / (true_pos + false_neg) > 0.9
    assert true_pos / (true_pos + false_pos) > 0.93


def test_deduplicates_before_sampling_and_merges_near_duplicates_only_within_class(
    spark,
):
    long_text = generate_text(Random(1), 400)
    rows = [(long_text, 0), (f"{long_text} more", 1), ("a", 1), ("b", 0), ("", 0)]
    duplicates = [("a", 0)] * 100 + [(f"{long_text} {i}", 0) for i in range(100)]
    texts, labels = zip(*rows, *duplicates)
    examples_df = sample_distinct_examples(
        documents(spark, [*enumerate(texts)] * 2),
        create_df(spark, [*enumerate(labels)], LABELS_SCHEMA),
        5,
    )
    assert_rows_equal(examples_df.select("text", "label"), rows)


def test_retains_all_informative_ngrams(spark):
    rng = Random(2)
    # Synthetic placeholders for insults.
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=14)) for _ in range(1000)]
    texts = [" ".join(rng.sample(insults, 200)) for _ in range(150)]
    texts += [generate_text(rng, 800) for _ in range(150)]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 150)) for doc_id in range(300)], LABELS_SCHEMA
    )
    assert (
        len(fit_toxicity(documents(spark, enumerate(texts)), labels_df).features)
        > 30_000
    )
