"""Predefined jobs that run each operator with production settings on a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings`` and
``conversations``. Where an operator's output is large, its job returns counts and digests instead.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import warc
from orderloom.llm.batches import limit_arrow_batch_size
from orderloom.llm.capture_index import capture_histories
from orderloom.llm.chat import format_conversations
from orderloom.llm.decontamination import contamination, find_overlaps
from orderloom.llm.licenses import find_notices
from orderloom.llm.main_text import extract_main_text, fit_weights
from orderloom.llm.mixing import MixPlan, plan_mix, assign_round_robin_weights
from orderloom.llm.packing import PackingConfig, pack_documents, pack_sequences
from orderloom.llm.periodic_runs import collapse_runs
from orderloom.llm.quality import score_quality
from orderloom.llm.search import quantize, top_inner_products
from orderloom.llm.simhash import near_duplicate_groups
from orderloom.llm.spelling import count_words, group_variants, extract_words
from orderloom.llm.toxicity import fit_toxicity
from orderloom.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
PACKING_CONFIG = PackingConfig(end_id=1)
# Shorter words that are one edit apart are mostly different words, not variants.
MIN_VARIANT_LENGTH = 6

_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder``. Every job calls this first, so it also configures Spark."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` labels in the schema the classifiers expect."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def find_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``folder``, which defaults to TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(folder, "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out as the toxicity test set."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the merged index records."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    index = warc.resolve_revisits(
        capture_histories(warc.read_archives(spark, archive_path))
    )
    return index.select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "url_key",
        "position",
        "capture_no",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), find_tokenizer_file(), PACKING_CONFIG
    )
    return with_crc32(pieces).drop("ids")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return the full sequences, padded with the end token id."""
    docs = read_table(spark, folder, "documents")
    return pack_sequences(
        docs, find_tokenizer_file(), PACKING_CONFIG, pad_id=PACKING_CONFIG.end_id
    )


def with_crc32(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ["sequence_id", "offset", "sequence_tokens"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols, "ids"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality. ``predicted`` is 1 and ``keep`` is true at or above the threshold."""
    docs = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "quality")
    keep = F.col("score") >= QUALITY_THRESHOLD
    return score_quality(docs, labels).withColumns(
        {"predicted": keep.cast("int"), "keep": keep}
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article or main tags."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, excluding the held-out set from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_labels(spark, folder, "toxic").where(~is_held_out())
    )
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    report = contamination(find_overlaps(docs, items, min_containment=1))
    return report.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's notices, for exact matches of the three base phrases and overall.

    ``score`` is the best match's similarity, ``1 - edits / phrase length``, or 0 without a match.
    """

    def is_exact_base_match(notice: Column) -> Column:
        return (notice.edits == 0) & notice.phrase.isin(*_BASE_PHRASES)

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    base_matches = F.filter("notices", is_exact_base_match)
    similarities = F.transform(
        "notices", lambda notice: 1 - notice.edits / F.length(notice.phrase)
    )
    return find_notices(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.word).alias("first_word"),
        F.array_max(base_matches.word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five inner-product neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation, using the assistant message spans as its loss mask."""
    return format_conversations(read_table(spark, folder, "conversations"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sufficiently long word with at least five occurrences to its canonical spelling."""
    return find_spelling_variants(
        extract_words(read_table(spark, folder, "documents"), MIN_VARIANT_LENGTH)
    )


def find_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Compute ``spelling_variants`` from word occurrences that have already been extracted."""
    return group_variants(
        count_words(occurrences, MIN_VARIANT_LENGTH, min_count=5), dominance=5
    )


def collapsed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    return collapse_runs(read_table(spark, folder, "documents"))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize ``collapse_runs`` as each document's longest run and digests of its runs and text.

    Ties go to the first run. ``exponent_milli`` is that run's repeat count multiplied by 1,000.
    """
    runs = F.col("runs")
    longest = F.get(
        runs, (F.array_position(runs.length, F.array_max(runs.length)) - 1).cast("int")
    )
    lines = F.transform(
        runs, lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix.

    Sources are sorted by name and assigned weights 5, 2, 1 round-robin. The total budget is 1.5
    times the corpus size, and each source is capped at two epochs.
    """
    return _plan_default_mix(read_table(spark, folder, "documents")).takings()


def mixed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the texts selected by ``source_mix``, with one row per copy."""
    docs = read_table(spark, folder, "documents")
    return _plan_default_mix(docs).texts(docs)


def _plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )
