"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
label and benchmark tables. Every stage but the last filters rows and preserves all input columns,
regardless of their names. Null text is treated as empty, long text is never truncated, and empty
input produces empty output.

Toxicity filtering and packing process rows independently. Quality filtering and decontamination
drop all rows that share a rejected ``doc_id``, including null. Near-deduplication keeps one row per
id and drops null ids, so downstream stages see only unique ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.batches import limit_arrow_batch_size
from orderloom.llm.decontamination import contamination, find_overlaps
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import score_quality
from orderloom.llm.simhash import near_duplicate_groups
from orderloom.llm.toxicity import fit_toxicity
from orderloom.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the toxicity classifier. Scoring requires no shuffle."""
    labels = jobs.read_labels(spark, sf_dir, "toxic").where(~jobs.is_held_out())
    return docs.where(
        fit_toxicity(docs, labels).score("text") < jobs.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the co-trained quality classifier."""
    scores = score_quality(docs, jobs.read_labels(spark, sf_dir, "quality"))
    return _exclude_rejected(
        docs, scores.where(F.col("score") < jobs.QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, and drop rows with a null id.

    If that id is duplicated, keep the text that sorts first, breaking ties on the other columns.
    """
    limit_arrow_batch_size(spark)
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    is_first = (F.min("component_id") == F.col("doc_id")).alias("is_first")
    id_stats = groups.groupBy("doc_id").agg(is_first, F.count("*").alias("rows"))
    duplicates = materialize(id_stats.where(~F.col("is_first") | (F.col("rows") > 1)))
    unique_docs = docs.dropna(subset="doc_id").join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    # Only documents with a repeated id need their text shuffled for deduplication.
    repeated_ids = materialize(duplicates.where("is_first").select("doc_id"))
    deduplicated_docs = _deduplicate_by_doc_id(
        docs.join(repeated_ids, "doc_id", "left_semi")
    )
    return unique_docs.unionByName(deduplicated_docs).to(docs.schema.toNullable())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with the benchmark."""
    overlaps = find_overlaps(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), min_containment=1
    )
    return _exclude_rejected(docs, contamination(overlaps).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its token ids."""
    limit_arrow_batch_size(spark)
    return jobs.with_crc32(
        pack_documents(docs, jobs.find_tokenizer_file(), jobs.PACKING_CONFIG)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    # The ranking depends only on row values, so a retried task selects the same row.
    row = F.struct("*")
    ranked = docs.select(
        "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Materialize for size statistics, so Spark can broadcast a small id set and not shuffle text.
    rejected_ids = materialize(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )
