"""Recommend SKUs that a customer has not ordered yet.

The model is matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008), fitted with
Spark's ALS on the full purchase history. The n SKUs are then grouped into sqrt(n) clusters by their
latent factors, and each customer is scored only against the clusters whose centroids score highest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import attach, create_empty_df, estimate_task_count
from orderloom.operators.sequences import with_window_measures, position
from orderloom.reports.customers import filter_lines_with_customer
from orderloom.schemas import INT, TEXT, required
from orderloom.scratch import materialize
from orderloom.shipping import ship_package

# Customers and SKUs per scoring block. Each block's score matrix takes 32 MB.
BLOCK_SIDE = 2048
# Limits the number of centroids, which are sent to every task.
_MAX_CLUSTERS = 4096

_RECOMMENDATION_SCHEMA = StructType(
    [required("customer_code", TEXT), required("sku_rank", INT), required("sku", TEXT)]
)


def recommend_skus(
    history: DataFrame, top_k: int = 10, num_factors: int = 32, probes: int | None = 8
) -> DataFrame:
    """Recommend up to ``top_k`` unpurchased SKUs for each customer in ``history``.

    Searches ``probes`` clusters, or more if those might contain too few unpurchased SKUs. If
    ``probes`` is None, every customer is scored against every SKU.
    """
    purchases = materialize(
        filter_lines_with_customer(history).groupBy("customer_code", "sku").count()
    )
    if purchases.isEmpty():
        return create_empty_df(history.sparkSession, _RECOMMENDATION_SCHEMA)
    customers = _assign_indices(purchases, "customer_code", "user")
    skus = _assign_indices(purchases, "sku", "item")
    indexed_purchases = purchases.join(customers, "customer_code").join(skus, "sku")
    ratings = materialize(
        indexed_purchases.select("user", "item", F.log1p("count").alias("rating"))
    )
    als = ALS(rank=num_factors, implicitPrefs=True, alpha=3.0, regParam=0.5, seed=0)
    model = als.setNumBlocks(estimate_task_count(ratings)).fit(ratings)

    def recommend_for_block(users: pa.Table, items: pa.Table) -> pa.Table:
        return _select_top_unseen_items(users, items.sort_by("item"), top_k)

    ship_package(history.sparkSession)
    items, clusters = _cluster_items(
        model.itemFactors.toDF("item", "features"), probes is None
    )
    min_candidates = ratings.groupBy("user").agg((F.count("*") + top_k).alias("needed"))
    users = model.userFactors.toDF("user", "features").join(min_candidates, "user")
    routed_users = users.mapInArrow(
        partial(clusters.route, probes or 1),
        "user int, features array<float>, shelves array<int>",
    )
    user_shards = materialize(routed_users).select(
        "user", "features", F.explode("shelves").alias("shelf")
    )

    # Salt users and replicate hot item shards to limit each block to about BLOCK_SIDE users.
    num_salts = F.ceil(F.count("*") / BLOCK_SIDE).cast("int").alias("turns")
    salt_counts = materialize(user_shards.groupBy("shelf").agg(num_salts))
    user_shards = attach(user_shards, salt_counts, "shelf").withColumn(
        "turn", F.pmod(F.hash("user"), "turns")
    )
    sharded_ratings = attach(ratings, items.select("item", "shelf"), "item")
    seen_items = sharded_ratings.groupBy("user", "shelf").agg(
        F.collect_list("item").alias("owned")
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    items, block_keys = items.join(salt_counts, "shelf").withColumn("turn", salts), [
        "shelf",
        "turn",
    ]
    rank_window = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (
        user_shards.drop("turns")
        .join(seen_items, ["user", "shelf"], "left")
        .groupBy(*block_keys)
        .cogroup(items.drop("turns").groupBy(*block_keys))
        .applyInArrow(recommend_for_block, "user int, item int, score double")
        .withColumn("sku_rank", F.row_number().over(rank_window))
        .where(F.col("sku_rank") <= top_k)
        .join(customers, "user")
        .join(skus, "item")
        .select(*_RECOMMENDATION_SCHEMA.names)
    )


def _assign_indices(purchases: DataFrame, key_col: str, index_col: str) -> DataFrame:
    distinct_keys = materialize(purchases.select(key_col).distinct())
    indexed_keys = with_window_measures(distinct_keys, [], [key_col], place=position())
    return materialize(
        indexed_keys.select(key_col, (F.col("place") - 1).cast("int").alias(index_col))
    )


@dataclass(frozen=True)
class _Clusters:
    """Centroid and SKU count per cluster. Large clusters span several shards (``shelf`` ids)."""

    centres: np.ndarray
    sizes: np.ndarray

    @property
    def first_shelves(self) -> np.ndarray:
        return np.append(0, np.cumsum(-(-self.sizes // BLOCK_SIDE)))

    def route(
        self, probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign each user the shards of enough top-scoring clusters to cover ``needed`` SKUs."""
        shards = [
            range(*bounds) for bounds in zip(self.first_shelves, self.first_shelves[1:])
        ]

        def select_shards(features: np.ndarray, min_candidates: int) -> list[int]:
            ranked = np.argsort(-self.centres @ features, kind="stable")
            min_probes = (
                np.searchsorted(np.cumsum(self.sizes[ranked]), min_candidates) + 1
            )
            return [
                shard
                for cluster in ranked[: max(probes, min_probes)]
                for shard in shards[cluster]
            ]

        for users in filter(len, batches):
            user_shards = map(
                select_shards, _to_feature_matrix(users), users["needed"].to_pylist()
            )
            shard_array = pa.array(user_shards, pa.list_(pa.int32()))
            yield users.drop_columns("needed").append_column("shelves", shard_array)


def _cluster_items(
    items: DataFrame, single_cluster: bool
) -> tuple[DataFrame, _Clusters]:
    """Cluster items and return them with a shard id (``shelf``), plus the cluster metadata."""
    vectors = materialize(items).withColumn("point", array_to_vector("features"))
    num_items, num_factors = vectors.agg(
        F.count("*"), F.max(F.size("features"))
    ).first()
    if (
        single_cluster
        or (num_clusters := min(_MAX_CLUSTERS, math.isqrt(num_items))) < 2
    ):
        clusters = _Clusters(np.zeros((1, num_factors)), np.array([num_items]))
        vectors = vectors.withColumn("prediction", F.lit(0))
    else:
        model = KMeans(featuresCol="point", k=num_clusters, maxIter=8, seed=0).fit(
            vectors
        )
        centroids = np.array(model.clusterCenters())
        clusters = _Clusters(
            centroids, np.array(model.summary.clusterSizes[: len(centroids)])
        )
        vectors = model.transform(vectors)
    start, end = (
        F.lit(clusters.first_shelves)[F.col("prediction") + offset] for offset in (0, 1)
    )
    shard_id = (start + F.pmod(F.hash("item"), end - start)).cast("int")
    return (
        materialize(vectors.select("item", "features", shard_id.alias("shelf"))),
        clusters,
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(float)
    )


def _select_top_unseen_items(users: pa.Table, items: pa.Table, top_k: int) -> pa.Table:
    scores = _to_feature_matrix(users) @ _to_feature_matrix(items).T
    item_ids = items["item"].to_numpy()
    seen_items = users["owned"]
    seen_indices = np.searchsorted(item_ids, pc.list_flatten(seen_items).to_numpy())
    scores[pc.list_parent_indices(seen_items).to_numpy(), seen_indices] = -np.inf
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    is_unseen = top_scores > -np.inf
    user_ids = users["user"].to_numpy()[np.nonzero(is_unseen)[0]]
    return pa.table(
        {
            "user": user_ids,
            "item": item_ids[top_indices[is_unseen]],
            "score": top_scores[is_unseen],
        }
    )
