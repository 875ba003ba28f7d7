"""Segment customers by ordering behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.reports.customers import filter_lines_with_customer
from orderloom.scratch import materialize
from orderloom.session import run_concurrently

# A standard deviation below this is only floating-point rounding error.
_MIN_STDDEV = 1e-12


def segment_customers(
    lines: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster customers by order count, lines per order, units per line and average order value.

    K-means can converge to a poor local optimum, so it runs with several seeds and the model with
    the lowest training cost is used. Segments are numbered by ascending order frequency.
    """
    sales = filter_lines_with_customer(lines).where(
        (F.col("quantity") > 0) & (F.col("unit_price_cents") > 0)
    )
    customers = materialize(
        sales.groupBy("customer_code").agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("total"),
        )
    )
    output_cols = ["customer_code", "order_count", "total"]
    features = _standardize_features(customers)
    if not features:
        return customers.select(*output_cols, F.lit(0).alias("segment"))

    features_df = customers.withColumn("features", array_to_vector(F.array(*features)))
    fit_fns = [
        KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=100).fit
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        lines.sparkSession, [partial(fit, features_df) for fit in fit_fns]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *output_cols, segment_ids[F.col("prediction")].alias("segment")
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    order_count = F.col("order_count")
    line_count = F.col("line_count")
    metrics = [
        order_count,
        line_count / order_count,
        F.col("units") / line_count,
        F.col("total") / order_count,
    ]
    features = [F.log1p(metric) for metric in metrics]
    moments = customers.agg(
        *[F.struct(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev and stddev > _MIN_STDDEV
    ]
