"""Jobs that mine purchase patterns and compare predictions with actual outcomes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_literal
from orderloom.mining.baskets import find_frequent_itemsets
from orderloom.mining.replacements import resolve_replacement_chains
from orderloom.mining.similar_ranges import find_similar_customers
from orderloom.models.amendments import AmendmentModel, label_amended_orders
from orderloom.models.demand import forecast_demand
from orderloom.models.lapses import predict_lapse_risk
from orderloom.models.recommendations import recommend_skus
from orderloom.models.segments import segment_customers
from orderloom.plans.rehearsal import JobSandbox
from orderloom.sources.tables import TableFolder

CUTOFF = datetime(2025, 4, 1)
FORECAST_MONDAY = date(2025, 6, 2)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers that buy largely the same SKUs."""
    return find_similar_customers(TableFolder(spark, data_dir).lines)


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs and triples that co-occur in at least ten orders."""
    return find_frequent_itemsets(TableFolder(spark, data_dir).lines)


def sku_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU replacements in amended lines and resolve each chain to the current SKU."""
    return resolve_replacement_chains(JobSandbox(spark, data_dir).backlog)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by how often and how much they order."""
    return segment_customers(TableFolder(spark, data_dir).lines)


def order_amendment_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save an amendment model, then score orders created on or after the cutoff."""
    data = JobSandbox(spark, data_dir)
    model_path = data.new_path("model")
    AmendmentModel.train(*data.order_tables, cutoff).save(model_path)
    new_orders = data.orders.where(F.col("created_date") >= timestamp_literal(cutoff))
    scores = AmendmentModel.load(spark, model_path).score(new_orders, data.lines)
    return scores.join(label_amended_orders(data.versions), "order_id", "left").fillna(
        {"amended": False}
    )


def customer_lapse_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days from the cutoff."""
    data = TableFolder(spark, data_dir)
    return predict_lapse_risk(data.orders, data.lines, cutoff)


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_MONDAY
) -> DataFrame:
    """Forecast weekly unit demand per SKU for the four weeks from the cutoff."""
    data = TableFolder(spark, data_dir)
    return forecast_demand(data.orders, data.lines, cutoff)


def sku_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten SKUs per customer, excluding those they ordered before the cutoff."""
    lines = TableFolder(spark, data_dir).lines
    return recommend_skus(lines.where(F.col("create_date") < timestamp_literal(cutoff)))
