"""Predict customer lapse (churn) risk."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_literal, seconds_between
from orderloom.models.logistic import LogisticModel
from orderloom.reports.customers import filter_lines_with_customer
from orderloom.scratch import materialize

_SECONDS_PER_DAY = 86_400


def predict_lapse_risk(
    orders: DataFrame, lines: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's ``risk`` of placing no order in the ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cutoff. ``lapsed`` is the observed outcome, for evaluation.
    """
    customer_orders = materialize(
        filter_lines_with_customer(lines)
        .select("order_id", "customer_code")
        .distinct()
        .join(orders, "order_id")
        .select("customer_code", "created_date")
    )
    training_df = _summarize_order_history(
        customer_orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    model = LogisticModel.fit(
        training_df, _build_features(horizon_days), F.col("lapsed")
    )
    risk = model.chance(_build_features(horizon_days)).alias("risk")
    scoring_df = _summarize_order_history(customer_orders, cutoff, horizon_days)
    return scoring_df.select("customer_code", "past_orders", risk, "lapsed")


def _summarize_order_history(
    customer_orders: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Aggregate each customer's orders before ``cutoff`` and label whether they lapsed after it."""
    age_seconds = seconds_between(
        F.col("created_date"), timestamp_literal(cutoff)
    ).cast("double")
    age_days = F.col("age")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        customer_orders.withColumn("age", age_seconds / _SECONDS_PER_DAY)
        .groupBy("customer_code")
        .agg(
            F.count(past_age_days).alias("past_orders"),
            F.count_if(past_age_days <= horizon_days).alias("recent_orders"),
            F.min(past_age_days).alias("silent_days"),
            F.max(past_age_days).alias("known_days"),
            (F.count_if((age_days <= 0) & (age_days > -horizon_days)) == 0).alias(
                "lapsed"
            ),
        )
        .where(F.col("past_orders") > 0)
    )


def _build_features(horizon_days: int) -> dict[str, Column]:
    # Add half a horizon so that a single order does not imply an infinite rate.
    active_days = F.col("known_days") - F.col("silent_days") + horizon_days / 2
    daily_rate = F.col("past_orders") / active_days
    return {
        "log_orders": F.log("past_orders"),
        "log_recent_orders": F.log1p("recent_orders"),
        "log_silent_days": F.log1p("silent_days"),
        "log_rate": F.log(daily_rate),
        "log_missed_orders": F.log1p(daily_rate * F.col("silent_days")),
    }
