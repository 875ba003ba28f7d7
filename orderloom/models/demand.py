"""Forecast weekly demand per SKU."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import day_of


def forecast_demand(
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date,
    weeks: int = 4,
    decay: float = 0.9,
) -> DataFrame:
    """Return weekly ``forecast_units`` from ``cutoff`` onward for each SKU ordered before it.

    The forecast is an exponentially weighted mean of log weekly units since the SKU was first
    ordered. The log transform limits the effect of outliers such as bulk orders or mistyped
    quantities. Weeks without orders count as zero through the closed-form sum of the weights, which
    avoids building a dense SKU-by-week grid. ``actual_units`` is observed demand, for evaluation.
    """
    week = F.col("week")
    weekly_units = (
        lines.where(F.col("quantity") > 0)
        .join(orders, "order_id")
        .withColumn(
            "week", F.floor(F.datediff(day_of("created_date"), F.lit(cutoff)) / 7)
        )
        .where(week < weeks)
        .groupBy("sku", "week")
        .agg(F.sum("quantity").alias("units"))
    )
    weighted_log_sum = F.sum(
        F.when(week < 0, F.pow(F.lit(decay), -week - 1) * F.log1p("units"))
    )
    total_weight = (1 - F.pow(F.lit(decay), -F.col("first_week"))) / (1 - decay)
    actuals = [F.sum(F.when(week == offset, F.col("units"))) for offset in range(weeks)]
    return (
        weekly_units.groupBy("sku")
        .agg(
            F.min(week).alias("first_week"),
            weighted_log_sum.alias("weighted"),
            F.array(*actuals).alias("actuals"),
        )
        .where(F.col("first_week") < 0)
        .select("*", F.posexplode("actuals").alias("ahead", "actual"))
        .select(
            "sku",
            F.date_add(F.lit(cutoff), 7 * F.col("ahead")).alias("week_start"),
            F.expm1(F.col("weighted") / total_weight).alias("forecast_units"),
            F.zeroifnull("actual").alias("actual_units"),
        )
    )
