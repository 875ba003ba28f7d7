"""Order reports: value quantiles, amendment statistics and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.functions.times import month_of, seconds_between
from orderloom.operators.frames import attach
from orderloom.operators.medians import compute_lower_medians
from orderloom.operators.sequences import with_window_measures, running_sum
from orderloom.reports.totals import aggregate_order_values
from orderloom.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_value_quantiles(
    orders: DataFrame, lines: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly order value quantiles, with a relative rank error of at most ``1 / accuracy``.

    The sketch uses doubles, and above 2^53 several totals can round to the same double. Each estimate
    is therefore mapped back to the matching exact total closest to the target rank.
    """
    order_values = aggregate_order_values(lines).join(orders, "order_id")
    totals = materialize(
        order_values.select(month_of("order_date").alias("order_month"), "total")
    )
    total_as_double = F.col("total").cast("double")
    probabilities = list(QUANTILES.values())
    approx_quantiles = F.percentile_approx(
        total_as_double, probabilities, accuracy
    ).alias("estimate")
    monthly_estimates = totals.groupBy("order_month").agg(
        F.count("*").alias("order_count"), approx_quantiles
    )
    targets = F.inline(F.arrays_zip(F.lit(probabilities).alias("share"), "estimate"))

    month_keys = ["order_month", "order_count"]
    candidate_value = F.when(
        total_as_double == F.col("estimate"), F.col("total")
    ).alias("value")
    rank = F.sum("count").over(
        Window.partitionBy(*month_keys, "share").orderBy("value")
    )
    qualifying_value = F.when(
        F.col("rank") >= F.col("share") * F.col("order_count"), F.col("value")
    )
    quantile_values = (
        attach(totals, monthly_estimates.select(*month_keys, targets), "order_month")
        .where(total_as_double <= F.col("estimate"))
        .groupBy(*month_keys, "share", candidate_value)
        .count()
        .withColumn("rank", rank)
        .groupBy(*month_keys, "share")
        .agg(F.coalesce(F.min(qualifying_value), F.max("value")).alias("value"))
    )
    return quantile_values.groupBy(*month_keys).agg(
        *[
            F.max(F.when(F.col("share") == probability, F.col("value"))).alias(name)
            for name, probability in QUANTILES.items()
        ]
    )


def build_amendment_profile(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize amendment counts and median time to first amendment by order creation month."""
    version_counts = versions.groupBy("order_id").agg(F.count("*").alias("versions"))
    # Spark applies the row_number limit before the shuffle, so long version histories stay cheap.
    version_rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy("version_date")
    )
    delay_seconds = F.floor(
        seconds_between(F.min("version_date"), F.max("version_date"))
    ).cast("long")
    amendment_delays = (
        versions.withColumn("place", version_rank)
        .where(F.col("place") <= 2)
        .groupBy("order_id")
        .agg(F.when(F.count("*") == 2, delay_seconds).alias("wait"))
    )
    order_stats = materialize(
        orders.join(version_counts, "order_id", "left")
        .join(amendment_delays, "order_id", "left")
        .select(
            month_of("created_date").alias("created_month"),
            F.zeroifnull("versions").alias("versions"),
            "wait",
        )
    )
    medians = compute_lower_medians(
        order_stats.where(F.col("wait").isNotNull()), "created_month", "wait"
    )
    monthly_stats = order_stats.groupBy("created_month").agg(
        F.count("*").alias("order_count"),
        F.sum("versions").alias("version_rows"),
        F.max("versions").alias("most_versions"),
        F.count("wait").alias("amended_orders"),
    )
    median_delays = medians.select(
        "created_month", F.col("median").alias("median_wait_seconds")
    )
    return monthly_stats.join(median_delays, "created_month", "left")


def sample_by_monetary_unit(
    lines: DataFrame, interval: int = 10_000_000, first_point: int = 5_000_000
) -> DataFrame:
    """Return a deterministic sample of lines, with selection probability proportional to value.

    Line values are accumulated in id order, with a sampling point every ``interval`` cents starting
    at ``first_point``. A line worth at least ``interval`` is always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first point must lie within the first interval.")
    value = F.col("line_value")
    line_values = lines.select(
        "order_line_id", "order_id", line_value().alias("line_value")
    )
    with_running_total = with_window_measures(
        line_values.where(value > 0),
        [],
        ["order_line_id"],
        running_total=running_sum(value),
    )

    def count_points_up_to(cents: Column) -> Column:
        return F.call_function("div", cents + (interval - first_point), F.lit(interval))

    running_total = F.col("running_total")
    hits = count_points_up_to(running_total) - count_points_up_to(running_total - value)
    return with_running_total.withColumn("hits", hits).where(F.col("hits") > 0)
