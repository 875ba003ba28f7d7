"""Import health metrics and version lineage derived from the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import widen_to_decimal
from orderloom.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    time_bucket,
)
from orderloom.operators.frames import union_by_name
from orderloom.operators.sequences import next_non_null, with_window_measures
from orderloom.schemas import AUDIT_COUNTS


def compute_daily_health(
    audits: DataFrame, lookback_days: int = 28, alert_factor: int = 2
) -> DataFrame:
    """Return daily import volumes, flagging reject rates over ``alert_factor`` times the trailing rate."""
    daily_totals = audits.groupBy(day_of("processed_utc").alias("import_day")).agg(
        F.count("*").alias("imports"),
        *[F.sum(name).alias(name) for name in AUDIT_COUNTS],
    )
    first_imports = (
        audits.groupBy("file_name")
        .agg(F.min(day_of("processed_utc")).alias("import_day"))
        .groupBy("import_day")
        .agg(F.count("*").alias("first_imports"))
    )
    trailing_totals = (
        daily_totals.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("import_day", "ahead").alias("import_day"))
        .agg(
            F.sum("considered").alias("prior_considered"),
            F.sum("invalid").alias("prior_invalid"),
        )
    )
    excess = widen_to_decimal("invalid") * widen_to_decimal("prior_considered") - (
        widen_to_decimal("prior_invalid")
        * widen_to_decimal("considered")
        * alert_factor
    )
    should_alert = (
        F.signum(excess) * F.signum("considered") * F.signum("prior_considered") > 0
    )
    return (
        daily_totals.join(first_imports, "import_day", "left")
        .join(trailing_totals, "import_day", "left")
        .select(
            "import_day",
            "imports",
            (F.col("imports") - F.zeroifnull("first_imports")).alias("reimports"),
            *AUDIT_COUNTS,
            (F.col("considered") - F.col("applied") - F.col("invalid")).alias(
                "unchanged"
            ),
            F.try_divide("invalid", "considered").alias("invalid_rate"),
            F.try_divide("prior_invalid", "prior_considered").alias("prior_rate"),
            F.coalesce(should_alert, F.lit(False)).alias("alert"),
        )
    )


def infer_version_lineage(
    versions: DataFrame, audits: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Match each version to the first audit row written at most ``tolerance_seconds`` after it.

    This recovers lineage for versions stored without it. The as-of join unions both tables into one
    timeline, so each version matches at most one audit row. The timeline is partitioned into time
    buckets, and each audit row is copied to the preceding bucket to allow matches across a boundary.
    """
    version_events = versions.select(
        time_bucket("version_date", tolerance_seconds).alias("slot"),
        F.col("version_date").alias("time"),
        F.lit(False).alias("is_import"),
        F.col("order_version_id").alias("id"),
        "order_id",
        "version_number",
    )
    bucket = time_bucket("processed_utc", tolerance_seconds)
    import_events = audits.select(
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.col("processed_utc").alias("time"),
        F.lit(True).alias("is_import"),
        F.col("import_id").alias("id"),
        F.struct("import_id", "file_name", "processed_utc").alias("audit"),
    )
    timeline = with_window_measures(
        union_by_name(version_events, import_events),
        keys=["slot"],
        order=["time", "is_import", "id"],
        match=next_non_null(F.col("audit")),
    )
    lag_micros = micros_between(F.col("time"), F.col("match.processed_utc"))
    is_within_tolerance = lag_micros <= tolerance_seconds * MICROS_PER_SECOND
    return timeline.where(~F.col("is_import")).select(
        F.col("id").alias("order_version_id"),
        "order_id",
        "version_number",
        F.when(is_within_tolerance, F.col("match.import_id")).alias("import_id"),
        F.when(is_within_tolerance, F.col("match.file_name")).alias("file_name"),
        F.when(is_within_tolerance, lag_micros).alias("lag_micros"),
    )
