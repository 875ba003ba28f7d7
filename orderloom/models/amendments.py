"""Predict which new orders will be amended, so that their totals can be treated as provisional."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.times import timestamp_literal
from orderloom.locations import Location
from orderloom.models.logistic import LogisticModel
from orderloom.operators.frames import attach
from orderloom.schemas import LONG, TEXT, optional, required
from orderloom.scratch import materialize

# Total and amended historical order counts per customer.
_CUSTOMER_HISTORY_SCHEMA = StructType(
    [
        optional("customer_code", TEXT),
        required("past", LONG),
        required("past_amended", LONG),
    ]
)
_NUM_FOLDS = 10
# Smoothing strength: at this order count, the customer and overall rates have equal weight.
_PRIOR_ORDERS = 6


def label_amended_orders(versions: DataFrame) -> DataFrame:
    """Label each ``order_id`` in ``versions`` as ``amended`` if it has more than one version."""
    return versions.groupBy("order_id").agg((F.count("*") > 1).alias("amended"))


@dataclass(frozen=True)
class AmendmentModel:
    """Predicts amendment risk from an order's initial lines and its customer's amendment rate."""

    logistic: LogisticModel
    overall_rate: float
    records: DataFrame

    @classmethod
    def train(
        cls, orders: DataFrame, lines: DataFrame, versions: DataFrame, cutoff: datetime
    ) -> AmendmentModel:
        """Train on the orders and versions created before ``cutoff``."""
        labels = label_amended_orders(
            versions.where(F.col("version_date") < timestamp_literal(cutoff))
        )
        labeled_orders = materialize(
            _get_initial_order_state(
                orders.where(F.col("created_date") < timestamp_literal(cutoff)), lines
            )
            .join(labels, "order_id", "left")
            .fillna({"amended": False})
            .withColumn("fold", F.pmod(F.xxhash64("order_id"), F.lit(_NUM_FOLDS)))
            .drop("order_id")
        )
        count_cols = _CUSTOMER_HISTORY_SCHEMA.names[1:]
        fold_counts = labeled_orders.groupBy("customer_code", "fold").agg(
            F.count("*").alias("past"), F.count_if("amended").alias("past_amended")
        )
        # Use out-of-fold counts so that an order's label does not leak into its features.
        customer_window = Window.partitionBy("customer_code")
        out_of_fold = fold_counts.withColumns(
            {c: F.sum(c).over(customer_window) - F.col(c) for c in count_cols}
        )

        num_orders, num_amended = labeled_orders.agg(
            F.count("*"), F.count_if("amended")
        ).first()
        overall_rate = (num_amended + 1) / (num_orders + 2)
        training_df = attach(labeled_orders, out_of_fold, ["customer_code", "fold"])
        logistic = LogisticModel.fit(
            training_df, _build_features(overall_rate), F.col("amended")
        )
        customer_history = fold_counts.groupBy("customer_code").agg(
            *[F.sum(c).alias(c) for c in count_cols]
        )
        return cls(logistic, overall_rate, customer_history)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> AmendmentModel:
        """Load a model written by ``save``."""
        model_dir = Location(spark, location)
        params = json.loads((model_dir / "model.json").read_text())
        customer_history = spark.read.schema(_CUSTOMER_HISTORY_SCHEMA).parquet(
            (model_dir / "customers").path
        )
        return cls(
            LogisticModel(**params["logistic"]),
            params["overall_rate"],
            customer_history,
        )

    def save(self, location: str) -> None:
        """Save the model to a new directory, so later orders can be scored without retraining."""
        model_dir = Location(self.records.sparkSession, location)
        self.records.write.parquet((model_dir / "customers").path)
        params = {"logistic": asdict(self.logistic), "overall_rate": self.overall_rate}
        (model_dir / "model.json").write_text(json.dumps(params, indent=1))

    def score(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Return ``order_id`` and ``risk`` for all orders, even without lines or a known customer."""
        scoring_df = attach(
            _get_initial_order_state(orders, lines),
            self.records,
            "customer_code",
            "left",
        )
        risk = self.logistic.chance(_build_features(self.overall_rate))
        return scoring_df.select("order_id", risk.alias("risk"))


def _get_initial_order_state(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's first customer and line count, from the lines present at creation."""
    initial_lines = attach(
        lines, orders.select("order_id", "created_date"), "order_id"
    ).where(F.col("create_date") <= F.col("created_date"))
    order_stats = initial_lines.groupBy("order_id").agg(
        F.min_by("customer_code", F.struct("line_no", "order_line_id")).alias(
            "customer_code"
        ),
        F.count("*").alias("line_count"),
        (F.min("customer_code") != F.max("customer_code")).alias("is_shared"),
    )
    return orders.select("order_id").join(order_stats, "order_id", "left")


def _build_features(overall_rate: float) -> dict[str, Column]:
    smoothed_amended = F.zeroifnull("past_amended") + _PRIOR_ORDERS * overall_rate
    smoothed_rate = smoothed_amended / (F.zeroifnull("past") + _PRIOR_ORDERS)
    line_count = F.greatest("line_count", F.lit(1))
    return {
        "customer_odds": F.log(smoothed_rate / (1 - smoothed_rate)),
        "log_lines": F.log(line_count),
        "inverse_lines": 1 / line_count,
        "shared": F.zeroifnull(F.col("is_shared").cast("int")),
    }
