"""Skew handling distributes hot groups across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from orderloom.ingest.batches import parse_csv_rows
from orderloom.operators import sequences
from orderloom.operators.backlog import ORDER_KEY, Backlog
from orderloom.operators.changes import detect_changes
from orderloom.operators.frames import attach
from orderloom.operators.sequences import Sequences
from orderloom.operators.skew import (
    HOT_GROUP_ROWS,
    NO_HOT_GROUPS,
    detect_hot_groups,
    salted_join,
)
from orderloom.sources.drop_folder import DropFolder
from tests.helpers import (
    assert_rows_equal,
    csv_text,
    get_final_plan,
    line,
    settings,
    collect_tuples,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a null key in a third of its rows and a sparse ``rare`` column."""
    conf = {
        HOT_GROUP_ROWS: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    row_id = F.col("id")
    with settings(spark, conf):
        yield spark.range(NUM_ROWS).select(
            "id",
            F.when(row_id % 3 != 0, row_id % 1000).alias("key"),
            F.when(row_id % 4999 == 7, row_id).alias("rare"),
        )


def get_max_task_fraction(df) -> float:
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count(F.to_json(F.struct("*")))
    )
    counts = [count for _, count in partition_sizes.collect()]
    return max(counts) / sum(counts)


def test_detects_only_the_hot_group(skewed):
    hot_groups = detect_hot_groups(skewed, "key")
    assert collect_tuples(
        skewed.where(hot_groups.contain("key")).select("key").distinct()
    ) == [(None,)]
    assert not detect_hot_groups(skewed, "id")
    assert not detect_hot_groups(skewed, "key", member=F.col("id") % 5)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_measures_match_sequential_reference(skewed, keys):
    sparse_col = F.col("rare")
    result = sequences.with_window_measures(
        skewed,
        keys,
        ["id"],
        position=sequences.position(),
        running=sequences.running_sum(F.col("id")),
        size=sequences.group_sum(F.lit(1)),
        first=sequences.group_first(sparse_col),
        latest=sequences.previous_non_null(sparse_col),
        earliest=sequences.next_non_null(sparse_col),
        previous=sequences.previous_row("id"),
        following=sequences.next_row("id"),
    )
    groups = {}
    for row in sorted(collect_tuples(skewed)):
        groups.setdefault(row[1] if keys else None, []).append(row)
    expected = []
    for rows in groups.values():
        values, ids, running_sum = (
            [r[2] for r in rows if r[2]],
            [None, *[r[:1] for r in rows], None],
            0,
        )
        for position, row in enumerate(rows, 1):
            running_sum += row[0]
            previous_value = max(
                (value for value in values if value < row[0]), default=None
            )
            next_value = min(
                (value for value in values if value > row[0]), default=None
            )
            group_stats = (len(rows), min(values, default=None))
            neighbours = (ids[position - 1], ids[position + 1])
            expected.append(
                (
                    *row,
                    position,
                    running_sum,
                    *group_stats,
                    previous_value,
                    next_value,
                    *neighbours,
                )
            )
    assert_rows_equal(result, expected)
    assert get_max_task_fraction(result) < 0.2


def test_value_with_null_sort_key_is_forward_filled_across_slices(skewed):
    rows = skewed.withColumn("place", F.nullif("id", F.lit(0)))
    first_value = F.when(F.col("place").isNull(), "opener")
    result = sequences.with_window_measures(
        rows, [], ["place"], seen=sequences.previous_non_null(first_value)
    )
    assert result.where("seen = 'opener'").count() == NUM_ROWS - 1


def test_unsliced_window_leaves_hot_group_in_one_task(skewed):
    result = Sequences(["key"], ["id"]).annotate(skewed, position=sequences.position())
    assert get_max_task_fraction(result) > 1 / 3


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_tasks(spark, skewed, hot_side):
    rows = skewed.fillna(0, "key")
    lookup = spark.range(2000).toDF("other").withColumn("key", F.col("other") % 1000)
    hot_groups = detect_hot_groups(rows, "key")
    if hot_side == "left":
        joined = salted_join(rows, lookup, "key", hot_groups, NO_HOT_GROUPS)
    else:
        joined = salted_join(lookup, rows, "key", NO_HOT_GROUPS, hot_groups)
    assert_rows_equal(
        joined.select("id", "other"),
        collect_tuples(rows.join(lookup, "key"), "id", "other"),
    )
    assert get_max_task_fraction(joined) < 0.2


@pytest.mark.parametrize("hot_in", ["feed", "store"])
def test_change_detection_distributes_hot_order_across_tasks(spark, skewed, hot_in):
    def build_order_lines(is_hot: bool):
        order_key = F.zeroifnull("key") if is_hot else F.col("id") % 1000
        positions = dict.fromkeys(["row_pos", "line_no"], F.col("id").cast("int"))
        constants = {name: F.lit(value) for name, value in line(batch_seq=1).items()}
        return skewed.withColumns(
            constants | positions | {ORDER_KEY: order_key.cast("string")}
        )

    stored = build_order_lines(hot_in == "store").withColumnsRenamed(
        {"qty": "quantity", ORDER_KEY: "order_id"}
    )
    lines = stored.withColumns({"order_line_id": F.col("id"), "create_date": F.lit(0)})
    orders = lines.select("order_id", F.col("order_id").alias(ORDER_KEY)).distinct()
    changes = detect_changes(
        Backlog(build_order_lines(hot_in == "feed")), orders, lines
    )
    assignments = collect_tuples(
        changes.select(ORDER_KEY, F.spark_partition_id(), "change_type")
    )
    assert len(assignments) == NUM_ROWS
    assert (
        len(
            {
                partition_id
                for order_key, partition_id, _ in assignments
                if order_key == "0"
            }
        )
        > 8
    )
    assert (
        len(
            {
                partition_id
                for order_key, partition_id, _ in assignments
                if order_key == "1"
            }
        )
        == 1
    )


def test_attach_enables_aqe_skew_join_with_an_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    key_counts = skewed.groupBy("key").count()
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(attach(skewed, key_counts, "key", "left"))
        assert "skew=true" not in get_final_plan(skewed.join(key_counts, "key", "left"))


def test_large_file_rows_stay_distributed_across_tasks(spark, skewed, drop):
    (drop / "catch-up.csv").write_text(
        csv_text(*[line(line_no=n) for n in range(1, NUM_ROWS + 1)])
    )
    (drop / "daily.csv").write_text(csv_text(line()))
    folder = DropFolder(spark, str(drop), whole_file_bytes=10_000)
    rows = parse_csv_rows(
        folder.records(folder.listing().numbered()), False, "file_seq"
    )
    assert rows.where("file_seq = 1 AND row_pos = line_no").count() == NUM_ROWS
    assert get_max_task_fraction(rows) < 1.5 / spark.sparkContext.defaultParallelism
