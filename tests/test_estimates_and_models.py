"""Tests for approximation error bounds and model performance on holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_literal
from orderloom.models.amendments import AmendmentModel
from orderloom.models.demand import forecast_demand
from orderloom.models.lapses import predict_lapse_risk
from orderloom.models.recommendations import recommend_skus
from orderloom.models.segments import segment_customers
from orderloom.plans import patterns, reads
from orderloom.plans.patterns import CUTOFF, FORECAST_MONDAY
from orderloom.plans.statements import expand_includes
from orderloom.reports.feed_profile import find_heavy_hitters
from orderloom.sources.tables import TableFolder
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_rows_equal,
    for_jobs,
    read_table,
    run_sql,
    stored_line,
    stored_order,
    collect_tuples,
)

ORDER_LINES_DIRECTIVE = "-- with: order_lines\n"


def run_query(tables: str, sql: str) -> list[tuple]:
    return run_sql(tables, expand_includes(ORDER_LINES_DIRECTIVE + sql))[1]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def before_cutoff(df, column: str, cutoff=CUTOFF):
    return df.where(F.col(column) < timestamp_literal(cutoff))


@pytest.fixture(params=["large", "awkward"])
def any_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


def test_approx_cardinalities_are_within_tolerance(spark, any_tables):
    exact = run_query(
        any_tables,
        """SELECT coalesce(sent_month, 'all'), count(*), count(DISTINCT order_external_id),
            count(DISTINCT order_external_id || ':' || line_no), count(DISTINCT customer_code),
            count(DISTINCT sku)
        FROM (SELECT *, strftime(sent_at, '%Y-%m') AS sent_month FROM payload_rows)
        GROUP BY ROLLUP (sent_month)""",
    )
    estimates = collect_tuples(reads.approx_feed_cardinalities(spark, any_tables))
    for estimate, expected in zip(sorted(estimates), sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_quantiles_are_within_rank_error(spark, any_tables):
    values = defaultdict(list)
    sql = "SELECT order_date, sum(line_value) FROM order_lines GROUP BY order_id, 1 ORDER BY 2"
    for day, value in run_query(any_tables, sql):
        values[day.replace(day=1)].append(value)
    result = collect_tuples(reads.approx_order_value_quantiles(spark, any_tables))
    assert {row[:2] for row in result} == {
        (month, len(v)) for month, v in values.items()
    }
    for month, count, *estimates in result:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values[month], value), bisect_right(values[month], value)
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_quantiles_preserve_totals_beyond_double_precision(spark, tmp_path):
    int_max = 2**31 - 1
    orders = [stored_order(f"o{number}") for number in range(100)]
    lines = [
        stored_line(f"a{n}", f"o{n}", quantity=int_max, price=int_max)
        for n in range(100)
    ]
    lines += [stored_line(f"b{n}", f"o{n}", 2, price=n - 49) for n in range(100)]
    folder = write_tables(tmp_path, {"stored_orders": orders, "stored_lines": lines})
    result = reads.approx_order_value_quantiles(spark, folder)
    median = 4_611_686_014_132_420_609
    assert collect_tuples(result, "p50", "p90", "p99") == [
        (median, median + 40, median + 49)
    ]


def test_heavy_hitters_match_exact_counts(spark, any_tables):
    rows = read_table(any_tables, "payload_rows")
    key_cols = ["customer_code", "order_external_id", "sku"]
    exact = Counter(
        (col, row[col]) for row in rows for col in key_cols if row[col] is not None
    )
    result = find_heavy_hitters(TableFolder(spark, any_tables).payload_rows)
    estimates = {
        (col, value): estimate for col, value, estimate, _ in collect_tuples(result)
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.008 * len(rows)
        assert estimate == exact[key]


def test_amendment_risk_holdout_auc_and_calibration(spark, large_tables):
    scores = patterns.order_amendment_risk(spark, large_tables).toPandas()
    assert compute_roc_auc(scores.risk, scores.amended) >= 0.68
    assert scores.risk.mean() == pytest.approx(scores.amended.mean(), abs=0.05)


def test_amendment_risk_scores_all_new_orders_without_leakage(spark, awkward_tables):
    result = patterns.order_amendment_risk(spark, awkward_tables)
    sql = f"""SELECT order_id, count(version_date) > 1
        FROM stored_orders LEFT JOIN stored_versions USING (order_id)
        WHERE created_date >= '{CUTOFF}' GROUP BY ALL"""
    assert_rows_equal(result.drop("risk"), run_query(awkward_tables, sql))

    orders, lines, versions = TableFolder(spark, awkward_tables).order_tables
    initial_lines = lines.join(orders, "order_id").where("create_date <= created_date")
    initial_lines = initial_lines.select(lines.columns)
    past_versions = before_cutoff(versions, "version_date")
    model = AmendmentModel.train(orders, initial_lines, past_versions, CUTOFF)
    point_in_time_risks = dict(collect_tuples(model.score(orders, initial_lines)))
    for order_id, risk, _ in collect_tuples(result):
        assert 0 < risk < 1
        assert risk == pytest.approx(point_in_time_risks[order_id])


def test_lapse_risk_holdout_auc_and_calibration(spark, large_tables):
    scores = patterns.customer_lapse_risk(spark, large_tables).toPandas()
    assert compute_roc_auc(scores.risk, scores.lapsed) >= 0.8
    assert scores.risk.mean() == pytest.approx(scores.lapsed.mean(), abs=0.08)


def test_lapse_risk_scores_all_past_customers_without_leakage(spark, awkward_tables):
    result = patterns.customer_lapse_risk(spark, awkward_tables)
    sql = f"""SELECT customer_code,
            count(DISTINCT order_id) FILTER (created_date < '{CUTOFF}') AS past_orders,
            NOT bool_or(created_date >= '{CUTOFF}' AND created_date < '{CUTOFF + timedelta(90)}')
        FROM order_lines WHERE customer_code IS NOT NULL GROUP BY ALL HAVING past_orders > 0"""
    assert_rows_equal(result.drop("risk"), run_query(awkward_tables, sql))

    data = TableFolder(spark, awkward_tables)
    expected = predict_lapse_risk(
        before_cutoff(data.orders, "created_date"), data.lines, CUTOFF
    )
    risks = dict(collect_tuples(result, "customer_code", "risk"))
    assert risks == pytest.approx(
        dict(collect_tuples(expected, "customer_code", "risk"))
    )


def get_weekly_units(tables: str) -> dict[tuple, int]:
    sql = """SELECT sku, date_trunc('week', created_date)::DATE, sum(quantity)
        FROM order_lines WHERE quantity > 0 GROUP BY ALL"""
    return {
        (sku, week_start): units for sku, week_start, units in run_query(tables, sql)
    }


def test_forecast_outperforms_naive_baseline(spark, large_tables):
    rows = patterns.sku_demand_forecast(spark, large_tables).toPandas()
    units = get_weekly_units(large_tables)
    last_week = FORECAST_MONDAY - timedelta(7)

    def compute_rmsle(forecast) -> float:
        return np.sqrt(np.mean((np.log1p(forecast) - np.log1p(rows.actual_units)) ** 2))

    naive_forecast = [units.get((sku, last_week), 0) for sku in rows.sku]
    assert compute_rmsle(rows.forecast_units) <= 0.85 * compute_rmsle(naive_forecast)


def test_forecast_covers_all_known_skus_without_leakage(spark, awkward_tables):
    result = patterns.sku_demand_forecast(spark, awkward_tables)
    units = get_weekly_units(awkward_tables)
    week_starts = [FORECAST_MONDAY + timedelta(weeks=week) for week in range(4)]
    known_skus = {sku for sku, week_start in units if week_start < FORECAST_MONDAY}
    expected = [
        (sku, day, units.get((sku, day), 0))
        for sku in known_skus
        for day in week_starts
    ]
    assert_rows_equal(result.drop("forecast_units"), expected)

    data = TableFolder(spark, awkward_tables)
    past_orders = before_cutoff(data.orders, "created_date", FORECAST_MONDAY)
    point_in_time_forecast = forecast_demand(past_orders, data.lines, FORECAST_MONDAY)
    assert_rows_equal(
        result.drop("actual_units"),
        collect_tuples(point_in_time_forecast.drop("actual_units")),
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_segments_have_low_inertia_and_converge(spark, request, size):
    tables = request.getfixturevalue(f"{size}_tables")
    sql = """SELECT customer_code, count(DISTINCT order_id), sum(line_value), count(*),
            sum(quantity)
        FROM valued_lines WHERE customer_code IS NOT NULL AND quantity > 0 AND unit_price_cents > 0
        GROUP BY ALL"""
    customer_stats = sorted(run_query(tables, sql))
    result = sorted(collect_tuples(patterns.customer_segments(spark, tables)))
    assert [row[:3] for row in result] == [row[:3] for row in customer_stats]

    orders, totals, lines, units = np.array(
        [row[1:] for row in customer_stats], float
    ).T
    features = np.log1p([orders, lines / orders, units / lines, totals / orders]).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[3] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.42 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95


def test_single_customer_yields_one_segment(spark, awkward_tables):
    lines = TableFolder(spark, awkward_tables).lines.where("customer_code = 'BIG'")
    assert collect_tuples(segment_customers(lines), "customer_code", "segment") == [
        ("BIG", 0)
    ]


def get_purchases(tables: str, start: datetime, end: datetime) -> dict[str, set[str]]:
    skus_by_customer = defaultdict(set)
    for line in read_table(tables, "stored_lines"):
        if line["customer_code"] is not None and start <= line["create_date"] < end:
            skus_by_customer[line["customer_code"]].add(line["sku"])
    return skus_by_customer


@for_jobs("sku_recommendations")
def test_recommends_up_to_ten_unpurchased_skus_per_customer(result, tables):
    history = get_purchases(tables, datetime.min, CUTOFF)
    catalogue = set().union(*history.values())
    recommended = defaultdict(dict)
    for customer, rank, sku in collect_tuples(result):
        recommended[customer][sku] = rank
    assert set(recommended) <= set(history)
    for customer, purchased in history.items():
        eligible = catalogue - purchased
        assert set(recommended[customer]) <= eligible
        assert sorted(recommended[customer].values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )


@pytest.fixture(scope="module")
def suggestions(spark, large_tables) -> list[tuple]:
    return collect_tuples(patterns.sku_recommendations(spark, large_tables))


def test_approx_recommendations_have_high_recall_against_exact(
    spark, large_tables, suggestions
):
    history = TableFolder(spark, large_tables).lines.where(f"create_date < '{CUTOFF}'")
    exact = set(
        collect_tuples(recommend_skus(history, probes=None), "customer_code", "sku")
    )
    assert len(suggestions) == len(exact)
    assert len(
        exact & {(customer, sku) for customer, _, sku in suggestions}
    ) >= 0.98 * len(exact)


def test_recommendations_outperform_popularity_baseline(large_tables, suggestions):
    history = get_purchases(large_tables, datetime.min, CUTOFF)
    holdout = get_purchases(large_tables, CUTOFF, datetime.max)
    buyer_counts = Counter(sku for purchased in history.values() for sku in purchased)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [sku for sku in ranked_skus if sku not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    assert (
        sum(sku in holdout[customer] for customer, _, sku in suggestions)
        >= 1.2 * baseline_hits
    )
