"""Tests for graph traversal and pattern mining against brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from orderloom.mining import baskets, blocks
from orderloom.mining.baskets import find_frequent_itemsets
from orderloom.mining.similar_ranges import find_similar_customers
from orderloom.operators.graphs import find_connected_components, find_terminal_nodes
from tests.helpers import assert_rows_equal, create_df, settings


@pytest.fixture
def random_sets(monkeypatch) -> dict[str, set[str]]:
    """Return overlapping SKU sets of varied sizes; lower BLOCK_ROWS to force multi-block joins."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    rng = Random(5)
    skus = [f"S{n}" for n in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    sets = {
        f"K{n}": set(rng.choices(skus, weights, k=rng.randint(1, 30)))
        for n in range(70)
    }
    return sets | {"everything": set(skus), "twin": set(skus)}


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(200), 200)
    star = [(500, n) for n in range(300, 400)]
    cycle = [601, 602, 603, 601]
    edges = [*pairwise(chain), *star, *pairwise(cycle)]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node int, root int"
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    assert_rows_equal(
        find_connected_components(edges_df), [*expected, (602, 601), (603, 601)]
    )


def test_finds_terminal_node_unless_path_enters_cycle(spark):
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 103),
        (103, 101),
        (200, 201),
        (201, 200),
    ]
    edges_df = create_df(
        spark, [*pairwise(range(38)), *cyclic_edges], "node int, target int"
    )
    expected = [(n, 37, 37 - n) for n in range(37)] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert_rows_equal(find_terminal_nodes(edges_df), expected)


@pytest.mark.parametrize(
    ("threshold", "min_skus"),
    [(Fraction(3, 10), 10), (Fraction(1, 2), 1), (Fraction(1), 3)],
)
def test_similar_customers_match_brute_force_jaccard(
    spark, random_sets, threshold, min_skus
):
    rows = [(customer, sku) for customer, skus in random_sets.items() for sku in skus]
    lines = create_df(
        spark, rows * 2 + [(None, "S1")], "customer_code string, sku string"
    )
    sku_sets = sorted(item for item in random_sets.items() if len(item[1]) >= min_skus)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sku_sets, 2)
        if len(x & y) >= threshold * len(x | y)
    ]
    assert expected
    assert_rows_equal(find_similar_customers(lines, threshold, min_skus), expected)


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(10, 1000), (10, 30), (10, 1), (3, 5)]
)
def test_large_basket_threshold_does_not_drop_itemsets(
    spark, random_sets, min_baskets, large_basket
):
    rows = [(order, sku) for order, skus in random_sets.items() for sku in skus]
    counts = Counter(
        (*itemset, None)[:3]
        for skus in random_sets.values()
        for size in (2, 3)
        for itemset in combinations(sorted(skus), size)
    )
    expected = [
        (*itemset, count) for itemset, count in counts.items() if count >= min_baskets
    ]
    lines = create_df(spark, rows * 2, "order_id string, sku string")
    assert_rows_equal(
        find_frequent_itemsets(lines, min_baskets, large_basket).drop("lift"), expected
    )


def test_large_baskets_do_not_cause_candidate_explosion(spark, monkeypatch):
    large_rows = [
        (f"giant{g}", f"S{(20 * g + n) % 400}") for g in range(20) for n in range(180)
    ]
    small_rows = [
        (f"small{n}", f"S{sku}") for n in range(0, 400, 2) for sku in (n, n + 1)
    ]
    candidate_counts = []
    original_extended = baskets._extended

    def record_candidate_count(*args):
        candidate_counts.append(original_extended(*args).count())
        return original_extended(*args)

    monkeypatch.setattr(baskets, "_extended", record_candidate_count)
    lines = create_df(spark, large_rows + small_rows, "order_id string, sku string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        itemsets = find_frequent_itemsets(lines, min_baskets=10, large_basket=100).drop(
            "lift"
        )
    assert_rows_equal(
        itemsets,
        [(*sorted([f"S{n}", f"S{n + 1}"]), None, 10) for n in range(0, 400, 2)],
    )
    assert candidate_counts == [200, 0]
