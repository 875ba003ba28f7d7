"""Infer SKU replacements from amended order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.backlog import Backlog, per_order
from orderloom.operators.graphs import find_terminal_nodes
from orderloom.operators.sequences import previous_row
from orderloom.scratch import materialize


def find_successors(backlog: Backlog) -> DataFrame:
    """Return each SKU's most frequent replacement on order lines, net of reverse swaps."""

    def build_edge(sku_col: str, successor_col: str, weight: int) -> Column:
        return F.struct(
            F.col(sku_col).alias("sku"),
            F.col(successor_col).alias("successor"),
            F.lit(weight).alias("swaps"),
        )

    edges = F.array(
        build_edge("before.sku", "sku", 1), build_edge("sku", "before.sku", -1)
    )
    net_swaps = F.col("net_swaps")
    return (
        _find_sku_changes(backlog)
        .select(F.inline(edges))
        .groupBy("sku", "successor")
        .agg(F.sum("swaps").alias("net_swaps"))
        .where(net_swaps > 0)
        .groupBy("sku")
        .agg(
            F.min_by("successor", F.struct(-net_swaps, "successor")).alias("successor"),
            F.max(net_swaps).alias("net_swaps"),
        )
    )


def resolve_replacement_chains(backlog: Backlog) -> DataFrame:
    """Resolve each ``find_successors`` row to its ``final_sku``; null if the chain has a cycle."""
    successors = materialize(find_successors(backlog))
    terminals = find_terminal_nodes(
        successors.select("sku", "successor").toDF("node", "target")
    )
    return successors.join(terminals.toDF("sku", "final_sku", "hops"), "sku")


@per_order
def _find_sku_changes(backlog: Backlog) -> DataFrame:
    """Return the valid rows whose SKU differs from the line's previous row (``before``)."""
    with_previous = backlog.by_line.annotate(backlog.valid, before=previous_row("sku"))
    return with_previous.where(F.col("before.sku") != F.col("sku"))
