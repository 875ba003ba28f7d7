"""Column expressions for monetary amounts in integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(
    quantity_col: str = "quantity", price_col: str = "unit_price_cents"
) -> Column:
    """Multiply quantity by unit price, casting to long first to avoid 32-bit overflow."""
    return F.col(quantity_col).cast("long") * F.col(price_col)


def struct_line_value(struct_col: str) -> Column:
    """Return the value of an order line stored in a struct column."""
    return line_value(f"{struct_col}.quantity", f"{struct_col}.unit_price_cents")


def widen_to_decimal(column: str) -> Column:
    """Cast a 64-bit integer to decimal so ratios can be compared exactly by cross-multiplying."""
    return F.col(column).cast("decimal(19, 0)")
