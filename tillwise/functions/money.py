"""Prices and line totals, held as decimals so sums do not depend on partition order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import LINE_TOTAL, PRICE


def to_price(c: Column) -> Column:
    """Unit price in pounds to four places; NaN becomes null, values beyond decimal(18,4) too."""
    return F.when(~F.isnan(c), F.round(c, 4)).try_cast(PRICE)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, exact to four places; null when the price is null."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast(LINE_TOTAL)
