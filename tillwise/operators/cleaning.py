"""The three cleaning rules and the cleaned sales lines.

Cleaning is narrow (filters and one projection): Catalyst fuses it into the scan's
stage and pushes the customer and quantity predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import line_total


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_cancellation() -> Column:
    """Invoice number starting with upper-case 'C'; null numbers are not cancellations."""
    return F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def is_positive() -> Column:
    """Quantity and unit price both above zero; a null price fails."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


# Filter forms of the rules, written so Parquet can evaluate them in the scan: a
# filter drops rows whose predicate is null, so no coalesce is needed there.
def not_cancelled_filter() -> Column:
    return F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith("C")


def positive_filter() -> Column:
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    return lines.filter(has_customer())


def drop_cancellations(lines: DataFrame) -> DataFrame:
    return lines.filter(not_cancelled_filter())


def keep_positive(lines: DataFrame) -> DataFrame:
    return lines.filter(positive_filter())


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Lines of cancellation invoices, one row per line (count lines, not invoices)."""
    return lines.filter(is_cancellation())


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))


def clean_transactions(typed: DataFrame) -> DataFrame:
    """Typed lines that name a customer, are not cancellations and have positive
    quantity and price, with their line total.

    Repeated rows stay, cancellations are not netted, undated rows stay.
    """
    return with_line_total(typed.transform(drop_missing_customer).transform(drop_cancellations).transform(keep_positive))
