"""Text normalisation: missing-value tokens, customer ids and transaction keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the shop export uses for "no value"; they are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")


def null_if_missing(c: Column) -> Column:
    """Null for null, empty text and the missing-value tokens; other text unchanged, byte for byte."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_customer_id(c: Column) -> Column:
    """Customer id as used everywhere: missing tokens become null and one trailing '.0' is removed.

    Exports that went through a float column print '1000123' as '1000123.0'; both name the
    same customer. Nothing else is trimmed or reformatted.
    """
    v = null_if_missing(c)
    return F.when(v.endswith(".0"), v.substr(F.lit(1), F.length(v) - 2)).otherwise(v)


def transaction_id(invoice_no: Column, customer_id: Column) -> Column:
    """Invoice-and-customer key: invoice, hyphen, customer. Null when either part is null."""
    return F.concat(invoice_no, F.lit("-"), customer_id)
