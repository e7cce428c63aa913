"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from tillwise.functions.dates import (
    calendar_parts,
    month_period,
    parse_invoice_date,
    weekday_name,
)
from tillwise.functions.money import line_total, to_price
from tillwise.functions.text import normalize_customer_id, null_if_missing, transaction_id

__all__ = [
    "calendar_parts",
    "line_total",
    "month_period",
    "normalize_customer_id",
    "null_if_missing",
    "parse_invoice_date",
    "to_price",
    "transaction_id",
    "weekday_name",
]
