"""Typing of raw invoice lines and the typed lines table every other job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import date_parts, parse_invoice_date
from tillwise.functions.money import to_price
from tillwise.functions.text import normalize_customer_id, null_if_missing
from tillwise.schemas import TYPED_INVOICE_LINES


def type_invoice_lines(raw: DataFrame, date_errors: str = "coerce") -> DataFrame:
    """Raw invoice lines to typed lines, one row per input row.

    Missing-value tokens become null in every text column; the invoice time text is
    parsed (coerce: unparseable text gives null and the row stays); NaN prices become
    null and prices are held to four places; customer ids lose one trailing '.0'.
    A narrow projection: no shuffle, pushed into the scan's stage.
    """
    # The split of the time text is its own projection: the parse reads it six times,
    # and Catalyst keeps a non-cheap column computed once instead of inlining it.
    staged = raw.select(
        "*",
        null_if_missing(F.col("invoice_date")).alias("__date_text"),
        date_parts(null_if_missing(F.col("invoice_date"))).alias("__date_parts"),
    )
    return staged.select(
        null_if_missing(F.col("invoice_no")).alias("invoice_no"),
        null_if_missing(F.col("stock_code")).alias("stock_code"),
        null_if_missing(F.col("description")).alias("description"),
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_invoice_date(F.col("__date_text"), date_errors, F.col("__date_parts")).alias("invoice_date"),
        to_price(F.col("unit_price")).alias("unit_price"),
        normalize_customer_id(F.col("customer_id")).alias("customer_id"),
        null_if_missing(F.col("country")).alias("country"),
    )


def write_typed_lines(typed: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the typed lines table as Parquet, replacing any earlier one at ``path``."""
    out = typed.select([F.col(f.name).cast(f.dataType) for f in TYPED_INVOICE_LINES.fields])
    if partitions:
        out = out.repartition(partitions)
    out.write.mode("overwrite").parquet(path)


def read_typed_lines(spark, path: str) -> DataFrame:
    return spark.read.schema(TYPED_INVOICE_LINES).parquet(path)
