"""Snapshot time and recency / frequency / monetary features per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (naive times), rounded down.

    Calendar days between the dates, less one when the end's time of day is earlier
    than the start's. Everything is wall-clock arithmetic, so no time zone (and no
    daylight-saving shift) can enter.
    """
    def time_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)

    days = F.datediff(F.to_date(end), F.to_date(start))
    return (days - F.when(time_of_day(end) < time_of_day(start), 1).otherwise(0)).cast("bigint")


def add_days(ts: Column, days: int) -> Column:
    """A naive time plus whole days, as wall-clock arithmetic."""
    return ts + F.make_dt_interval(F.lit(days))


def ntz_literal(value: dt.datetime | None) -> Column:
    """A naive time as a ``timestamp_ntz`` literal (no session zone conversion)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def snapshot_value(lines: DataFrame, offset_days: int = 1) -> Column:
    """The latest sale time plus ``offset_days`` whole days, as a constant.

    It is computed once and handed to every customer row as a constant: no join, no
    single-task window, and the recency arithmetic that Catalyst copies into the
    scoring expressions stays constant-folded. Spark adds the days, as the result may lie
    beyond the year 9999, where Python's dates end.
    """
    return add_days(ntz_literal(lines.agg(F.max("invoice_date").alias("latest")).first()["latest"]), offset_days)


def snapshot_date(lines: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row: the snapshot time and its offset."""
    return lines.agg(
        add_days(F.max("invoice_date"), offset_days).alias("snapshot"),
        F.lit(offset_days).cast("int").alias("offset_days"),
    )


def customer_rfm(lines: DataFrame, offset_days: int = 1, keep_exact_monetary: bool = False) -> DataFrame:
    """One row per customer: recency, frequency, monetary.

    recency counts whole elapsed 24-hour periods from the customer's latest dated line
    to the snapshot (not calendar-day boundaries); null when the customer has no valid
    date. frequency is distinct non-null invoices; monetary is the exact sum of line
    totals, repeated and undated lines included.
    """
    snapshot = snapshot_value(lines, offset_days)
    per_customer = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("monetary_exact"),
    )
    cols = [
        "customer_id",
        whole_days_between(F.col("last_purchase"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary_exact").cast("double").alias("monetary"),
    ]
    if keep_exact_monetary:
        cols.append("monetary_exact")
    return per_customer.select(cols)
