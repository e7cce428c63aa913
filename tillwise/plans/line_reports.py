"""Line-level jobs: ingest, cleaning steps and derived line columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import calendar_parts as calendar_columns
from tillwise.functions.dates import month_period as month_column
from tillwise.functions.dates import parse_invoice_date as parse_date
from tillwise.functions.dates import weekday_name as weekday_column
from tillwise.functions.money import line_total as line_total_column
from tillwise.functions.text import normalize_customer_id, null_if_missing
from tillwise.operators import cleaning
from tillwise.operators.sales import transaction_ids
from tillwise.plans.inputs import CLEAN_LINES_CTE, PARSE_DATE_SQL, TYPED_LINES_CTE, clean_lines, raw_lines, typed_lines
from tillwise.sources.csv_lines import read_transactions
from tillwise.sources.typed_lines import read_typed_lines, type_invoice_lines, write_typed_lines


def ingest_invoice_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Read raw invoice lines with the fixed schema, type them and write the typed lines
    table that every other job reads; return the table as written. ``output_path`` asks for
    one more copy there, replacing any earlier one."""
    typed = typed_lines(spark, tables_dir)
    if output_path is None:
        return typed
    write_typed_lines(typed, output_path)
    return read_typed_lines(spark, output_path)


def ingest_csv_export(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed invoice lines from the shop's CSV export (a file or a folder of files)."""
    return type_invoice_lines(read_transactions(spark, path, encoding))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir)


def drop_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(typed_lines(spark, tables_dir))


def drop_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_cancellations(typed_lines(spark, tables_dir))


def keep_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.keep_positive(typed_lines(spark, tables_dir))


def cancelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cancelled_lines(typed_lines(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity × unit price for every typed line, cleaned or not."""
    return typed_lines(spark, tables_dir).select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        line_total_column(F.col("quantity"), F.col("unit_price")).alias("total_price"),
    )


def _raw_date_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines(spark, tables_dir).select(F.col("invoice_date").alias("invoice_date_text"))


def parse_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw invoice time text with the time it denotes, or null."""
    texts = _raw_date_texts(spark, tables_dir).filter(F.col("invoice_date_text").isNotNull()).distinct()
    return texts.select(
        "invoice_date_text",
        parse_date(null_if_missing(F.col("invoice_date_text"))).alias("invoice_date"),
    )


def invalid_invoice_dates(spark: SparkSession, tables_dir: str, fail_on_invalid: bool = False) -> DataFrame:
    """Invoice time texts that parse in neither layout, with the lines carrying each.

    With ``fail_on_invalid`` the strict parse runs over all lines first and the job
    fails on the first invalid text, which happens exactly when this report has rows.
    """
    if fail_on_invalid:
        strict_date_check(spark, tables_dir)
    texts = _raw_date_texts(spark, tables_dir).filter(F.col("invoice_date_text").isNotNull())
    bad = texts.filter(parse_date(null_if_missing(F.col("invoice_date_text"))).isNull())
    return bad.groupBy("invoice_date_text").agg(F.count(F.lit(1)).alias("lines"))


def strict_date_check(spark: SparkSession, tables_dir: str) -> int:
    """Run the strict parse over all lines; raises on the first invalid text, else returns the line count."""
    parsed = raw_lines(spark, tables_dir).select(parse_date(null_if_missing(F.col("invoice_date")), "raise").alias("d"))
    # Aggregating the parsed column keeps the check from being pruned away.
    return parsed.agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("latest")).first()["n"]


def _clean_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir).select("invoice_date").filter(F.col("invoice_date").isNotNull()).distinct()


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = _clean_times(spark, tables_dir)
    return times.select("invoice_date", *[c.alias(n) for n, c in calendar_columns(F.col("invoice_date")).items()])


def month_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_times(spark, tables_dir).select("invoice_date", month_column(F.col("invoice_date")).alias("month"))


def weekday_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_times(spark, tables_dir).select("invoice_date", weekday_column(F.col("invoice_date")).alias("weekday"))


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw customer id text with the customer id used everywhere else."""
    ids = raw_lines(spark, tables_dir).select(F.col("customer_id").alias("raw_customer_id"))
    ids = ids.filter(F.col("raw_customer_id").isNotNull()).distinct()
    return ids.select("raw_customer_id", normalize_customer_id(F.col("raw_customer_id")).alias("customer_id"))


def transaction_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_ids(clean_lines(spark, tables_dir))


_LINE_COLS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

INGEST_INVOICE_LINES_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT {_LINE_COLS} FROM typed_lines"
CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_CTE}\nSELECT {_LINE_COLS}, total_price FROM clean_lines"
DROP_MISSING_CUSTOMER_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT {_LINE_COLS} FROM typed_lines WHERE customer_id IS NOT NULL"
DROP_CANCELLATIONS_SQL = (
    f"WITH {TYPED_LINES_CTE}\nSELECT {_LINE_COLS} FROM typed_lines "
    "WHERE NOT coalesce(starts_with(invoice_no, 'C'), false)"
)
KEEP_POSITIVE_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT {_LINE_COLS} FROM typed_lines WHERE quantity > 0 AND unit_price > 0"
CANCELLED_LINES_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT {_LINE_COLS} FROM typed_lines WHERE starts_with(invoice_no, 'C')"
LINE_TOTAL_SQL = (
    f"WITH {TYPED_LINES_CTE}\nSELECT invoice_no, stock_code, quantity, unit_price, "
    "CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS total_price FROM typed_lines"
)
_DATE_OF_TEXT = PARSE_DATE_SQL.replace("(d,", "(CASE WHEN t IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN NULL ELSE t END,")
PARSE_INVOICE_DATE_SQL = f"""
SELECT t AS invoice_date_text, ({_DATE_OF_TEXT}) AS invoice_date
FROM (SELECT DISTINCT invoice_date AS t FROM invoice_lines WHERE invoice_date IS NOT NULL)
"""
INVALID_INVOICE_DATES_SQL = f"""
SELECT t AS invoice_date_text, count(*) AS lines
FROM (SELECT invoice_date AS t FROM invoice_lines WHERE invoice_date IS NOT NULL)
WHERE ({_DATE_OF_TEXT}) IS NULL
GROUP BY t
"""
CALENDAR_PARTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_date, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(day(invoice_date) AS INTEGER) AS day, CAST(hour(invoice_date) AS INTEGER) AS hour,
       CAST(invoice_date AS DATE) AS invoice_day
FROM (SELECT DISTINCT invoice_date FROM clean_lines WHERE invoice_date IS NOT NULL)
"""
MONTH_PERIOD_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_date, strftime(invoice_date, '%Y-%m') AS month
FROM (SELECT DISTINCT invoice_date FROM clean_lines WHERE invoice_date IS NOT NULL)
"""
WEEKDAY_NAME_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_date, dayname(invoice_date) AS weekday
FROM (SELECT DISTINCT invoice_date FROM clean_lines WHERE invoice_date IS NOT NULL)
"""
NORMALIZE_IDS_SQL = """
SELECT t AS raw_customer_id,
       CASE WHEN t IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN NULL
            WHEN ends_with(t, '.0') THEN left(t, length(t) - 2) ELSE t END AS customer_id
FROM (SELECT DISTINCT customer_id AS t FROM invoice_lines WHERE customer_id IS NOT NULL)
"""
TRANSACTION_ID_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT DISTINCT invoice_no, customer_id, invoice_no || '-' || customer_id AS transaction_id
FROM clean_lines WHERE invoice_no IS NOT NULL
"""
