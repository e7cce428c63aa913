"""Sales reports and RFM over cleaned lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import demand, profiling, returns, sales
from tillwise.operators.rfm import customer_rfm, snapshot_date as snapshot_frame
from tillwise.plans.inputs import CLEAN_LINES_CTE, clean_lines, typed_lines
from tillwise.sources.tables import read_table


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_sales(clean_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return sales.top_products(clean_lines(spark, tables_dir), n)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_sales(clean_lines(spark, tables_dir))


def transaction_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.transaction_values(clean_lines(spark, tables_dir))


def customer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_values(clean_lines(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_active_customers(clean_lines(spark, tables_dir))


def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_revenue(clean_lines(spark, tables_dir))


def net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue that remains once returned goods are taken off the sales they undo."""
    returned = returns.returned_lines(typed_lines(spark, tables_dir))
    return returns.net_sales(clean_lines(spark, tables_dir), returned)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's reported revenue changed as late invoices were exported."""
    return sales.revenue_restatements(clean_lines(spark, tables_dir), read_table(spark, tables_dir, "invoice_exports"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's units for every product, from its weekly sales."""
    return demand.demand_forecast(clean_lines(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(clean_lines(spark, tables_dir))


def snapshot_date(spark: SparkSession, tables_dir: str, offset_days: int = 1) -> DataFrame:
    return snapshot_frame(clean_lines(spark, tables_dir), offset_days)


def rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer with the batch jobs' one-day snapshot offset."""
    return customer_rfm(clean_lines(spark, tables_dir), offset_days=1)


def rfm_offset0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer as the app computes it: no offset on the snapshot."""
    return customer_rfm(clean_lines(spark, tables_dir), offset_days=0)


_MONEY = "CAST(sum(total_price) AS DOUBLE)"

COUNTRY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT country, count(DISTINCT invoice_no) AS invoices
FROM clean_lines WHERE country IS NOT NULL
GROUP BY country ORDER BY invoices DESC, country
"""
TOP_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, description) AS INTEGER) AS rank, description, quantity
FROM (SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM clean_lines WHERE description IS NOT NULL GROUP BY description)
ORDER BY rank LIMIT 10
"""
MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS month, {_MONEY} AS revenue
FROM clean_lines WHERE invoice_date IS NOT NULL
GROUP BY month ORDER BY month
"""
TRANSACTION_VALUES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_no || '-' || customer_id AS transaction_id, {_MONEY} AS revenue
FROM clean_lines WHERE invoice_no IS NOT NULL
GROUP BY transaction_id
"""
CUSTOMER_VALUES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, {_MONEY} AS revenue FROM clean_lines GROUP BY customer_id
"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS invoices, {_MONEY} AS revenue
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY month
"""
COUNTRY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS units, {_MONEY} AS revenue
FROM clean_lines WHERE country IS NOT NULL GROUP BY country
"""
DATE_RANGE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT min(invoice_date) AS first_date, max(invoice_date) AS last_date FROM clean_lines
"""
SNAPSHOT_DATE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot, CAST(1 AS INTEGER) AS offset_days FROM clean_lines
"""


def rfm_sql(offset_days: int) -> str:
    """RFM in DuckDB SQL: recency is whole 24-hour periods, from epoch microseconds."""
    return f"""WITH {CLEAN_LINES_CTE},
snap AS (SELECT max(invoice_date) + INTERVAL {offset_days} DAY AS snapshot FROM clean_lines)
SELECT customer_id,
       CAST((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(invoice_date))) // 86400000000 AS BIGINT) AS recency,
       count(DISTINCT invoice_no) AS frequency,
       {_MONEY} AS monetary
FROM clean_lines GROUP BY customer_id
"""


RFM_SQL = rfm_sql(1)
RFM_OFFSET0_SQL = rfm_sql(0)

DAILY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(invoice_date AS DATE) AS invoice_day, {_MONEY} AS revenue, count(*) AS lines
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_day
"""


def approx_country_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillwise.operators.approximate import approx_country_invoices as estimate

    return estimate(clean_lines(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillwise.operators.approximate import approx_monthly_active_customers as estimate

    return estimate(clean_lines(spark, tables_dir))


def approx_line_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillwise.operators.approximate import approx_quantiles

    return approx_quantiles(clean_lines(spark, tables_dir), ["quantity", "unit_price", "total_price"])
NET_SALES_SQL = f"""WITH {CLEAN_LINES_CTE},
sold AS (SELECT customer_id, stock_code, invoice_no, invoice_date, unit_price, CAST(sum(quantity) AS BIGINT) AS sold
         FROM clean_lines GROUP BY ALL),
moves AS (SELECT customer_id, stock_code, invoice_date, sum(sold) AS sold, sum(back) AS back
          FROM (SELECT customer_id, stock_code, invoice_date, sold, 0 AS back FROM sold
                UNION ALL
                SELECT customer_id, stock_code, invoice_date, 0, -quantity FROM typed_lines
                WHERE customer_id IS NOT NULL AND starts_with(invoice_no, 'C') AND quantity < 0)
          WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL),
kept AS (SELECT *, sum(sold - back) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date) AS kept FROM moves),
taken AS (SELECT customer_id, stock_code, sum(back) + least(0, min(kept)) AS taken FROM kept GROUP BY ALL),
placed AS (SELECT *, sum(sold) OVER (PARTITION BY customer_id, stock_code, invoice_date IS NULL
                                     ORDER BY invoice_date, invoice_no NULLS FIRST, unit_price
                                     ROWS UNBOUNDED PRECEDING) - sold AS before FROM sold),
matched AS (SELECT p.*, CASE WHEN invoice_date IS NULL OR taken IS NULL THEN 0
                             ELSE CAST(greatest(0, least(sold, taken - before)) AS BIGINT) END AS returned
            FROM placed p LEFT JOIN taken USING (customer_id, stock_code))
SELECT customer_id, stock_code, invoice_no, invoice_date, unit_price, sold, returned,
       CAST(CAST(sold - returned AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS net_revenue
FROM matched
"""
REVENUE_RESTATEMENTS_SQL = f"""WITH {CLEAN_LINES_CTE},
known AS (SELECT invoice_no, strftime(min(exported_at), '%Y-%m') AS export_month FROM invoice_exports GROUP BY invoice_no),
months AS (SELECT strftime(invoice_date, '%Y-%m') AS month, export_month, sum(total_price) AS revenue
           FROM clean_lines LEFT JOIN known USING (invoice_no) WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT m.month, m.export_month, CAST(m.revenue AS DOUBLE) AS revenue,
       (SELECT CAST(sum(o.revenue) AS DOUBLE) FROM months o
        WHERE o.month = m.month AND o.export_month <= m.export_month) AS known_revenue
FROM months m
"""
DEMAND_FORECAST_SQL = f"""WITH RECURSIVE {CLEAN_LINES_CTE},
weekly AS (SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS monday, CAST(sum(quantity) AS DOUBLE) AS units
           FROM clean_lines WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL),
latest AS (SELECT max(monday) AS week FROM weekly),
spans AS (SELECT stock_code, min(monday) AS first, week FROM weekly, latest GROUP BY ALL HAVING min(monday) < week),
history AS (SELECT s.stock_code, i, coalesce(units, 0) AS units
            FROM (SELECT *, unnest(range((week - first) // 7)) AS i FROM spans) s
            LEFT JOIN weekly w ON w.stock_code = s.stock_code AND w.monday = s.first + 7 * CAST(i AS INTEGER)),
smooth AS (
  SELECT stock_code, i, a / 10 AS alpha, units AS level, CAST(0 AS DOUBLE) AS error FROM history, range(1, 10) t(a) WHERE i = 0
  UNION ALL
  SELECT h.stock_code, h.i, alpha, alpha * units + (1 - alpha) * level, error + (units - level) * (units - level)
  FROM smooth s JOIN history h ON h.stock_code = s.stock_code AND h.i = s.i + 1),
fits AS (SELECT *, min(error) OVER (PARTITION BY stock_code) AS least
         FROM (SELECT * FROM smooth QUALIFY i = max(i) OVER (PARTITION BY stock_code)))
SELECT stock_code, week, i + 1 AS weeks, alpha, level AS forecast FROM fits JOIN spans USING (stock_code)
WHERE error <= least + 1e-9 * (1 + least) QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY alpha) = 1
"""
