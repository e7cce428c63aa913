"""Reports on how customers behave over time: purchase intervals, retention and segment moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_period
from tillwise.operators import bootstrap, future_orders
from tillwise.operators.rfm import add_days, customer_rfm, whole_days_between
from tillwise.operators.segmentation import NOTEBOOK_SEGMENT_NAMES, assign, model_from_row, nearest_cluster, segment_name, z_columns
from tillwise.plans.inputs import CLEAN_LINES_CTE, clean_lines
from tillwise.plans.segment_reports import label_segments, saved_model
from tillwise.sources.tables import read_table


def expected_purchases(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Which club members still order, and how often each will in the next 90 days."""
    return future_orders.expected_purchases(read_table(spark, tables_dir, "club_orders"), days)


def spend_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in mean spend between the customer segments, with 95% bootstrap intervals."""
    customers = label_segments(spark, tables_dir)
    spend = customers.select(F.col("segment").alias("name"), F.xxhash64("customer_id").alias("key"), F.col("monetary").alias("value"))
    return bootstrap.mean_differences(spend).withColumnsRenamed({"a": "segment_a", "b": "segment_b"})


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the number of dated invoices and the median days between one and the next.

    A customer who stays away for several times their median is likely lost. The lines are
    first reduced to one row per invoice, so only invoices are put in time order.
    """
    lines = clean_lines(spark, tables_dir)
    invoices = lines.groupBy("customer_id", "invoice_no").agg(F.max("invoice_date").alias("at"))
    dated = invoices.withColumn("dated", F.col("invoice_no").isNotNull() & F.col("at").isNotNull())
    before = F.lag("at").over(Window.partitionBy("customer_id", "dated").orderBy("at", "invoice_no"))
    gaps = dated.withColumn("gap", F.when(F.col("dated"), whole_days_between(before, F.col("at"))))
    return gaps.groupBy("customer_id").agg(F.count_if("dated").alias("invoices"), F.median("gap").alias("median_days"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase and months since, the share of its customers who bought."""
    dated = clean_lines(spark, tables_dir).filter("invoice_date is not null")
    month = F.year("invoice_date") * 12 + F.month("invoice_date")
    active = dated.groupBy("customer_id", month.alias("month")).agg(F.min("invoice_date").alias("at"))
    own = Window.partitionBy("customer_id")  # a customer has at most one row per month
    since = active.select(
        month_period(F.min("at").over(own)).alias("cohort"),
        (F.col("month") - F.min("month").over(own)).cast("int").alias("months_after"),
    )
    counts = since.groupBy("cohort", "months_after").agg(F.count("*").alias("customers"))
    # Everybody buys in the month of their first purchase.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    sized = counts.withColumn("cohort_size", size)
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))


def segment_migration(spark: SparkSession, tables_dir: str, old_id: int | None = None, new_id: int | None = None) -> DataFrame:
    """Customers whose segment differs between two saved models, with the size of each move.

    Without given model ids, the newest model is compared with the one saved before it.
    """
    models = read_table(spark, tables_dir, "segment_models")
    if old_id is None or new_id is None:
        rows = models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(2).collect()
    else:
        found = {r["model_id"]: r for r in models.filter(F.col("model_id").isin(old_id, new_id)).collect()}
        rows = [found[new_id], found[old_id]]
    schema = "customer_id string, old_segment string, new_segment string, customers bigint"
    if len(rows) < 2:
        return spark.createDataFrame([], schema)
    rfm = customer_rfm(clean_lines(spark, tables_dir), offset_days=1)
    new, old = (model_from_row(r) for r in rows)
    after = nearest_cluster(z_columns(new.scaler), new.centroids)
    before = nearest_cluster(z_columns(old.scaler), old.centroids)
    both = rfm.select(
        "customer_id",
        segment_name(before, NOTEBOOK_SEGMENT_NAMES, None).alias("old_segment"),
        segment_name(after, NOTEBOOK_SEGMENT_NAMES, None).alias("new_segment"),
    )
    moved = both.filter(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
    # One row per pair of segments: a few dozen at most, as segments are named in code.
    counts = moved.groupBy(F.col("old_segment").alias("o"), F.col("new_segment").alias("n")).agg(F.count("*").alias("customers"))
    same = F.col("old_segment").eqNullSafe(F.col("o")) & F.col("new_segment").eqNullSafe(F.col("n"))
    return moved.join(F.broadcast(counts), same).select("customer_id", "old_segment", "new_segment", "customers")


def segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's RFM and segment at the end of each month since their first purchase.

    Only dated lines count, and the newest saved model names the segments of all months.
    The lines are reduced to one row per customer and active month first; running totals
    then give the state that holds until the customer's next active month.
    """
    dated = clean_lines(spark, tables_dir).filter("invoice_date is not null")
    dated = dated.withColumn("month", month_period(F.col("invoice_date")))
    # One row per calendar month: the window and the broadcast stay small at any scale.
    months = dated.groupBy("month").agg(F.max("invoice_date").alias("latest"))
    months = months.withColumn("nth", F.row_number().over(Window.orderBy("month"))).checkpoint()
    total = months.count()
    active = dated.groupBy("customer_id", "month").agg(F.max("invoice_date").alias("last"), F.sum("total_price").alias("spent"))
    invoices = dated.filter("invoice_no is not null").groupBy("customer_id", "invoice_no").agg(F.min("month").alias("month"))
    new = invoices.groupBy("customer_id", "month").agg(F.count("*").alias("new"))
    by_month = active.join(new, ["customer_id", "month"], "left").join(F.broadcast(months.drop("latest")), "month")
    own = Window.partitionBy("customer_id").orderBy("nth")
    until = F.coalesce(F.lead("nth").over(own), F.lit(total + 1)) - 1
    state = by_month.select(
        "customer_id",
        "last",
        F.coalesce(F.sum("new").over(own), F.lit(0)).alias("frequency"),
        F.sum("spent").over(own).cast("double").alias("monetary"),
        F.sequence("nth", until).alias("held"),
    )
    monthly = state.withColumn("nth", F.explode("held")).join(F.broadcast(months), "nth")
    recency = whole_days_between(F.col("last"), add_days(F.col("latest"), 1))
    labelled = assign(monthly.select("month", "customer_id", recency.alias("recency"), "frequency", "monetary"), saved_model(spark, tables_dir))
    segment = segment_name(F.col("cluster"), NOTEBOOK_SEGMENT_NAMES).alias("segment")
    return labelled.select("month", "customer_id", "recency", "frequency", "monetary", "cluster", segment)


REPEAT_PURCHASE_INTERVAL_SQL = f"""WITH {CLEAN_LINES_CTE},
inv AS (SELECT customer_id, invoice_no, max(invoice_date) AS t FROM clean_lines
        WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL),
gaps AS (SELECT customer_id, floor(epoch(t - lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice_no)) / 86400) AS gap FROM inv)
SELECT c.customer_id, count(g.customer_id) AS invoices, CAST(median(g.gap) AS DOUBLE) AS median_days
FROM (SELECT DISTINCT customer_id FROM clean_lines) c LEFT JOIN gaps g USING (customer_id) GROUP BY c.customer_id
"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
first AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS c FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM first GROUP BY c),
bought AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM clean_lines WHERE invoice_date IS NOT NULL),
counts AS (SELECT c, m, count(*) AS customers FROM bought JOIN first USING (customer_id) GROUP BY c, m)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS months_after,
       customers, cohort_size, customers / cohort_size AS retention
FROM counts JOIN sizes USING (c)
"""

SEGMENT_HISTORY_SQL = f"""WITH {CLEAN_LINES_CTE},
dated AS (SELECT *, date_trunc('month', invoice_date) AS m FROM clean_lines WHERE invoice_date IS NOT NULL),
months AS (SELECT m, max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM dated GROUP BY m),
rfm AS (
  SELECT months.m, customer_id, (epoch_us(any_value(snapshot)) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
         count(DISTINCT invoice_no) AS frequency, CAST(sum(total_price) AS DOUBLE) AS monetary
  FROM months JOIN dated ON dated.m <= months.m GROUP BY months.m, customer_id
),
model AS (SELECT * FROM segment_models ORDER BY saved_at DESC, model_id DESC LIMIT 1),
scal AS (SELECT s.feature, s.mean, s.scale FROM (SELECT unnest(scaler) AS s FROM model)),
cent AS (SELECT unnest(centroids, recursive := true) FROM model),
z AS (SELECT rfm.*, (recency - r.mean) / r.scale AS zr, (frequency - f.mean) / f.scale AS zf, (monetary - v.mean) / v.scale AS zm
      FROM rfm, scal r, scal f, scal v WHERE r.feature = 'recency' AND f.feature = 'frequency' AND v.feature = 'monetary'),
near AS (SELECT *, row_number() OVER (PARTITION BY m, customer_id
                                      ORDER BY (zr - z_recency) ** 2 + (zf - z_frequency) ** 2 + (zm - z_monetary) ** 2, cluster) AS nth
         FROM z, cent)
SELECT strftime(m, '%Y-%m') AS month, customer_id, recency, frequency, monetary, cluster,
       CASE cluster WHEN 0 THEN 'Occasional' WHEN 1 THEN 'High-Value' WHEN 2 THEN 'Regular' WHEN 3 THEN 'At-Risk' END AS segment
FROM near WHERE nth = 1
"""
