"""Segment reports: standardisation, fitted clusters, labels under the newest saved
model, cluster quality and segment-level sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import segments as seg
from tillwise.operators.kmeans import fit_kmeans, fit_sweep
from tillwise.operators.profiles import latest_gender
from tillwise.operators.rfm import customer_rfm
from tillwise.operators.segmentation import (
    Z_COLUMNS,
    SegmentModel,
    fit_scaler,
    label_segments as label,
    nearest_cluster,
    newest_model,
    scaler_stats,
    standardize,
    z_columns,
)
from tillwise.operators.silhouette import silhouette, silhouettes
from tillwise.operators.silhouette_bounds import silhouette_bounds
from tillwise.operators.welch import welch_ttest
from tillwise.plans.inputs import CLEAN_LINES_CTE, clean_lines
from tillwise.sources.tables import read_table

SILHOUETTE_SAMPLE = 2000


def saved_model(spark: SparkSession, tables_dir: str) -> SegmentModel:
    model = newest_model(read_table(spark, tables_dir, "segment_models"))
    if model is None:
        raise ValueError("no saved segmentation model")
    return model


def _rfm(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    return customer_rfm(clean_lines(spark, tables_dir), offset_days=1, keep_exact_monetary=exact)


def labelled_customers(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    rfm = _rfm(spark, tables_dir, exact)
    return label(rfm, saved_model(spark, tables_dir))


def label_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_customers(spark, tables_dir)


def segment_members(spark: SparkSession, tables_dir: str, segments: list[str] | None = None) -> DataFrame:
    return seg.segment_members(labelled_customers(spark, tables_dir), segments)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.cluster_summary(labelled_customers(spark, tables_dir, exact=True))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_distribution(labelled_customers(spark, tables_dir))


def segment_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return seg.segment_inertia(label(_rfm(spark, tables_dir), model), model)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    labelled = label(_rfm(spark, tables_dir), model)
    return labelled.filter(F.col("cluster").isNotNull()).select(
        F.col("customer_id").alias("point_id"), "cluster", *z_columns(model.scaler)
    )


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette: every pair of customers counts (quadratic; see silhouette_sampled)."""
    return silhouette(_points(spark, tables_dir))


def silhouette_sampled(spark: SparkSession, tables_dir: str, sample_size: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """Silhouette estimated from a hash sample of customers scored against all customers."""
    return silhouette(_points(spark, tables_dir), sample_size=sample_size)


def silhouette_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds that surely hold the exact silhouette, for customer bases too large to compare every pair."""
    points = _points(spark, tables_dir).withColumn("clusters", F.array("cluster"))
    return silhouette_bounds(points).drop("clustering")


def welch_ttest_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return welch_ttest(labelled_customers(spark, tables_dir), "segment", "monetary", "Occasional", "Regular")


def welch_ttest_recency_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = _rfm(spark, tables_dir).filter(F.col("recency").isNotNull())
    genders = latest_gender(read_table(spark, tables_dir, "customer_profiles"))
    joined = rfm.join(genders, "customer_id")
    return welch_ttest(joined, "gender", "recency", "Male", "Female")


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_monthly_revenue(clean_lines(spark, tables_dir), labelled_customers(spark, tables_dir))


def segment_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_top_products(clean_lines(spark, tables_dir), labelled_customers(spark, tables_dir))


def segment_gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    genders = latest_gender(read_table(spark, tables_dir, "customer_profiles"))
    return seg.segment_gender_mix(labelled_customers(spark, tables_dir), genders)


def rfm_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaler_stats(_rfm(spark, tables_dir))


def standardize_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = _rfm(spark, tables_dir)
    return standardize(rfm, fit_scaler(rfm))


def fit_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Four-cluster k-means on standardised RFM: centroids and member counts."""
    z = standardize_rfm(spark, tables_dir)
    fit = fit_kmeans(z, k=k, seed=seed)
    rows = [(c[0], c[1], c[2], c[3], fit.members.get(c[0], 0)) for c in fit.centroids]
    return spark.createDataFrame(
        rows, "cluster int, z_recency double, z_frequency double, z_monetary double, members bigint"
    )


def cluster_quality_sweep(
    spark: SparkSession, tables_dir: str, ks=range(2, 10), seed: int = 42, sample_size: int | None = None
) -> DataFrame:
    """Inertia and silhouette of k-means fits for each k (the elbow and silhouette charts).

    The exact silhouette lies within ``margin`` of the one given. The margin is 0, but for
    rounding, while the customers have few different values, and the work is linear in the
    customers. With ``sample_size``, that many customers are scored against all others
    instead, and the margin is null. All fits share one pass over the distances.
    """
    ks = sorted(ks)
    z = standardize_rfm(spark, tables_dir).checkpoint()
    fits = fit_sweep(z, ks, seed)
    clusters = [nearest_cluster([F.col(c) for c in Z_COLUMNS], fit.centroids) for fit in fits]
    points = z.select(F.col("customer_id").alias("point_id"), F.array(*clusters).alias("clusters"), *Z_COLUMNS)
    if sample_size is None:
        middle, margin = (F.col("low") + F.col("high")) / 2, (F.col("high") - F.col("low")) / 2
        scored = silhouette_bounds(points, len(ks)).select("clustering", middle.alias("silhouette"), "customers", margin.alias("margin"))
    else:
        scored = silhouettes(points, len(ks), sample_size).withColumn("margin", F.lit(None))
    scores = {r["clustering"]: (r["silhouette"], r["customers"], r["margin"]) for r in scored.collect()}
    rows = [(k, fit.inertia, *scores[i]) for i, (k, fit) in enumerate(zip(ks, fits))]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, customers bigint, margin double")


# Reference SQL for the reports under a saved model: the model arrays of the newest
# segment_models row are unnested, so cluster assignment is plain SQL.
_MODEL_CTE = f"""{CLEAN_LINES_CTE},
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM clean_lines),
rfm AS (
  SELECT customer_id,
         CAST((epoch_us((SELECT snapshot FROM snap)) - epoch_us(max(invoice_date))) // 86400000000 AS BIGINT) AS recency,
         count(DISTINCT invoice_no) AS frequency,
         CAST(sum(total_price) AS DOUBLE) AS monetary,
         sum(total_price) AS monetary_exact
  FROM clean_lines GROUP BY customer_id
),
model AS (SELECT * FROM segment_models ORDER BY saved_at DESC, model_id DESC LIMIT 1),
scal AS (SELECT s.feature, s.mean, s.scale FROM (SELECT unnest(scaler) AS s FROM model)),
cent AS (SELECT c.cluster AS cid, c.z_recency AS cr, c.z_frequency AS cf, c.z_monetary AS cm
         FROM (SELECT unnest(centroids) AS c FROM model)),
z AS (
  SELECT r.*,
         (r.recency - (SELECT mean FROM scal WHERE feature = 'recency')) / (SELECT scale FROM scal WHERE feature = 'recency') AS z_recency,
         (r.frequency - (SELECT mean FROM scal WHERE feature = 'frequency')) / (SELECT scale FROM scal WHERE feature = 'frequency') AS z_frequency,
         (r.monetary - (SELECT mean FROM scal WHERE feature = 'monetary')) / (SELECT scale FROM scal WHERE feature = 'monetary') AS z_monetary
  FROM rfm r
),
assigned AS (
  SELECT z.*, (SELECT cid FROM cent
               ORDER BY (z.z_recency - cr) * (z.z_recency - cr) + (z.z_frequency - cf) * (z.z_frequency - cf)
                        + (z.z_monetary - cm) * (z.z_monetary - cm), cid LIMIT 1) AS a_cluster
  FROM z
),
labelled AS (
  SELECT customer_id, recency, frequency, monetary, monetary_exact, z_recency, z_frequency, z_monetary,
         CASE WHEN recency IS NULL THEN NULL ELSE CAST(a_cluster AS INTEGER) END AS cluster,
         CASE WHEN recency IS NULL THEN NULL
              ELSE CASE a_cluster WHEN 0 THEN 'Occasional' WHEN 1 THEN 'High-Value'
                                  WHEN 2 THEN 'Regular' WHEN 3 THEN 'At-Risk' END END AS segment
  FROM assigned
)"""

LABEL_SEGMENTS_SQL = f"""WITH {_MODEL_CTE}
SELECT customer_id, recency, frequency, monetary, cluster, segment FROM labelled
"""
SEGMENT_MEMBERS_SQL = f"""WITH {_MODEL_CTE}
SELECT segment, customer_id, recency, frequency, monetary FROM labelled WHERE segment IS NOT NULL
"""
CLUSTER_SUMMARY_SQL = f"""WITH {_MODEL_CTE}
SELECT cluster,
       CAST(round_even(CAST(sum(recency) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS recency,
       CAST(round_even(CAST(sum(frequency) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS frequency,
       CAST(round_even(CAST(sum(monetary_exact) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS monetary,
       count(*) AS customers
FROM labelled WHERE cluster IS NOT NULL GROUP BY cluster
"""
SEGMENT_DISTRIBUTION_SQL = f"""WITH {_MODEL_CTE}
SELECT segment, count(*) AS customers,
       CAST(round_even(CAST(count(*) AS DECIMAL(38, 10)) * 100 / (SELECT count(*) FROM labelled WHERE segment IS NOT NULL), 1) AS DOUBLE) AS percent
FROM labelled WHERE segment IS NOT NULL GROUP BY segment ORDER BY customers DESC, segment
"""
SEGMENT_INERTIA_SQL = f"""WITH {_MODEL_CTE}
SELECT sum((z_recency - cr) * (z_recency - cr) + (z_frequency - cf) * (z_frequency - cf)
           + (z_monetary - cm) * (z_monetary - cm)) AS inertia, count(*) AS customers
FROM labelled JOIN cent ON cid = cluster
"""
SEGMENT_MONTHLY_REVENUE_SQL = f"""WITH {_MODEL_CTE}
SELECT strftime(l.invoice_date, '%Y-%m') AS month, s.segment,
       CAST(sum(l.total_price) AS DOUBLE) AS revenue, count(DISTINCT l.customer_id) AS customers
FROM clean_lines l JOIN labelled s ON l.customer_id = s.customer_id
WHERE l.invoice_date IS NOT NULL AND s.segment IS NOT NULL
GROUP BY ALL
"""
SEGMENT_TOP_PRODUCTS_SQL = f"""WITH {_MODEL_CTE},
totals AS (
  SELECT s.segment, l.description, CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM clean_lines l JOIN labelled s ON l.customer_id = s.customer_id
  WHERE l.description IS NOT NULL AND s.segment IS NOT NULL GROUP BY ALL
)
SELECT segment, rank, description, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY quantity DESC, description) AS INTEGER) AS rank
  FROM totals) WHERE rank <= 10
"""
_GENDER_CTE = """genders AS (
  SELECT customer_id, CASE WHEN count(gender) = count(*) AND count(DISTINCT gender) = 1 THEN min(gender) END AS gender
  FROM (SELECT DISTINCT * FROM customer_profiles) p
  WHERE updated_at = (SELECT max(updated_at) FROM customer_profiles q WHERE q.customer_id = p.customer_id)
  GROUP BY customer_id
)"""
SEGMENT_GENDER_MIX_SQL = f"""WITH {_MODEL_CTE}, {_GENDER_CTE}
SELECT s.segment, g.gender, count(*) AS customers
FROM labelled s LEFT JOIN genders g ON s.customer_id = g.customer_id
WHERE s.segment IS NOT NULL GROUP BY ALL
"""


def _welch_sql(source: str, group: str, value: str, a: str, b: str) -> str:
    return f"""stats AS (
  SELECT count({value}) FILTER (WHERE {group} = '{a}') AS n_a, count({value}) FILTER (WHERE {group} = '{b}') AS n_b,
         avg({value}) FILTER (WHERE {group} = '{a}') AS m_a, avg({value}) FILTER (WHERE {group} = '{b}') AS m_b,
         var_samp({value}) FILTER (WHERE {group} = '{a}') AS s_a, var_samp({value}) FILTER (WHERE {group} = '{b}') AS s_b
  FROM {source}
),
ok AS (SELECT *, s_a / n_a AS va, s_b / n_b AS vb, n_a >= 2 AND n_b >= 2 AND (s_a > 0 OR s_b > 0) AS valid FROM stats)
SELECT n_a, n_b,
       CASE WHEN valid THEN (m_a - m_b) / sqrt(va + vb) END AS t,
       CASE WHEN valid THEN (va + vb) * (va + vb) / (va * va / (n_a - 1) + vb * vb / (n_b - 1)) END AS dof
FROM ok"""


# t and dof only: the p-value needs the incomplete beta function, which DuckDB lacks.
WELCH_TTEST_SPEND_SQL = f"""WITH {_MODEL_CTE},
{_welch_sql("labelled", "segment", "monetary", "Occasional", "Regular")}
"""
WELCH_TTEST_RECENCY_GENDER_SQL = f"""WITH {_MODEL_CTE}, {_GENDER_CTE},
joined AS (SELECT r.recency, g.gender FROM rfm r JOIN genders g ON r.customer_id = g.customer_id WHERE r.recency IS NOT NULL),
{_welch_sql("joined", "gender", "recency", "Male", "Female")}
"""
RFM_SCALER_STATS_SQL = f"""WITH {_MODEL_CTE},
dated AS (SELECT * FROM rfm WHERE recency IS NOT NULL)
SELECT feature, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale, customers FROM (
  SELECT 'recency' AS feature, avg(recency) AS mean, stddev_pop(recency) AS sd, count(*) AS customers FROM dated
  UNION ALL SELECT 'frequency', avg(frequency), stddev_pop(frequency), count(*) FROM dated
  UNION ALL SELECT 'monetary', avg(monetary), stddev_pop(monetary), count(*) FROM dated)
"""
STANDARDIZE_RFM_SQL = f"""WITH {_MODEL_CTE},
dated AS (SELECT * FROM rfm WHERE recency IS NOT NULL),
st AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
              avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM dated)
SELECT customer_id,
       (recency - mr) / CASE WHEN sr = 0 THEN 1.0 ELSE sr END AS z_recency,
       (frequency - mf) / CASE WHEN sf = 0 THEN 1.0 ELSE sf END AS z_frequency,
       (monetary - mm) / CASE WHEN sm = 0 THEN 1.0 ELSE sm END AS z_monetary
FROM dated, st
"""

# Exact silhouette in SQL over every pair of assigned customers (quadratic; a test oracle).
SILHOUETTE_SCORE_SQL = f"""WITH {_MODEL_CTE},
pts AS (SELECT customer_id AS id, cluster, z_recency AS x, z_frequency AS y, z_monetary AS w
        FROM labelled WHERE cluster IS NOT NULL),
sums AS (
  SELECT a.id, a.cluster AS own, b.cluster AS other_cluster,
         sum(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.w - b.w) * (a.w - b.w))) AS d,
         count(*) AS n
  FROM pts a JOIN pts b ON true GROUP BY ALL
),
per_point AS (
  SELECT id,
         max(CASE WHEN other_cluster = own THEN d END) AS own_sum,
         max(CASE WHEN other_cluster = own THEN n END) AS own_n,
         min(CASE WHEN other_cluster <> own THEN d / n END) AS b
  FROM sums GROUP BY id
),
s AS (
  SELECT CASE WHEN own_n <= 1 OR b IS NULL OR greatest(own_sum / (own_n - 1), b) = 0 THEN 0.0
              ELSE (b - own_sum / (own_n - 1)) / greatest(own_sum / (own_n - 1), b) END AS s
  FROM per_point
),
shape AS (SELECT count(*) AS n, count(DISTINCT cluster) AS k FROM pts)
SELECT CASE WHEN k >= 2 AND k <= n - 1 THEN (SELECT avg(s) FROM s) END AS silhouette,
       n AS customers, CAST(k AS INTEGER) AS clusters
FROM shape
"""
# The sampled silhouette scores every point while the customers fit in the sample.
SILHOUETTE_SAMPLED_SQL = SILHOUETTE_SCORE_SQL
