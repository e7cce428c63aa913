"""The exploration notebook end to end, as one batch job.

Profiles the typed lines, cleans them, computes the sales aggregates and RFM, sweeps
k for k-means, fits four segments and names them, computes both item similarities,
runs the two t-tests, and saves the model and the labelled export. Every step's
output is written under one output folder; the job returns one row per step with
the table it wrote and its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling, sales
from tillwise.operators.cleaning import cancelled_lines
from tillwise.operators.profiles import latest_gender
from tillwise.operators.rfm import customer_rfm
from tillwise.operators.segmentation import NOTEBOOK_SEGMENT_NAMES, label_segments
from tillwise.operators.similarity import interactions, item_similarity
from tillwise.operators.welch import welch_ttest
from tillwise.plans.profiling_reports import PREVIEW_ORDER
from tillwise.plans.inputs import clean_lines, typed_lines
from tillwise.plans.model_jobs import fit_segment_model
from tillwise.plans.segment_reports import cluster_quality_sweep
from tillwise.session import job_dir
from tillwise.sources.model_store import save_model_tables
from tillwise.sources.segment_export import write_segments
from tillwise.sources.tables import read_table


def notebook_exploration_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or job_dir(spark, "notebook_exploration_run")
    typed = typed_lines(spark, tables_dir)
    lines = clean_lines(spark, tables_dir)
    steps: list[tuple[str, str, int]] = []

    def keep(step: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{step}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        steps.append((step, path, written.count()))
        return written

    keep("preview", profiling.preview(typed, PREVIEW_ORDER, 5))
    keep("overview", profiling.table_overview(typed))
    keep("describe", profiling.describe_columns(typed))
    keep("missing_values", profiling.missing_values(typed))
    keep("duplicates", profiling.duplicate_count(typed))
    keep("cancelled_lines", cancelled_lines(typed))
    keep("cleaning_audit", profiling.cleaning_audit(typed))
    keep("date_range", profiling.date_range(lines))
    keep("country_sales", sales.country_sales(lines))
    keep("top_products", sales.top_products(lines))
    keep("monthly_sales", sales.monthly_sales(lines))
    keep("transaction_values", sales.transaction_values(lines))
    keep("customer_values", sales.customer_values(lines))
    rfm = keep("rfm", customer_rfm(lines, offset_days=1))
    keep("cluster_quality", cluster_quality_sweep(spark, tables_dir))
    model = fit_segment_model(rfm, recency_offset=1)
    save_model_tables(spark, model, f"{out}/model")
    labelled = keep("segments", label_segments(rfm, model, NOTEBOOK_SEGMENT_NAMES))
    write_segments(labelled, f"{out}/segments_csv")
    keep("item_similarity_stock_code", item_similarity(interactions(lines, "stock_code", "mean")))
    keep("item_similarity_description", item_similarity(interactions(lines, "description", "sum")))
    keep("ttest_spend", welch_ttest(labelled, "segment", "monetary", "Occasional", "Regular"))
    genders = latest_gender(read_table(spark, tables_dir, "customer_profiles"))
    keep("ttest_recency_gender", welch_ttest(rfm.join(genders, "customer_id"), "gender", "recency", "Male", "Female"))
    return spark.createDataFrame(steps, "step string, output string, rows bigint")
