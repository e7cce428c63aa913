"""A per-customer RFM table kept current by merging batches of invoice lines.

Each applied batch leaves three things in the store folder, all keyed by its batch id:

* ``invoices/batch=<id>``: the (customer, invoice) pairs first seen in that batch;
* ``customers/batch=<id>``: per customer, the batch's latest sale time, exact spend
  and number of newly seen invoices (the batch's delta to the customer table);
* ``ledger/batch=<id>``: the commit record, written last (complete once its job
  has written Spark's _SUCCESS marker).

Only committed batches count. Re-running a batch id that is already in the ledger
does nothing; re-running one that failed half way overwrites its own partitions with
the same content. So a batch is applied exactly once, whatever fails, and batches
may come in any order (one merge at a time). The customer table is the fold of the
committed deltas by customer_id, a partial-then-final aggregation. Invoice pairs are
partitioned by a hash bucket of the customer, so a batch's anti-join against the
pairs seen before can skip buckets it does not touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.rfm import add_days, ntz_literal, whole_days_between
from tillwise.session import is_complete_table, list_dir, path_exists

INVOICES_BUCKETED = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
DELTAS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("last_purchase", T.TimestampNTZType()),
        T.StructField("monetary_exact", T.DecimalType(38, 4)),
        T.StructField("new_invoices", T.LongType()),
    ]
)
LEDGER = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("applied_at", T.TimestampType())])


BUCKETS = 64


def _committed_ids(spark: SparkSession, store: str) -> list[str]:
    ids = []
    for name in list_dir(spark, f"{store}/ledger"):
        if name.startswith("batch=") and is_complete_table(spark, f"{store}/ledger/{name}"):
            ids.append(name[len("batch="):])
    return sorted(ids)


def _committed(spark: SparkSession, store: str, part: str, schema: T.StructType, ids: list[str]) -> DataFrame:
    """Rows of committed batches; partition pruning on ``batch`` skips the others."""
    folder = f"{store}/{part}"
    if not ids or not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    rows = spark.read.schema(with_batch).parquet(folder).filter(F.col("batch").isin(*ids))
    return rows.drop("batch")


def applied_batches(spark: SparkSession, store: str) -> list[str]:
    return _committed_ids(spark, store)


def merge_batch(spark: SparkSession, store: str, lines: DataFrame, batch_id: str) -> bool:
    """Merge one batch of cleaned lines into the store; False when it was already applied.

    New customers appear, existing ones get the later last purchase, the added spend and
    the invoices they had not been seen with before.
    """
    batch_id = str(batch_id)
    committed = _committed_ids(spark, store)
    if batch_id in committed:
        return False
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")
    pairs = (
        lines.filter(F.col("invoice_no").isNotNull())
        .select("customer_id", "invoice_no")
        .distinct()
        .withColumn("bucket", bucket)
    )
    # Only the buckets this batch touches can hold its pairs (at most BUCKETS values).
    touched = [r["bucket"] for r in pairs.select("bucket").distinct().collect()]
    seen = _committed(spark, store, "invoices", INVOICES_BUCKETED, committed).filter(F.col("bucket").isin(touched))
    new_pairs = pairs.join(seen, ["bucket", "customer_id", "invoice_no"], "left_anti")
    new_pairs.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/invoices/batch={batch_id}")
    fresh = (
        spark.read.schema(INVOICES_BUCKETED)
        .option("basePath", f"{store}/invoices/batch={batch_id}")
        .parquet(f"{store}/invoices/batch={batch_id}")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("new_invoices"))
    )
    sums = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").cast("decimal(38,4)").alias("monetary_exact"),
    )
    deltas = sums.join(fresh, "customer_id", "left").select(
        "customer_id",
        "last_purchase",
        "monetary_exact",
        F.coalesce(F.col("new_invoices"), F.lit(0)).cast("bigint").alias("new_invoices"),
    )
    deltas.write.mode("overwrite").parquet(f"{store}/customers/batch={batch_id}")
    record = spark.createDataFrame([(batch_id, dt.datetime.now(dt.timezone.utc))], LEDGER).coalesce(1)
    record.write.mode("overwrite").parquet(f"{store}/ledger/batch={batch_id}")
    return True


def customer_table(spark: SparkSession, store: str) -> DataFrame:
    """The current customer table: last purchase, exact spend and distinct invoices."""
    deltas = _committed(spark, store, "customers", DELTAS, _committed_ids(spark, store))
    return deltas.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("monetary_exact").cast("decimal(38,4)").alias("monetary_exact"),
        F.sum("new_invoices").cast("bigint").alias("frequency"),
    )


def customer_rfm(spark: SparkSession, store: str, offset_days: int = 1) -> DataFrame:
    """RFM from the customer table, with the snapshot from all merged lines: the latest
    purchase over all customers plus ``offset_days``."""
    table = customer_table(spark, store)
    latest = table.agg(F.max("last_purchase").alias("latest")).first()["latest"]
    snapshot = add_days(ntz_literal(latest), offset_days)
    return table.select(
        "customer_id",
        whole_days_between(F.col("last_purchase"), snapshot).alias("recency"),
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
    )


def merge_invoice_batch(spark: SparkSession, store: str, raw_batch: DataFrame, batch_id: str) -> bool:
    """Type and clean one batch of raw invoice lines, then merge it (see ``merge_batch``)."""
    from tillwise.operators.cleaning import clean_transactions
    from tillwise.sources.typed_lines import type_invoice_lines

    return merge_batch(spark, store, clean_transactions(type_invoice_lines(raw_batch)), batch_id)
