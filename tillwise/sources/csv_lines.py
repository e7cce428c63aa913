"""Invoice lines from a headed CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schemas import CSV_INVOICE_LINES, RAW_INVOICE_LINES

# Header names of the shop export, in the order of our columns.
CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)


def read_transactions(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a headed CSV of invoice lines into the raw invoice line schema.

    Everything is read as text with doubled-quote escaping and no whitespace trimming,
    then cast by name; text that is not a number gives null instead of failing.
    Headers may be the shop export's names or ours. Quoted line breaks belong to their
    field, so Spark reads each file as a whole; export large tables as many files.
    """
    df = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    rename = dict(zip(CSV_HEADER, CSV_INVOICE_LINES.fieldNames()))
    df = df.select([F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    cols = []
    for field in RAW_INVOICE_LINES.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(cols)
