"""Read the input tables of a tables folder with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame, with the declared schema of that table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table as a stream of appended files.

    Everything named ``<name>*.parquet`` in ``tables_dir`` is picked up as it appears,
    single files as well as folders of part files, however old its modification time.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
