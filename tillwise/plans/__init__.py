"""Runnable jobs and reports: each reads the input tables of a tables folder and
returns a DataFrame, composing the operators. Functions take ``(spark, tables_dir)``."""
