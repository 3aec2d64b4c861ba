"""Batch jobs, grouped by domain. Each job is a function of ``(spark, data_dir)`` that returns a DataFrame."""
