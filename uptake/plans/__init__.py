"""Batch jobs and reports on the subscriber tables. Each takes ``(spark, data_dir)``."""
