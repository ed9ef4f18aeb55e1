"""Runnable jobs: functions of ``(spark, data_dir)`` that read the store's tables and return a DataFrame."""
