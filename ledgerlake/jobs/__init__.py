"""Runnable jobs: each takes ``(spark, raw_dir)`` and returns a DataFrame plan over the raw tables.

``raw_dir`` is a folder holding one parquet table per raw delivery (``bank_customers.parquet`` and
so on). Every job composes the shared plans of :class:`ledgerlake.plans.lake.BankLake`.
"""
