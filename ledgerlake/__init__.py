"""ledgerlake: governed bronze/silver/gold tables for bank customer-service data, built on Spark.

Raw deliveries (all-string CSV copies with lineage) become typed, deduplicated silver tables with
quarantine reasons; these feed a canonical case model, per-customer read models, masked and
pseudonymised copies, analytical marts, data-quality checks and immutable releases.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
