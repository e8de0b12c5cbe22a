"""Declared table contracts checked before a table is written."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the checked customer table, in order, with their Spark types.
SILVER_CUSTOMERS = [
    ("customer_id", "string"), ("document_number", "string"), ("document_type", "string"),
    ("first_name", "string"), ("last_name", "string"), ("date_of_birth", "date"), ("gender", "string"),
    ("email", "string"), ("mobile_phone", "string"), ("landline_phone", "string"), ("address", "string"),
    ("city", "string"), ("state", "string"), ("country_iso2", "string"), ("postal_code", "string"),
    ("detected_accent", "string"), ("segment", "string"), ("credit_score", "int"),
    ("estimated_monthly_income", "decimal(12,2)"), ("occupation", "string"), ("marital_status", "string"),
    ("education_level", "string"), ("registration_date", "timestamp_ntz"), ("registration_branch_id", "string"),
    ("customer_status", "string"), ("last_updated", "timestamp_ntz"), ("accepts_marketing", "boolean"),
    ("branch_link_valid", "boolean"), ("is_last_updated_future", "boolean"), ("is_missing_credit_score", "boolean"),
    ("is_missing_income", "boolean"), ("is_missing_accent", "boolean"), ("is_missing_email", "boolean"),
    ("is_missing_mobile_phone", "boolean"), ("_batch_id", "string"), ("_source_file", "string"),
    ("_ingested_at", "timestamp_ntz"), ("quarantine_reason", "string"),
]
SILVER_CUSTOMERS_NOT_NULL = ("customer_id",)


class ContractViolation(Exception):
    """Raised instead of writing a table that breaks its declared contract."""


@dataclass(frozen=True)
class EntitySpec:
    """What an entity table must hold: required columns (present and never NULL) and value domains."""

    entity: str
    required: tuple[str, ...]
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)


def validate(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """(entity, problem, column_name, value, n): absent required columns, NULLs in required columns, out-of-domain values.

    Column presence is read from the schema; the NULL and domain counts come from one aggregate
    pass over the table whatever the number of columns. An empty result means the table conforms.
    """
    spark = df.sparkSession
    schema = "entity string, problem string, column_name string, value string, n bigint"
    present = set(df.columns)
    absent = [(spec.entity, "absent_required_column", col, None, None) for col in spec.required if col not in present]
    parts = [spark.createDataFrame(absent, schema)]
    required = [col for col in spec.required if col in present]
    if required:
        nulls = df.agg(*[F.count_if(F.col(col).isNull()).alias(col) for col in required])
        parts.append(nulls.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("n")) for col in required])).alias("p"))
            .where(F.col("p.n") > 0)
            .select(F.lit(spec.entity).alias("entity"), F.lit("null_in_required_column").alias("problem"),
                    "p.column_name", F.lit(None).cast("string").alias("value"), "p.n"))
    domains = {col: vals for col, vals in spec.domains.items() if col in present}
    if domains:
        flagged = [F.when(F.col(col).isNotNull() & ~F.col(col).isin(*vals),
                          F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")))
                   for col, vals in domains.items()]
        bad = df.select(F.explode(F.array(*flagged)).alias("v")).where(F.col("v").isNotNull())
        parts.append(bad.groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(spec.entity).alias("entity"), F.lit("value_outside_domain").alias("problem"), "column_name",
            "value", "n"))
    return reduce(lambda a, b: a.unionByName(b), parts)
