"""Erasing customers: which rows of each raw table go when a customer asks to be forgotten.

Most rows name their customer. Some reach a customer only through another id: a survey through its
interaction, an event before login through its session, a sampled dispute through its complaint, and the
records of that dispute through its case. Ids are compared without surrounding spaces; a missing or blank
id matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

c = F.col

CUSTOMER_TABLES = ("bank_customers", "bank_products", "bank_transactions", "bank_complaints", "contact_interactions",
                   "call_transcripts", "satisfaction_surveys", "campaign_sends", "app_events")
CONTACT_TABLES = ("call_transcripts", "satisfaction_surveys")
RECORD_TABLES = ("sample_records", "review_notes")


def usable_id(value: Column) -> Column:
    """The id without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


def id_list(rows: DataFrame, column: str) -> DataFrame:
    """The usable ids in a column as ``id``; ids may repeat."""
    return rows.select(usable_id(c(column)).alias("id")).where("id is not null")


def without(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among ``ids``.

    Rows without a key stay. In a shuffle they would all meet in one task, so each gets a key of its own that
    starts with a space, which no usable id does.
    """
    own = F.concat(F.lit(" "), F.xxhash64(*[name for name in rows.columns if name.startswith("_")], rows.columns[0]).cast("string"))
    return rows.withColumn("_erasure_key", F.coalesce(usable_id(key), own)).join(
        ids.select(c("id").alias("_erasure_key")), "_erasure_key", "left_anti").select(*rows.columns)


def named_rows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows whose customer is listed."""
    return rows.join(listed, usable_id(c("customer_id")) == c("id"), "left_semi")


def sessions_of_listed_only(events: DataFrame, listed: DataFrame) -> DataFrame:
    """Sessions (``id``) in which listed customers occur and no others; ``listed`` holds each id once."""
    known = events.select(usable_id(c("session_id")).alias("session"), usable_id(c("customer_id")).alias("customer")).where(
        "session is not null and customer is not null")
    marked = known.join(listed.select(c("id").alias("customer"), F.lit(True).alias("listed")), "customer", "left")
    return marked.groupBy(c("session").alias("id")).agg(F.bool_and(F.coalesce("listed", F.lit(False))).alias("only")).where("only").select("id")


def record_case(records: DataFrame) -> Column:
    """The case of a record, whichever of the typed structs holds it; NULL for records without a case."""
    return F.coalesce(*[c(f"{f.name}.case_id") for f in records.schema.fields
                        if isinstance(f.dataType, StructType) and "case_id" in f.dataType.fieldNames()])


def erase(tables: dict[str, DataFrame], listed: DataFrame) -> dict[str, DataFrame]:
    """Every table without the rows of the ``listed`` customers (``id``, each once); other rows stay as they are."""
    kept = {name: without(tables[name], c("customer_id"), listed) for name in CUSTOMER_TABLES}
    contacts = id_list(named_rows(tables["contact_interactions"], listed), "interaction_id")
    for name in CONTACT_TABLES:
        kept[name] = without(kept[name], c("interaction_id"), contacts)
    before_login = F.when(usable_id(c("customer_id")).isNull(), c("session_id"))
    kept["app_events"] = without(kept["app_events"], before_login, sessions_of_listed_only(tables["app_events"], listed))

    complaints = id_list(named_rows(tables["bank_complaints"], listed), "complaint_id")
    disputes = tables["sample_cases"]
    kept["sample_cases"] = without(disputes, c("complaint_id"), complaints)
    cases = id_list(disputes.join(complaints, usable_id(c("complaint_id")) == c("id"), "left_semi"), "case_id")
    for name in RECORD_TABLES:
        kept[name] = without(tables[name], record_case(tables[name]), cases)
    return kept
