"""Erasing customers; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.jobs.erasure import closed_customers, customer_erasure
from ledgerlake.plans import erasure as E

LISTED = [("C1",), ("C2",)]


def tables(spark):
    def of(schema, *rows):
        return spark.createDataFrame(list(rows), f"{schema}, _source_file string")

    named = {name: of("row_id string, customer_id string", ("a", "C1", "f"), ("b", " C2 ", "f"), ("c", "c1", "f"), ("d", None, "f"), ("d", None, "f"), ("e", " ", "f"))
             for name in E.CUSTOMER_TABLES}
    contacts = "row_id string, customer_id string, interaction_id string"
    return named | {
        "contact_interactions": of("interaction_id string, customer_id string", ("i1", "C1", "f"), ("i2", "C3", "f"), (" ", "C1", "f"), (None, "C2", "f")),
        "call_transcripts": of(contacts, ("a", None, " i1", "f"), ("b", None, "i2", "f"), ("c", "C3", "i1", "f"), ("d", "C3", None, "f"), ("e", "C3", "", "f")),
        "satisfaction_surveys": of(contacts, ("a", "C2", "i2", "f"), ("b", "C3", "i1", "f"), ("c", "C3", "I1", "f")),
        "app_events": of("event_id string, customer_id string, session_id string",
                         ("a", "C1", "own", "f"), ("b", None, "own", "f"), ("c", "", " own", "f"), ("d", "C2", "own", "f"),
                         ("e", "C1", "mixed", "f"), ("f", "C3", "mixed", "f"), ("g", None, "mixed", "f"),
                         ("h", None, "unknown", "f"), ("i", None, None, "f"), ("j", "C1", None, "f"), ("k", "C3", "own two", "f")),
        "bank_complaints": of("complaint_id string, customer_id string", ("k1", "C1", "f"), ("k2", "C3", "f"), (None, "C1", "f")),
        "sample_cases": of("case_id string, complaint_id string", ("s1", "k1", "f"), ("s2", "k2", "f"), ("s3", None, "f")),
        "sample_records": of("record_type string, turns struct<turn_id:string,case_id:string>, calls struct<call_id:string,case_id:string>, specs struct<spec_id:string>",
                             ("turns", ("t1", "s1"), None, None, "f"), ("calls", None, ("p1", "s1"), None, "f"), ("turns", ("t2", "s2"), None, None, "f"),
                             ("turns", ("t3", None), None, None, "f"), ("specs", None, None, ("s1",), "f")),
        "review_notes": of("record_type string, labels struct<case_id:string>", ("labels", ("s1",), "f"), ("labels", ("s3",), "f")),
    }


def test_rows_that_reach_a_customer_through_another_id_go_too(spark):
    listed = spark.createDataFrame(LISTED, "id string")
    kept = E.erase(tables(spark), listed)

    def left(name):
        return sorted(str(r[0]) for r in kept[name].collect())

    assert left("bank_products") == ["c", "d", "d", "e"]
    assert left("contact_interactions") == ["i2"]
    assert left("call_transcripts") == ["b", "d", "e"]
    assert left("satisfaction_surveys") == ["c"]
    assert left("app_events") == ["f", "g", "h", "i", "k"]
    assert left("sample_cases") == ["s2", "s3"]
    assert sorted(str(r["turns"] and r["turns"]["turn_id"]) for r in kept["sample_records"].collect()) == ["None", "t2", "t3"]
    assert kept["review_notes"].select("labels.case_id").first()[0] == "s3"
    assert all(kept[name].schema == df.schema for name, df in tables(spark).items())


def test_an_empty_list_erases_nothing(spark):
    given = tables(spark)
    for name, kept in E.erase(given, spark.createDataFrame([], "id string")).items():
        assert kept.count() == given[name].count(), name


def test_a_second_run_removes_nothing(spark, tiny_dir, scratch_dir):
    gone = closed_customers(spark, tiny_dir)
    first = {r["table_name"]: r for r in customer_erasure(spark, tiny_dir, gone, f"{scratch_dir}/first").collect()}
    assert len(first) == 12 and first["bank_customers"]["rows_removed"] > 0
    assert all(r["rows_removed"] + r["rows_kept"] == r["rows_before"] and r["rows_removed"] >= 0 for r in first.values())
    second = customer_erasure(spark, f"{scratch_dir}/first", gone, f"{scratch_dir}/second")
    assert second.agg(F.sum("rows_removed")).first()[0] == 0
