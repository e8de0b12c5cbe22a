"""Silver typing, deduplication and quarantine on small built raw rows, plus laws at sf0.01."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import silver as S
from ledgerlake.plans.lake import BankLake
from tests.rawrows import raw_frame


@pytest.fixture(scope="module")
def customers_template(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "bank_customers.parquet")).limit(0)


def _cust(**kw):
    base = {
        "customer_id": "CU1", "document_type": "CC", "country": "Colombia", "date_of_birth": "1985-07-09",
        "credit_score": "700", "last_updated": "2025-01-01 00:00:00", "registration_branch_id": "BR001",
        "email": "made.up@example.test", "mobile_phone": "3000000", "detected_accent": "paisa",
        "estimated_monthly_income": "1000.00",
    }
    base.update(kw)
    return base


def test_customers_keep_latest_version_and_type(spark, customers_template):
    later = dt.datetime(2026, 1, 2)
    rows = [
        _cust(credit_score="600", last_updated="2025-01-01 00:00:00"),
        _cust(credit_score="700.0", last_updated="2025/02/01 00:00:00"),
        _cust(credit_score="650", last_updated=None, _ingested_at=later),
        _cust(customer_id="CU2", country="México", document_type="Pasaporte", credit_score="1e2"),
        _cust(customer_id=" CU3", country="Narnia"),
        _cust(customer_id=None, country="Argentina"),
        _cust(customer_id="", country="Argentina"),
    ]
    out = {r["customer_id"]: r for r in S.check_customers(raw_frame(spark, customers_template, rows)).collect()}
    assert out["CU1"]["credit_score"] == 700
    assert out["CU1"]["last_updated"] == dt.datetime(2025, 2, 1)
    assert out["CU1"]["quarantine_reason"] is None
    assert out["CU2"]["country_iso2"] == "MX" and out["CU2"]["document_type"] == "passport"
    assert out["CU2"]["quarantine_reason"] == "credit_score_out_of_range"
    assert out["CU3"]["quarantine_reason"] == "unknown_country"
    # NULL and blank raw keys are two raw groups; both become NULL keys and are quarantined
    assert out[None]["quarantine_reason"] == "null_primary_key"


def test_customers_flags(spark, customers_template):
    rows = [
        _cust(customer_id="A", email="", mobile_phone=None, detected_accent="", last_updated="2030-01-01 00:00:00"),
        _cust(customer_id="B", registration_branch_id="BR061", date_of_birth="1899-12-31"),
    ]
    out = {r["customer_id"]: r for r in S.check_customers(raw_frame(spark, customers_template, rows)).collect()}
    a, b = out["A"], out["B"]
    assert a["is_missing_email"] and a["is_missing_mobile_phone"] and a["is_missing_accent"]
    assert a["detected_accent"] is None and a["is_last_updated_future"]
    assert a["branch_link_valid"] and not b["branch_link_valid"]
    assert b["quarantine_reason"] == "invalid_date_of_birth"


def test_checked_tables_split_into_valid_and_quarantined(spark, small_dir):
    lake = BankLake(spark, small_dir)
    for name, checked in lake.checked_tables().items():
        total = checked.count()
        good = checked.where(F.col("quarantine_reason").isNull()).count()
        assert 0 < good <= total, name


def test_exchange_rates_positive_and_dated(spark, small_dir):
    rates = BankLake(spark, small_dir).exchange_rates
    bad = rates.where((F.col("exchange_rate") <= 0) | F.col("exchange_rate").isNull() | F.col("rate_date").isNull())
    assert bad.count() == 0


def test_session_backfill_fills_only_from_single_customer_sessions(spark, small_dir):
    lake = BankLake(spark, small_dir)
    ev = lake.digital_events
    assert ev.count() == lake.digital_events_valid.count()
    sess = lake.digital_sessions
    assert sess.select("session_id").distinct().count() == sess.count()
    assert sess.where("n_distinct_customers > 1 and session_customer_id is not null").count() == 0
    derived = ev.where(F.col("customer_id_source") == "derived_from_session")
    assert derived.where(F.col("customer_id").isNotNull() | F.col("customer_id_resolved").isNull()).count() == 0
    assert ev.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != F.col("customer_id_resolved"))).count() == 0


def test_approximate_daily_mart_stays_within_its_bound(spark, small_dir):
    from pyspark.sql import functions as F

    from ledgerlake.jobs import marts

    keys = ["event_day", "channel", "event_category", "event_type"]
    exact = marts.digital_events_daily(spark, small_dir).alias("e")
    approx = marts.digital_events_daily_approx(spark, small_dir).alias("a")
    j = exact.join(approx, keys, "full")
    assert j.where(F.col("e.events").isNull() | F.col("a.events").isNull()).count() == 0
    for m in ("sessions", "identified_customers"):
        gap = F.abs(F.col(f"a.{m}") - F.col(f"e.{m}"))
        r = j.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if((F.col(f"e.{m}") < 100) & (gap > 1)).alias("small_off"),
                  F.count_if(gap > F.greatest(F.lit(1.0), 0.05 * F.col(f"e.{m}"))).alias("far"),
                  F.count_if(F.col(f"a.{m}") < 0).alias("negative")).first()
        assert r["small_off"] == 0 and r["negative"] == 0 and r["far"] <= 0.05 * r["n"]
    exact_cols = ["events", "anonymous_events", "events_with_derived_customer", "event_value", "avg_duration_seconds"]
    assert j.where(" or ".join(f"not (e.{x} <=> a.{x})" for x in exact_cols)).count() == 0


def test_shared_value_flag_counts_nulls_as_one_group(spark):
    from ledgerlake.operators.dedup import shared_value_flag

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b"), (6, " a"), (7, "c"), (7, "c")],
                               "id int, v string")
    got = sorted((r["id"], r["f"]) for r in shared_value_flag(df, "v", "f").collect())
    assert got == [(1, True), (2, True), (3, True), (4, True), (5, False), (6, False), (7, True), (7, True)]
    single_null = spark.createDataFrame([(1, None), (2, "x")], "id int, v string")
    assert [r["f"] for r in shared_value_flag(single_null, "v", "f").orderBy("id").collect()] == [False, False]


def test_complaint_sla_monthly_matches_brute_force(spark, small_dir):
    import math

    from pyspark.sql import functions as F

    from ledgerlake.jobs import marts
    from ledgerlake.jobs.lakes import lake

    rows = lake(spark, small_dir).complaints.select(
        F.date_trunc("month", "creation_date").cast("date").alias("month"), "category", "priority", "sla_breached",
        "creation_date", "resolution_date").collect()
    groups: dict = {}
    for r in rows:
        g = groups.setdefault((r["month"], r["category"], r["priority"]), {"n": 0, "breach": 0, "hours": []})
        g["n"] += 1
        g["breach"] += bool(r["sla_breached"])
        if r["resolution_date"] is not None and r["creation_date"] is not None and r["resolution_date"] >= r["creation_date"]:
            g["hours"].append((r["resolution_date"] - r["creation_date"]).total_seconds() / 3600.0)
    got = {(r["month"], r["category"], r["priority"]): r for r in marts.complaint_sla_monthly(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        r = got[k]
        assert (r["complaints"], r["sla_breached"], r["resolved_with_time"]) == (g["n"], g["breach"], len(g["hours"]))
        hs = sorted(g["hours"])
        for p, col in ((0.5, "median_resolution_hours"), (0.9, "p90_resolution_hours")):
            if not hs:
                assert r[col] is None
                continue
            assert abs(r[col] - hs[max(math.ceil(p * len(hs)) - 1, 0)]) < 1e-6


def test_fx_exposure_monthly_matches_brute_force(spark, small_dir):
    from collections import defaultdict
    from decimal import Decimal

    from pyspark.sql import functions as F

    from ledgerlake.jobs import marts
    from ledgerlake.jobs.lakes import lake

    lk = lake(spark, small_dir)
    country = {}
    for r in lk.customers.select("customer_id", "country_iso2", "last_updated", "_ingested_at", "_source_file").collect():
        best = country.get(r["customer_id"])
        rank = (r["last_updated"] is not None, r["last_updated"] or 0, r["_ingested_at"], r["_source_file"])
        if best is None or rank > best[0]:
            country[r["customer_id"]] = (rank, r["country_iso2"])
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0])
    for r in lk.transactions.select(F.date_trunc("month", "transaction_ts").cast("date").alias("m"), "customer_id",
                                    "currency", "amount", "amount_usd", "amount_usd_source").collect():
        k = (r["m"], country.get(r["customer_id"], (None, None))[1], r["currency"])
        w = want[k]
        w[0] += 1
        w[1] += r["amount"] or 0
        w[2] += r["amount_usd"] or 0
        w[3] += r["amount_usd_source"] == "unavailable"
    got = {(r["month"], r["customer_country_iso2"], r["currency"]): r
           for r in marts.fx_exposure_monthly(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r["transactions"], r["amount"] or 0, r["amount_usd"] or 0, r["unconverted_transactions"]) == tuple(w)


def test_agent_workload_monthly_matches_brute_force(spark, small_dir):
    from collections import defaultdict

    from pyspark.sql import functions as F

    from ledgerlake.jobs import marts
    from ledgerlake.jobs.lakes import lake

    lk = lake(spark, small_dir)

    def month(ts):
        return F.date_trunc("month", ts).cast("date").alias("m")

    want = defaultdict(lambda: {"n": 0, "res": 0, "esc": 0, "fu": 0, "secs": None, "s": 0, "pro": 0, "det": 0})
    for r in lk.interactions.select(month("interaction_ts"), "agent_id", "was_resolved", "was_escalated",
                                    "requires_followup", "duration_seconds").collect():
        w = want[(r["m"], r["agent_id"])]
        w["n"] += 1
        w["res"] += bool(r["was_resolved"])
        w["esc"] += bool(r["was_escalated"])
        w["fu"] += bool(r["requires_followup"])
        if r["duration_seconds"] is not None:
            w["secs"] = (w["secs"] or 0) + r["duration_seconds"]
    for r in lk.surveys.select(month("survey_ts"), "agent_id", "nps_category").collect():
        w = want[(r["m"], r["agent_id"])]
        w["s"] += 1
        w["pro"] += r["nps_category"] == "Promoter"
        w["det"] += r["nps_category"] == "Detractor"
    specialty = {r["agent_id"]: r["specialty"] for r in lk.service_agents.select("agent_id", "specialty").collect()}
    rows = marts.agent_workload_monthly(spark, small_dir).collect()
    got = {(r["month"], r["agent_id"]): r for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r["interactions"], r["resolved"], r["escalated"], r["followups"], r["handle_seconds"]) == (
            w["n"], w["res"], w["esc"], w["fu"], w["secs"])
        assert (r["surveys"], r["promoters"], r["detractors"]) == (w["s"], w["pro"], w["det"])
        assert r["specialty"] == specialty.get(k[1])
        if w["s"]:
            assert abs(r["nps"] - round(100.0 * (w["pro"] - w["det"]) / w["s"], 2)) < 1e-9
        else:
            assert r["nps"] is None


def test_agent_workload_monthly_keeps_null_and_one_sided_agents(spark):
    import datetime as dt

    from ledgerlake.plans.gold import agent_workload_monthly

    t = dt.datetime
    inter = spark.createDataFrame([
        (t(2024, 1, 3), "A1", True, False, False, 60, 5),
        (t(2024, 1, 9), "A1", False, True, True, None, None),
        (t(2024, 1, 9), None, True, False, False, 30, 1),
        (t(2024, 1, 9), None, True, False, False, 30, 1),
        (t(2024, 2, 1), "GONE", False, False, False, 10, 2),
    ], "interaction_ts timestamp, agent_id string, was_resolved boolean, was_escalated boolean, "
       "requires_followup boolean, duration_seconds int, wait_time_seconds int")
    surveys = spark.createDataFrame([
        (t(2024, 1, 20), "A1", 9, "Promoter"),
        (t(2024, 1, 21), "A1", 3, "Detractor"),
        (t(2024, 1, 22), "A1", 10, "Promoter"),
        (t(2024, 1, 23), None, 7, "Passive"),
        (t(2024, 3, 1), "A2", 8, "Passive"),
    ], "survey_ts timestamp, agent_id string, main_score int, nps_category string")
    agents = spark.createDataFrame([("A1", "Human", "Senior", "Cards"), ("A2", "Human", "Junior", None)],
                                   "agent_id string, agent_type string, experience_level string, specialty string")
    got = {(r["month"], r["agent_id"]): r for r in agent_workload_monthly(inter, surveys, agents).collect()}
    d = dt.date
    assert set(got) == {(d(2024, 1, 1), "A1"), (d(2024, 1, 1), None), (d(2024, 2, 1), "GONE"), (d(2024, 3, 1), "A2")}
    a1 = got[(d(2024, 1, 1), "A1")]
    assert (a1["interactions"], a1["resolved"], a1["escalated"], a1["followups"], a1["handle_seconds"]) == (2, 1, 1, 1, 60)
    assert (a1["surveys"], a1["promoters"], a1["detractors"], a1["nps"], a1["specialty"]) == (3, 2, 1, 33.33, "Cards")
    none = got[(d(2024, 1, 1), None)]
    assert (none["interactions"], none["surveys"], none["nps"], none["agent_type"]) == (2, 1, 0.0, None)
    gone = got[(d(2024, 2, 1), "GONE")]
    assert (gone["interactions"], gone["surveys"], gone["nps"], gone["agent_type"]) == (1, 0, None, None)
    a2 = got[(d(2024, 3, 1), "A2")]
    assert (a2["interactions"], a2["handle_seconds"], a2["surveys"], a2["avg_survey_score"]) == (0, None, 1, 8.0)
