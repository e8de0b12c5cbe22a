"""Masking by sensitivity, and NULL meanings read off the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.jobs import privacy as jobs
from ledgerlake.plans.policy import table_policy
from ledgerlake.plans.privacy import mask_table, reidentification_risk
from ledgerlake.plans.release import guard_problems


def test_masking_treats_each_column_by_its_class(spark):
    # made-up customers
    given = spark.createDataFrame(
        [("C1", "Ana", "ana@example.com", dt.date(1990, 5, 1), "Lima", 700, "call 555 123 4567 or ana@example.com", "Plus"),
         ("C9", None, None, None, None, None, None, None)],
        "customer_id string, first_name string, email string, date_of_birth date, city string, credit_score int, description string, segment string")
    masked = mask_table(given, spark.createDataFrame([("C1", "p1")], "customer_id string, customer_pseudo string"), 2026)
    assert masked.columns == ["customer_pseudo", "first_name_masked", "email_masked", "age_bucket", "credit_score", "description", "segment"]
    assert {tuple(r) for r in masked.collect()} == {
        ("p1", "A***", "a***@***", "30-39", 700, "call [num] or [email]", "Plus"), (None,) * 7}


def test_null_meanings(spark):
    rows = []
    for i in range(200):
        card = i % 2 == 0
        rows.append(("card" if card else "savings", 5.0 if card else None, True, "2030" if card and i % 20 else None, None, i if i % 3 else None, i if i % 7 else None))
    df = spark.createDataFrame(rows, "product_type string, credit_limit double, credit_limit_applicable boolean, expiration_date string, "
                                     "interest_rate double, opening_branch_id int, opening_date int")
    assert {(r["column_name"], r["null_type"]) for r in table_policy("products", df).collect()} == {
        ("credit_limit", "structural"), ("expiration_date", "structural"), ("interest_rate", "not_in_source"), ("opening_branch_id", "missing_real")}


def test_customers_per_combination_of_traits(spark):
    # made-up customers; p1 is delivered twice
    rows = [("p1", "30-39", "CO", "Plus", "Active")] * 2 + [("p2", "30-39", "CO", "Plus", "Active"), ("p3", None, "CO", "Plus", "Active"),
                                                            ("p4", None, "CO", "Plus", "Active"), ("p5", "30-39", "CO", "plus", "Active")]
    masked = spark.createDataFrame(rows, "customer_pseudo string, age_bucket string, country_iso2 string, segment string, customer_status string")
    assert {tuple(r) for r in reidentification_risk(masked, k=2).collect()} == {
        ("30-39", "CO", "Plus", "Active", 2, False), (None, "CO", "Plus", "Active", 2, False), ("30-39", "CO", "plus", "Active", 1, True)}


def test_risk_does_not_depend_on_the_secret(spark, tiny_dir):
    one, other = (jobs.reidentification_risk(spark, tiny_dir, secret).collect() for secret in ("a made-up key", "another made-up key"))
    assert set(one) == set(other) and one
