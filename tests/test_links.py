"""Demonstration links: the assignment in rounds equals a brute-force greedy over all candidates."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlake.plans.demo_links import UnservedRequester, _offers, link_assign, link_report

CAND_SCHEMA = ("customer_id string, country_iso2 string, active_core_products bigint, transactions bigint, "
               "e0_cases bigint, e0_pt_cases bigint, digital_sessions_90d bigint")
REQ_SCHEMA = "requester_id string, country string, locale string"


def brute_force(requesters, candidates):
    eligible = [c for c in candidates if c[2] >= 1 and c[3] >= 20]
    used, out = set(), {}
    for rid, country, locale in sorted(requesters):
        best = None
        for cid, ciso, _, _, e0, e0pt, _ in eligible:
            if cid in used:
                continue
            if (locale or "").lower().startswith("pt"):
                if not e0pt:
                    continue
                tier = 0
            else:
                tier = 0 if e0 else 1
            key = (tier, int(ciso != country), hashlib.sha256(f"{rid}|{cid}".encode()).hexdigest())
            if best is None or key < best[0]:
                best = (key, cid)
        if best is None:
            raise AssertionError("unserved")
        used.add(best[1])
        out[rid] = best[1]
    return out


def _candidates(rng, n):
    rows = []
    for i in range(n):
        rows.append((f"CU{i:011d}", rng.choice(["CO", "MX", "AR", None]), rng.choice([0, 1, 2]),
                     rng.choice([5, 19, 20, 40]), rng.choice([0, 0, 1]), rng.choice([0, 0, 0, 1]), rng.randint(0, 5)))
    return rows


def test_assignment_matches_brute_force(spark):
    rng = random.Random(7)
    cands = _candidates(rng, 300)
    # made-up requesters, including repeated countries, an unknown one and a NULL locale
    reqs = [(f"r{i:02d}", rng.choice(["CO", "MX", "AR", "US"]), rng.choice(["es", "en-US", None, "ES-co"]))
            for i in range(12)] + [("r99", "CO", "pt-BR")]
    got = {r["requester_id"]: r["customer_id"] for r in
           link_assign(spark.createDataFrame(reqs, REQ_SCHEMA), spark.createDataFrame(cands, CAND_SCHEMA)).collect()}
    assert got == brute_force(reqs, cands)
    assert len(set(got.values())) == len(got)


def test_more_than_a_thousand_requesters_are_served(spark):
    rng = random.Random(5)
    cands = [(f"CU{i:011d}", rng.choice(["CO", "MX"]), 1, 20, rng.choice([0, 1]), 0, 0) for i in range(2500)]
    reqs = [(f"r{i:04d}", rng.choice(["CO", "MX"]), "es") for i in range(1001)]  # made-up requesters
    got = link_assign(spark.createDataFrame(reqs, REQ_SCHEMA), spark.createDataFrame(cands, CAND_SCHEMA)).collect()
    assert {r["requester_id"]: r["customer_id"] for r in got} == brute_force(reqs, cands)


def test_no_row_is_made_per_pair_of_requester_and_candidate(spark):
    pools = spark.range(500).selectExpr("concat('CU', id) as customer_id", "'CO' as country_iso2", "'none' as pool",
                                        "if(id < 250, 'a', null) as holder")
    searching = spark.createDataFrame([(f"r{i}", "CO", True, "none") for i in range(3)],  # made-up requesters
                                      "requester_id string, country string, same_country boolean, pool string")
    offers = _offers(searching, pools, 4).collect()
    assert len(offers) == 3 * 4
    for requester in ("r0", "r1", "r2"):
        best = min(row["offer"] for row in offers if row["requester_id"] == requester)
        assert best["customer_id"] == min((f"CU{i}" for i in range(250, 500)), key=lambda cid: hashlib.sha256(f"{requester}|{cid}".encode()).hexdigest())


def test_input_order_is_irrelevant(spark):
    rng = random.Random(3)
    cands = _candidates(rng, 120)
    reqs = [(f"r{i}", "CO", None) for i in range(6)]
    a = link_assign(spark.createDataFrame(reqs, REQ_SCHEMA), spark.createDataFrame(cands, CAND_SCHEMA)).collect()
    b = link_assign(spark.createDataFrame(list(reversed(reqs)), REQ_SCHEMA),
                    spark.createDataFrame(list(reversed(cands)), CAND_SCHEMA)).collect()
    assert sorted(a) == sorted(b)


def test_fails_when_a_requester_has_no_candidate(spark):
    cands = [("CU1", "CO", 1, 25, 0, 0, 0)]
    reqs = [("a", "CO", None), ("b", "CO", None)]
    with pytest.raises(UnservedRequester):
        link_assign(spark.createDataFrame(reqs, REQ_SCHEMA), spark.createDataFrame(cands, CAND_SCHEMA))
    with pytest.raises(UnservedRequester):
        link_assign(spark.createDataFrame([("p", "CO", "PT")], REQ_SCHEMA), spark.createDataFrame(cands, CAND_SCHEMA))


def test_report_has_detail_and_one_totals_row(spark):
    cands = spark.createDataFrame([("CU1", "CO", 1, 25, 1, 0, 3), ("CU2", "MX", 2, 30, 0, 0, 0)], CAND_SCHEMA)
    reqs = spark.createDataFrame([("a", "CO", None), ("b", "AR", None)], REQ_SCHEMA)
    rows = link_report(link_assign(reqs, cands), reqs, cands).collect()
    totals = [r for r in rows if r["requester_id"] is None]
    assert len(rows) == 3 and len(totals) == 1
    t = totals[0]
    assert (t["links"], t["country_matches_total"], t["with_sample_case"], t["with_pt_case"]) == (2, 1, 1, 0)
    assert all(r["links"] is None for r in rows if r["requester_id"] is not None)
