"""First-contact resolution against a comparison of every contact with every other; all contacts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerlake.plans.gold import repeat_contacts_monthly

START = dt.datetime(2026, 1, 1)


def by_comparison(contacts, days):
    found = defaultdict(lambda: [0, 0, 0, 0])
    mine = [x for x in contacts if x[0] is not None and x[4] != "Outbound Call"]
    for customer, reason, moment, solved, _ in mine:
        again = any(a == customer and b == reason and dt.timedelta(0) < t - moment <= dt.timedelta(days=days) for a, b, t, _, _ in mine)
        row = found[moment.date().replace(day=1), reason]
        for i, holds in enumerate((True, bool(solved), again, bool(solved) and not again)):
            row[i] += holds
    return {key: (*row, row[3] / row[0]) for key, row in found.items()}


@pytest.mark.parametrize("days", [1, 7])
def test_repeats_equal_a_full_comparison(spark, days):
    chance = random.Random(days)
    contacts = [(chance.choice(["C1", "C2", "C3", None]), chance.choice(["card", "loan", "Card", None]), START + dt.timedelta(hours=12 * chance.randrange(160)),
                 chance.choice([True, False, None]), chance.choice(["Inbound Call", "Chat", "Outbound Call", None])) for _ in range(400)]
    contacts += [("edge", "card", START + dt.timedelta(days=days * i), True, "Chat") for i in (0, 1, 3)] + [("edge", "loan", START, True, "Chat")] * 2
    given = spark.createDataFrame(contacts, "customer_id string, reason_category string, interaction_ts timestamp_ntz, was_resolved boolean, interaction_type string")
    got = {(r["month"], r["reason_category"]): tuple(r)[2:] for r in repeat_contacts_monthly(given, days).collect()}
    assert got == by_comparison(contacts, days)
