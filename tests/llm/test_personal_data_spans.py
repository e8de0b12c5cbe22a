"""Strict personal-data spans against a plain reading of the patterns, and their time on long texts; all texts are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from ledgerlake.llm.personal_data import find_personal_data, strict_spans
from tests.llm.odd_rows import corpus


def checksum(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 // 10 + digit * 2 % 10
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    out = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if max(map(int, m[0].split("."))) <= 255]
    for kind, pattern, least, most in [("card", r"[0-9]([ -]?[0-9])+", 12, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)]:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or checksum(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_spans_equal_a_plain_reading():
    chance = random.Random(6)
    pieces = ["@", ".", "a", "b-c", "x@y.zz", "1", "22", "255", "256", "0007", " ", "-", "+1", "(", ")", "\n", "é", "4111 1111 1111 1111", "10.0.0.1", "!"]
    for _ in range(20_000):
        text = "".join(chance.choices(pieces, k=chance.randint(1, 25)))
        assert sorted((start, kind, end) for kind, start, end in strict_spans(text)) == plain_spans(text), text


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000 + "!@", "a!@" * 300_000, "x@y.zz " * 100_000, "1.2." * 250_000, "+1 (" * 250_000],
                         ids=["digits", "letters", "broken mails", "mails", "dots", "phones"])
def test_long_texts_take_seconds(spark, text):
    started = time.monotonic()
    strict_spans(text)
    assert time.monotonic() - started < 10
    assert find_personal_data(corpus(spark, [text])).count() == 1
    assert time.monotonic() - started < 60
