"""Personal data in text by weak supervision.

Three labelers look at every stretch that may be personal: strict patterns, lists of known providers,
issuers and address ranges, and the words before it. Each may say yes, say no or abstain.
Expectation-maximisation over how often they agree estimates their reliabilities and with them the
probability of each combination of votes. A classifier over the stretch's form learns from these
probabilities and accepts or refuses stretches that no strict pattern covers.

Votes and forms are counted by Spark over the whole corpus; only the counts, one per combination, are fitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import digest_spans, documents
from ledgerlake.operators.checkpoints import settle

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "other")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = re.compile(r"\+?\(?[0-9][0-9\x20()./-]{5,40}[0-9]|[^\s@<>\"']{1,64}@[^\s@<>\"']{2,255}")
# What says that a stretch is personal, by form: mail providers, card issuers' first digits, calling codes.
PROVIDERS = ("gmail.", "yahoo.", "outlook.", "hotmail.", "icloud.", "mail")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CALLING_CODES = ("+1", "+33", "+34", "+49", "+52", "+54", "+55", "+57", "+44")
PRIVATE_RANGES = ("0.", "10.", "127.", "192.168.", "255.")
CUES = re.compile(r"mail|phone|\btel|call|card|tarjeta|karte|carte|contact|address|ssn|passport|iban|account|cuenta|konto|compte", re.I)
COUNTER_CUES = re.compile(r"version|license|licence|isbn|token|secret|hash|sha|order|page|=\s*[\"']?\Z", re.I)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def accepted(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = "".join(c for c in found if "0" <= c <= "9")
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def name_start(text: str, free: int, at: int) -> int:
    """Where the mail name that ends at ``at`` begins, not before ``free``; looks back no further than the name is long."""
    step = 64
    while True:
        low = max(free, at - step)
        length = LOCAL_PART.match(text[low:at][::-1]).end()
        if length < at - low or low == free:
            return at - length
        step *= 4


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict patterns, leftmost and not overlapping per kind, by start and then kind.

    A number or mail name is tried from its first character only, so the time grows with the text's length.
    """
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = name_start(text, free, at)
        if start < at and (match := EMAIL.match(text, start)):
            free = match.end()
            spans.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for kind, pattern in NUMBERS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if accepted(kind, m[0])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def look(text: str, start: int, end: int, strict: bool) -> tuple[str, str]:
    """Votes of the labelers (``+``, ``-`` or ``.`` each) on a stretch, and its form."""
    own, before = text[start:end], text[max(0, start - 40):start]
    digits = "".join(c for c in own if "0" <= c <= "9")
    open_end = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    if "@" in own:
        form, known = "mail", own.partition("@")[2].lower().startswith(PROVIDERS)
    elif own.count(".") == 3:
        form, known = "dotted", not own.startswith(PRIVATE_RANGES)
    elif own.startswith("+"):
        form, known = "plus", own.startswith(CALLING_CODES)
    else:
        form, known = "digits", len(digits) in (15, 16) and digits.startswith(ISSUERS)
    votes = ("+" if strict else "-" if open_end or len(digits) < 9 and form != "mail" else ".",
             "+" if known else "." if form != "dotted" else "-",
             "-" if COUNTER_CUES.search(before) else "+" if CUES.search(before) else ".")
    marks = "none" if own.isdigit() else "mixed"
    return "".join(votes), f"{form} {min(len(digits), 20)} {marks} {'open' if open_end else 'closed'}"


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of "personal" per combination of votes, by expectation-maximisation.

    Labelers err independently, each with its own rates of yes, no and abstention for either truth.
    """
    cast = np.array([["+-.".index(v) for v in vote] for vote in votes])
    belief = np.clip(0.5 + 0.3 * ((cast == 0).sum(1) - (cast == 1).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([1 - belief, belief]) * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(prior)[:, None].repeat(len(votes), 1)
        for column in cast.T:
            rates = np.stack([np.bincount(column, w, 3) + 1 for w in weight])
            score += np.log(rates / rates.sum(1, keepdims=True))[:, column]
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return belief


def personal_forms(counted: list[tuple[str, str, int]], rounds: int = 500) -> list[str]:
    """Forms that the classifier accepts, from counts per votes and form."""
    if not counted:
        return []
    votes = sorted({v for v, _, _ in counted})
    totals = np.array([sum(n for v, _, n in counted if v == own) for own in votes], float)
    belief = dict(zip(votes, reliabilities(votes, totals)))
    forms = sorted({form for _, form, _ in counted})
    names = sorted({(i, part) for form in forms for i, part in enumerate(form.split())})
    inputs = np.array([[form.split()[i] == part for i, part in names] for form in forms], float)
    total = np.array([sum(n for _, f, n in counted if f == form) for form in forms], float)
    target = np.array([sum(n * belief[v] for v, f, n in counted if f == form) for form in forms]) / total
    weights = np.zeros(len(names))
    total = np.sqrt(total) / np.sqrt(total).sum()  # rare forms count too
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights += 2.0 * (inputs.T @ (total * (target - guess)) - 1e-4 * weights)
    return [form for form, score in zip(forms, inputs @ weights) if score > 0]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` (kind, start, end in code points) of the personal data in every whole text.

    Kinds: ``email``, ``ip``, ``card``, ``phone`` by strict patterns, and ``other`` for further stretches that
    the classifier accepts and that touch none of these. A null or empty text has none. Rows are scanned one
    by one, whatever their ids; the classifier learns from all of them. Further columns are ignored.
    """
    fields = "array<struct<start int, kind int, end int, form string, votes string>>"
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("form", pa.string()), ("votes", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                strict = strict_spans(text)
                own = [(start, KINDS.index(kind), end, *reversed(look(text, start, end, True))) for kind, start, end in strict]
                taken = passed = 0  # strict spans that end before the present stretch, and where the last of them ends
                for match in LOOSE.finditer(text):
                    while taken < len(strict) and max(passed, strict[taken][2]) <= match.start():
                        passed = max(passed, strict[taken][2])
                        taken += 1
                    if not any(s[1] < match.end() and s[2] > match.start() for s in strict[taken:taken + 8]):
                        own.append((match.start(), KINDS.index("other"), match.end(), *reversed(look(text, *match.span(), False))))
                found.append([dict(zip(("start", "kind", "end", "form", "votes"), span)) for span in sorted(own)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow)], names=["doc_key", "found"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    scanned = settle(source.mapInArrow(scan, f"doc_key {source.schema[0].dataType.simpleString()}, found {fields}"))
    counts = scanned.select(F.explode("found").alias("own")).groupBy("own.votes", "own.form").count()
    personal = personal_forms([tuple(row) for row in counts.collect()])
    kept = F.filter("found", lambda s: (s["kind"] < len(BASE_KINDS)) | s["form"].isin(personal))
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return scanned.select(F.col("doc_key").alias(id_col), F.transform(
        kept, lambda s: F.struct(name(s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, counted per kind."""
    return digest_spans(find_personal_data(documents(spark, sf_dir)), BASE_KINDS)
