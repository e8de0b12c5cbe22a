from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.exact_duplicates import EXACT_COPIES_SQL, content_hash, document_copies, find_copies
from tests.llm.odd_rows import corpus, odd_texts


def brute_force(rows, pick):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        known = [i for i in ids if i is not None]
        keep = pick(known) if known else None
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return out


@pytest.mark.parametrize("hashed", [content_hash, F.length, lambda text: F.lit(1)], ids=["hash", "clashing lengths", "one hash for all"])
@pytest.mark.parametrize("keep", ["first", "last"])
def test_equals_brute_force_also_when_hashes_clash(spark, keep, hashed):
    texts = [*odd_texts(), "short text ", "Short text", *["copy"] * 40, "é", "é"]
    docs = corpus(spark, texts, last_id=None)
    docs = docs.unionByName(docs.where("doc_id = 5"))  # a row repeated under its id
    docs = docs.unionByName(docs.where("doc_id in (3, 5)").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("nameless")))
    got = sorted(map(tuple, find_copies(docs, keep, hashed=hashed).collect()), key=repr)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert got == sorted(brute_force(rows, min if keep == "first" else max), key=repr)


def test_empty_table(spark):
    assert find_copies(corpus(spark, ["x"]).limit(0)).count() == 0


def test_equals_reference_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert sorted(map(tuple, document_copies(spark, small_dir).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())
