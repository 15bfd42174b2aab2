"""Fill-in-the-middle examples against a regular expression over made-up texts."""

import hashlib
import re

import numpy as np
import pytest

from rivulet.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def texts():
    random = np.random.default_rng(11)
    letters = [*"ab c\t\n\r\x0b\x0c  é漢😀\x00\x08\x0e\x1f!\x21\x7f 　\u0085"]
    made = ["".join(random.choice(letters, int(random.integers(0, 40)))) for _ in range(600)]
    return [None, "", " ", "\n\n", "one", " one", "one ", "has <P> inside", "<M>", "<", "<<P", "P> <S", "a" * 20_000 + " b",
            "word " * 300_000, *made]


def expected(doc_id, text):
    """One row worked out step by step."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_computation(spark):
    rows = [(None, "no id"), (7, "same id"), (7, "same id"), *enumerate(texts())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    got = infill.fill_in_middle(docs).withColumn("restored", infill.restored_text()).collect()
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((expected(i, t) for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t in rows)


def test_empty_table_and_bad_marks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill.fill_in_middle(docs).collect() == []
    with pytest.raises(ValueError, match="marks"):
        infill.fill_in_middle(docs, marks=("<P>", "<S>", "<P>"))


def test_query_covers_every_document(spark, small):
    """Every document once, with the columns and digests a consumer relies on."""
    got = infill.infill_digests(spark, small)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint",
                                "middle_chars": "bigint", "output_sha256": "string", "restored_sha256": "string"}
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(*row[:5], digest(row[5]), digest(text or "")) for row, text in ((expected(i, t), t) for i, t in docs)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(docs)
