"""Moving middles to the end, against a plain version."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from cabflow.llm import infill


def plain_version(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return "plain", len(units), None, None, text
    if fourth % 100 < 20:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(rows):
    for r in rows:
        text = r.text or ""
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, text)
        assert r.restored == text


def moved(docs):
    return infill.move_middles(docs).withColumn("restored", infill.original(F.col("output"), F.col("form"))).collect()


def test_odd_rows(odd_docs, odd_rows, no_docs):
    rows = moved(odd_docs)
    assert len(rows) == len(odd_rows) and {r.form for r in rows} == {"plain", "psm", "spm"}
    check(rows)
    assert moved(no_docs) == []


def test_marks_signs_and_clashing_names(spark):
    texts = ["a<S>b", "<", "x<", "S>y", "😀é日 <P", ">", "\n\r\x00", "a" * 3000, "P><M", None]
    rows = [(k if k % 9 else None, t, "kept", 7, 1.5, "x", "y") for k, t in enumerate(texts * 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int, low double, _whole string, _cuts string")
    found = infill.move_middles(docs)
    assert found.columns == ["doc_id", "text", "low", "_whole", "_cuts", "output", "form", "n", "prefix_chars", "middle_chars"]
    assert {(r.low, r["_whole"], r["_cuts"]) for r in found.collect()} == {(1.5, "x", "y")}
    check(moved(docs))


def test_long_texts_are_matched_in_parts(monkeypatch):
    text = "word 12, ünd " * 50 + "z" * 90 + " end"
    whole = infill.unit_ends(text).tolist()
    assert whole == [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    for size in (1, 7, 40, len(text)):
        monkeypatch.setattr(infill, "PART_CHARS", size)
        assert infill.unit_ends(text).tolist() == whole


def test_checksums_of_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = infill.middles_moved(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        form, n, prefix, middle, output = plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(texts[r.doc_id]))
