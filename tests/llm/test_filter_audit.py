"""Effects of filters in every order, against filtering in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from cabflow.llm import filter_audit


def plain_version(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts.setdefault(part or "", []).append((fails, *labels.get(i, (0, 0))))
    found = {}
    for part, rows in parts.items():
        share, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = rows
            for k, name in enumerate(order):
                gone = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                share[name] += len(gone)
                alone = sum(r[0][name] and sum(r[0].values()) == 1 for r in rows)
                failing = sum(r[0][name] for r in rows)
                lost = [sum(r[c] == 1 for r in gone) for c in (1, 2)]
                steps["".join(order), k + 1] = [len(left), len(gone), failing - len(gone), alone, *lost]
        for (order, step), values in steps.items():
            found[part, order, step] = (*values, share[order[step - 1]])
    return found


def test_all_documents(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    found = filter_audit.filter_interactions(spark, odd_dir).collect()
    want = plain_version(docs, labels)
    assert len(found) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_texts_that_most_documents_share(spark):
    texts = ["Same text", None, "", " \n", "own#1", "A B C"] + [" ".join(f"w{k % 85}" for k in range(n)) for n in (99, 100, 107, 120)]
    docs = [(k, "Same text" if k % 3 else texts[k % 10], [None, "", "de", "en"][k % 4]) for k in range(300)]
    labels = [(k, k % 2, (k + 1) % 2 if k % 5 else None) for k in range(0, 300, 3)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "'x' as part", "1 as good", "2 as failed")
    marks = spark.createDataFrame(labels + labels[:9], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failure_tally(table, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_version(docs, {i: (a, b) for i, a, b in labels})


def test_missing_ids_and_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_tally(no_docs, labels)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (3, "b")], "doc_id bigint, text string").selectExpr("*", "'en' lang")
    last = filter_audit.audit(filter_audit.failure_tally(docs, labels)).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed, last.good_lost) == (2, 2, 0)


def test_weights_for_two_filters():
    assert filter_audit.shapley_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
