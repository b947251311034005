from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_documents_in_form_and_drop_copies(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.6 * counts[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.where("not round_trip").count() == 0 and last.count() == counts[4]


def test_columns_with_names_that_stages_use_pass_through(spark):
    rows = [(k, f"text {k % 7} " * (5 + k % 7), "en", "a", k, -k, "own") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept int, size int, _rank string")
    docs = docs.selectExpr("*", "doc_id as target", "'x' as _c_n", "'y' as _c_id")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.mix_sources):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "pipeline-test")
        assert docs.columns[4:] == ["kept", "size", "_rank", "target", "_c_n", "_c_id"]
        assert all((r.kept, r["size"], r.target, r["_rank"]) == (r.doc_id, -r.doc_id, r.doc_id, "own") for r in docs.collect())
    assert {r.doc_id for r in docs.collect()} <= set(range(7))


def test_copies_are_marked_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id bigint, text string").selectExpr("*", "7 as _c_n", "8 as _c_id", "9 as _c_sha")
    found = corpus_pipeline.exact_dedup.mark_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r["_c_n"], r["_c_id"], r["_c_sha"]) for r in found} == {(1, 1, 7, 8, 9), (2, 1, 7, 8, 9), (3, 3, 7, 8, 9)}
