"""Encoding, scoring, mixing and scanning of texts."""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

from cabflow.llm import language_model, licenses, mixing, pieces, quality, secrets, toxicity
from tests.llm import brute


def test_ids_and_texts_are_those_of_the_library(odd_docs, odd_rows):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in pieces.decode(pieces.encode(odd_docs, model), model).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.ids)


def test_encoding_and_decoding_in_one_pass(odd_docs):
    model = pieces.default_model()
    both = pieces.encode(odd_docs, model, decoded="decoded")
    apart = pieces.decode(pieces.encode(odd_docs, model), model)
    assert both.columns == apart.columns
    assert sorted(map(repr, both.collect())) == sorted(map(repr, apart.collect()))


def test_random_strings_encode_like_the_library():
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoder, rng = pieces.PrefixEncoder(vocabulary), random.Random(4)
    texts = [" " * n + end for n in range(50) for end in ("", "a", "\n", "日")]
    texts += ["".join(rng.choice("ab  ▁é\n日ñeio😀th") for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choice(vocabulary)[0] for _ in range(4)) for _ in range(2000)]
    for text in filter(None, texts):
        assert [i for w in pieces.split_words(text) for i in encoder.encode_word(w)] == library.encode(text), repr(text)


def test_base_score_and_gain_of_the_language_model(odd_docs, odd_rows):
    learn = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in language_model.score_texts(odd_docs, learn, F.col("doc_id") % 5 == 1).collect()}
    tokens = {r[0]: [*brute.words(r[1]), None] for r in odd_rows}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(odd_rows)
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ts), sum(counts[t] > 0 for t in ts), total)
    unseen = [r for i, r in found.items() if i % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scoring_a_block_takes_little_memory_for_each_token():
    n, lengths = 2_000_000, np.full(20_000, 100, dtype=np.uint32)
    tokens = np.random.default_rng(1).integers(1, 200_000, n).astype(np.uint64)
    tokens[99::100] = language_model.END
    words, stream = np.unique(tokens, return_inverse=True)
    stream = stream.astype(np.uint32)
    pairs, numbers, _ = language_model._pairs(words, stream, lengths)
    pack = language_model.pack
    answers = [
        {"part": kind, "learned": pack(np.bincount(at)), "left_out": pack(np.zeros(len(keys), dtype=np.int64))}
        for kind, keys, at in ((0, words, stream), (1, pairs, numbers))
    ]
    row = {"ids": pack(np.arange(len(lengths))), "lengths": pack(lengths), "words": language_model.pack_sorted(words), "stream": pack(stream), "answers": answers}
    batch = pa.RecordBatch.from_pylist([row])
    score = language_model._scores(np.full((language_model.GROUPS, 3), 1 / 3), n, len(words))
    del tokens, words, stream, pairs, numbers, row, answers
    tracemalloc.start()
    try:
        (scored,) = score(iter([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored.num_rows == len(lengths) and sum(scored.column(1).to_pylist()) == n
    assert peak < 100 * n


def test_mixture_finds_the_weights_that_made_the_events():
    rng, cells = np.random.default_rng(1), Counter()
    for _ in range(4000):
        by_pair = rng.random() < 0.7
        cells[(3 * language_model.STEPS + (2 if by_pair else language_model.STEPS - 1)) * language_model.STEPS + 30] += 1
    found = language_model.mixture(np.array(list(cells)), np.array(list(cells.values()), dtype=float), 1e-6)
    assert found[3][0] == pytest.approx(0.7, abs=0.03) and found.sum(axis=1) == pytest.approx(1)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "b", "c", "d", None]), rng.randrange(0, 60)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = mixing.with_copies(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in mixing.with_copies(docs.repartition(5)).collect())
    sizes, weights = Counter(), dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    for _, source, size in rows:
        sizes[source] += size
    targets, left, free = {}, 1.5 * sum(sizes.values()), dict(weights)
    while over := [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]:
        for s in over:
            targets[s] = 2.0 * sizes[s]
        left -= sum(targets[s] for s in over)
        free = {s: w for s, w in free.items() if s not in over}
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken = Counter()
    for r in found:
        assert r.copies <= 2 and r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())


def test_plain_secrets_match_their_patterns():
    rng = random.Random(6)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
    # These names and values are made up for the test.
    parts = ["token", "Secret", ": ", "=", '"', " ", "abc", "é", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef00", "api_key", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [f[:3] for f in secrets.find(text) if f[3] == 0] == sorted(want)


def test_encoded_secrets_are_found_where_they_stand():
    plain = "token = zebra1zebra2"  # made up for the test
    b64 = lambda data: base64.b64encode(data).decode()
    for code in (quote(plain), b64(plain.encode()), b64(gzip.compress(plain.encode())), b64(quote(b64(plain.encode())).encode())):
        (start, kind, end, layer), = secrets.find(f"é before {code} after")
        assert kind == 0 and layer > 0 and 9 <= start < end <= 9 + len(code)


def test_secrets_beside_any_character_and_in_any_encoding():
    plain = "token = zebra1zebra2"  # made up for the test
    layers = [f"{c}x {plain} {c}".encode() for c in ("\u00a0", "\ufeff", "\u200b", "\u3000", "\x1b[31m", "\0")]
    layers += [f"é😀 {plain} é".encode(code) for code in ("utf-16", "utf-16-le", "utf-16-be")] + [f"é {plain} é".encode("latin-1")]
    for data in layers:
        code = base64.b64encode(data).decode()
        (start, kind, end, layer), = secrets.find(f"before {code} after")
        assert (kind, layer) == (0, 1) and 7 < start < end < 7 + len(code)


def test_secrets_in_wrapped_base64_and_behind_prefixes():
    rng = random.Random(3)
    filler = "".join(rng.choice("ghijkmnq \n") for _ in range(600))
    plain = f"{filler} token = zebra1zebra2 {filler}"  # made up for the test
    for data in (plain.encode(), gzip.compress(plain.encode())):
        code = base64.b64encode(data).decode()
        for width in (64, 75, 76):
            for end in ("\n", "\r\n  ", "\\n"):
                wrapped = end.join(code[k : k + width] for k in range(0, len(code), width))
                for before in ("", "key: ", "Certificates\n"):
                    text = f"{before}{wrapped}\nafter it"
                    assert any(len(before) <= a < b <= len(before + wrapped) and k == 0 for a, k, b, _ in secrets.find(text)), text
        for prefix in ("cfg_", "/files/v1/", "x-", "ab-cde_"):
            assert [(k, d) for _, k, _, d in secrets.find(f"see {prefix}{code} there")] == [(0, 1)]


def test_secrets_anywhere_in_long_compressed_data():
    plain = b"token = zebra1zebra2"  # made up for the test
    quiet = b"nothing here.\n" * (secrets.PIECE // 10)
    zipped = base64.b64encode(gzip.compress(b"zz " * 99 + plain))
    contents = [gzip.compress(b"first") + gzip.compress(plain), gzip.compress(quiet * 13 + plain), gzip.compress(gzip.compress(quiet + plain))]
    contents += [gzip.compress(b"." * (secrets.PIECE - 5) + inner + b" " + quiet) for inner in (plain, zipped)]
    contents += [zlib.compress(quiet + plain), zstandard.compress(b"first") + zstandard.compress(quiet + plain)]
    contents += [gzip.compress(quiet + plain + random.Random(1).randbytes(1 << 20))[:-1000]]
    for data in contents:
        code = base64.b64encode(data).decode()
        assert (4, 0, 4 + len(code)) in [f[:3] for f in secrets.find(f"see {code} there")]


def test_secrets_under_any_number_of_packings_and_hostile_strings():
    """The password and the strings are made up for the test."""
    data = b"a line\npassword = hunter2hunter2\n"
    for k in range(400):
        data = (gzip.compress if k % 3 else zlib.compress)(data)
    text = "see " + base64.b64encode(data).decode()
    assert [(kind, a) for a, kind, _, _ in secrets.find(text)] == [(0, 4)]
    times = []
    for size in (100_000, 400_000):
        began = time.process_time()
        assert secrets.find("/eJx" * size) == []
        times.append(time.process_time() - began)
    assert times[1] < 12 * times[0] + 1


def test_notices_are_found_and_nothing_else(spark):
    rows = [(k, f"Some words before. {text} And after it.") for k, text in enumerate(licenses.NOTICES.values())]
    rows += [(50, "the license of the public park"), (51, None), (52, ""), (53, "MIT"), (54, "x " * 5000 + "released UNDER the mit-license!")]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {*enumerate(licenses.NOTICES), (54, "MIT")}


def test_usual_wordings_of_licenses(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = [
        ("MIT", "The code is licensed under the MIT License."), ("MIT", "It is distributed under the terms of the MIT license (see LICENSE)."),
        ("GPL", gnu.format("")), ("LGPL", gnu.format("Lesser ")), ("AGPL", gnu.format("Affero ")),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("CC-BY-SA-4.0", "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License; more terms may apply."),
        ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy it."),
        ("Apache-2.0", "Available under the Apache License 2.0, like the rest."), ("BSD", "Released under the BSD 3-Clause License."),
    ]
    rows = [(k, f"Some words stand before it. {text} And some more after it.") for k, (_, text) in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(texts)]


def test_one_license_of_a_family_is_reported(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    texts = [
        ("CC-BY-4.0", creative.format("")), ("CC-BY-NC-4.0", creative.format("-NonCommercial")), ("CC-BY-ND-4.0", creative.format("-NoDerivatives")),
        ("CC-BY-SA-4.0", creative.format("-ShareAlike")), ("CC-BY-NC-SA-4.0", creative.format("-NonCommercial-ShareAlike")),
        ("CC-BY-NC-ND-4.0", creative.format("-NonCommercial-NoDerivatives")),
        ("GPL-2.0", "The work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "The work is licensed under the GNU General Public License, version 3."),
        ("GPL", "This work is licensed under the GNU General Public License."),
        ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"), ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
        ("MIT", "including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement."),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(texts)]
    rows += [(100 + k, f"Some words stand before it. {text} And some more after it.") for k, (_, text) in enumerate(texts)]
    rows.append((99, f"{texts[1][1]}, but the code is under another one. {'And so on. ' * 9} {texts[0][1]}"))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(k + at, name) for k, (name, _) in enumerate(texts) for at in (0, 100)] + [(99, "CC-BY-NC-4.0"), (99, "CC-BY-4.0")]
    assert sorted((r.doc_id, r.license) for r in found) == sorted(want)


def test_notices_are_those_that_plain_containment_finds(spark):
    """Random runs of words from a small vocabulary, compared with looking at every place in every text."""
    rng = random.Random(6)
    word = lambda: rng.choice("red blue oak elm iron salt".split())
    notices = {f"N{k}": " ".join(f"{word()}{k % 5}" for _ in range(rng.choice([6, 9, 14]))) for k in range(12)}
    texts = []
    for k in range(120):
        own = rng.choice(list(notices.values())).split()
        if k % 3 == 0:
            own[rng.randrange(len(own))] = "other"
        texts.append(" ".join([word() for _ in range(rng.randrange(20))] + own + [word() for _ in range(rng.randrange(20))]))
    runs = lambda text: {tuple(text.split()[i : i + 3]) for i in range(len(text.split()) - 2)}
    want = {(k, n) for k, t in enumerate(texts) for n, own in notices.items() if len(runs(own) & runs(t)) >= 0.8 * len(runs(own))}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(table, notices).collect()}
    assert found == want and len(want) > 80


@pytest.mark.parametrize("job,label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_on_documents_they_have_not_seen(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(r.predicted == r[label] for r in unseen) / len(unseen) > 0.96


def test_listed_words_are_met_wherever_they_stand():
    end = toxicity.COMMON_END + bytes(8)
    windows = toxicity.Windows(" idio 笨蛋".encode() + end, end)
    most = lambda text: max(np.flatnonzero(windows.cells(text.encode())) % toxicity.GAINS)
    for text in ("idiot", '"idiot"', "(idiot", "you-idiot", "this/that/idiot", "今天天气很好我们去公园你是笨蛋吗"):
        assert most(text) > most("gentle people")
    for run in ("a" * 100, "без" * 30, "今天天气很好" * 9, "what-is.this?!", "é", "\U0001f600" * 12):
        held = "".join(w.decode("utf-8", "ignore") for w in toxicity.windows_of(run.encode()))
        assert set(run) == set(held) and len(held) >= len(run)
    assert windows.cells(b"").sum() == 0


def test_rare_words_that_set_a_class_apart_are_learned():
    own = Counter({b"rare": 59, b"luck": 8, b"both": 900} | {b"w%03d" % k: 100 for k in range(300)})
    held = toxicity.train_dictionary(own, 3000, Counter({b"both": 800}), 3000, toxicity.TOXIC_LIFT)
    assert set(held[: held.index(toxicity.COMMON_END)].split()) == own.keys() - {b"luck", b"both"}
    text = b"one text that was copied many times over"
    copies = [text + b" with end %d" % k for k in range(50)]
    assert toxicity.beginnings(copies)[b"copi"] == 1 and toxicity.beginnings([b"%d copied %d" % (k, k) for k in range(50)])[b"copi"] == 50


def test_without_labels_every_text_scores_alike(odd_docs, odd_rows, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    good = quality.with_quality(odd_docs, quality.fit_quality(odd_docs, labels)).collect()
    bad = toxicity.with_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels)).collect()
    assert len(good) == len(bad) == len(odd_rows) and {r.score for r in [*good, *bad]} == {0.5}


def test_chain_marginals_sum_over_all_labelings():
    rng = np.random.default_rng(2)
    unary, links, per_text = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([4, 1, 2])
    found, _ = quality.marginals(unary, per_text, links)
    at = 0
    for n in per_text:
        u, good, total = unary[at : at + n], np.zeros(n), 0.0
        for code in range(1 << n):
            y = np.array([code >> k & 1 for k in range(n)])
            p = math.exp(u @ y + sum(links[a, b] for a, b in zip(y, y[1:])))
            good, total = good + p * y, total + p
        assert found[at : at + n] == pytest.approx(good / total)
        at += n


def test_empty_tables(no_docs):
    model = pieces.default_model()
    assert pieces.decode(pieces.encode(no_docs, model), model).count() == 0
    assert pieces.encode(no_docs, model, decoded="decoded").count() == 0
    assert language_model.score_texts(no_docs, F.lit(True), F.lit(False)).count() == 0
    assert secrets.with_secrets(no_docs).count() == 0 and licenses.find_licenses(no_docs).count() == 0
    assert mixing.with_copies(no_docs.withColumn("size", F.lit(1).cast("bigint"))).count() == 0
