"""Tokenizing and packing documents into sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabflow.llm import packing


def fewest(lengths, capacity):
    """The least number of sequences, by trying every packing."""
    best = [len(lengths)]

    def place(k, loads):
        if len(loads) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(loads)
            return
        for i in range(len(loads)):
            if loads[i] + lengths[k] <= capacity:
                place(k + 1, loads[:i] + [loads[i] + lengths[k]] + loads[i + 1 :])
        place(k + 1, loads + [lengths[k]])

    place(0, [])
    return best[0]


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_the_bound_never_exceeds_the_best_packing():
    rng, tight = random.Random(2), 0
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = packing.least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        best = fewest(sorted(lengths, reverse=True), capacity)
        assert bound <= best <= len(packing.best_fit(np.array(lengths), capacity)[2])
        tight += bound == best
    assert tight > 250
    # Six of each kind fill six sequences; pieces over half a sequence never share one.
    assert packing.least_sequences(np.bincount([51] * 6 + [30] * 3, minlength=101), 100) == 6


@pytest.mark.parametrize("per_part", [20_000, 40])
def test_parts_pack_about_as_well_as_one_table(spark, monkeypatch, per_part):
    """Lengths near half a sequence leave gaps in any packing, so parts are compared with packing everything at once."""
    monkeypatch.setattr(packing, "PIECES_PER_PART", per_part)
    rng = random.Random(4)
    rows = [(k, rng.choice([rng.randint(1, 100), rng.randint(30, 60)]), "own", 5) for k in range(600)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, length bigint, note string, offset int")
    found = packing.pack(pieces, 100)
    assert found.columns == ["doc_id", "length", "note", "sequence_id", "offset"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    lengths = np.array([r.length for r in rows])
    at_once = len(packing.best_fit(lengths, 100)[2])
    used = assert_gapless(rows, 100)
    assert used <= at_once * (1 if per_part > 600 else 1.02)


def test_too_long_and_missing_pieces(spark):
    empty = spark.createDataFrame([], "doc_id bigint, length bigint")
    assert packing.pack(empty).count() == 0
    odd = spark.createDataFrame([(None, None), (None, 3), (1, 0), (1, 10)], "doc_id bigint, length bigint")
    assert packing.pack(odd, 10).count() == 4
    with pytest.raises(Exception, match="longer than 9"):
        packing.pack(odd, 9)


def test_pieces_and_sequences_hold_the_ids_of_the_library(spark, odd_docs, odd_rows):
    path = packing.default_tokenizer()
    library = Tokenizer.from_file(path)
    strange = ["don't (stop)'s 're", "≯ a≯b = ̸", "ΣΑΣ Σ", "x\x0by\x1fz　日本語\xa0<|endoftext|>", "A.B..C!?'S x<|endoftext|>.. <|ENDOFTEXT|>", "a  b\r\n\tc ", "ǅ İI"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(strange, 1000)), "doc_id bigint, text string"))
    texts = {r[0]: r[1] or "" for r in odd_rows} | dict(enumerate(strange, 1000))
    packed = packing.pack(packing.token_pieces(docs, path, capacity=64), 64)
    rows = packed.collect()
    assert_gapless(rows, 64)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(found[r.doc_id]) == 64 * r.piece and r.length == len(r.ids)
        found[r.doc_id] += r.ids
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    whole = {r.sequence_id: r.ids for r in packing.joined(packed).collect()}
    for r in rows:
        assert whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids


def test_places_of_all_documents(spark, odd_dir):
    library = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = packing.packed_documents(spark, odd_dir).collect()
    want = set()
    for i, text in texts.items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
        for k in range(0, len(ids), 2048):
            part = ids[k : k + 2048]
            want.add((i, k // 2048, k, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    bound = packing.least_sequences(np.bincount([r.length for r in rows], minlength=2049), 2048)
    assert assert_gapless(rows, 2048) <= bound + 1
