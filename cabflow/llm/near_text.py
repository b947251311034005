"""Near-duplicate texts: all pairs with enough word shingles in common.

MinHash bands bring similar texts together. Pairs in a band's bucket compare their MinHash values
a few at a time and are dropped once it is all but certain that they are not similar
enough; what is left is verified on the shingle sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.cells import cell_pairs, each_cell, in_blocks, links_of
from cabflow.llm.components import components, stored
from cabflow.llm.text import documents, whole
from cabflow.llm.words import mixed, text_blocks, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 4 values miss a pair of similarity 0.8 once in 37,000 times, one of 0.9 practically never.
BANDS, ROWS = 20, 4
# MinHash values compared at a time, and the probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-5
# Members of a bucket compared in one go; larger buckets are cut into blocks, and every two blocks meet.
BLOCK = 512
# Shingles of a usual text in a block; longer texts take the room of several.
SHINGLES_PER_ROW = 8192

_RANDOM = np.random.default_rng(11)
_ODD = _RANDOM.integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(0, 1 << 63, max(SHINGLE_WORDS, ROWS) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and how many each text has.

    A text with fewer words than a shingle has one shingle of all its words; a text without words has none.
    """
    at, _, words = words_of(data, offsets)
    first = np.searchsorted(at, offsets)
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    ends = np.cumsum(n)
    start = np.arange(n.sum()) + np.repeat(first[:-1] - (ends - n), n)
    length = np.repeat(n_words, n)
    words = np.append(words, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    total = np.zeros(len(start), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(length > k, words[start + k] * _PLACE[k], 0).astype(np.uint64)
    sets = [np.unique(part) for part in np.split(mixed(total), ends[:-1])]
    return np.concatenate(sets), np.array([len(s) for s in sets])


def min_hashes(shingles: np.ndarray, n: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each text with shingles."""
    starts = (np.cumsum(n) - n)[n > 0]
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint32)
    for k in range(out.shape[1] if len(starts) else 0):
        values = (((shingles ^ _ODD[0, k]) * _ODD[1, k]) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(values, starts)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with words: id, a 128-bit digest of its shingle set, the set's size, and its band keys."""
    for batch in batches:
        for a, b, data, offsets in text_blocks(batch.column(1)):
            shingles, n = shingle_sets(data, offsets)
            if not len(shingles):
                continue
            starts = (np.cumsum(n) - n)[n > 0]
            digest = [np.add.reduceat(mixed(shingles ^ _PLACE[k]), starts).astype(np.int64) for k in (0, 1)]
            hashes = min_hashes(shingles, n).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = mixed((hashes * _PLACE[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _PLACE[ROWS])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).filter(pa.array(n > 0)), *map(pa.array, digest), pa.array(n[n > 0].astype(np.int64)),
                 pa.array(list(keys.astype(np.int64)), type=pa.list_(pa.int64()))],
                names=["id", "d1", "d2", "size", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with words: id, MinHash values and shingle hashes as bytes."""
    for batch in batches:
        for a, b, data, offsets in text_blocks(batch.column(1)):
            shingles, n = shingle_sets(data, offsets)
            parts = [p.tobytes() for p in np.split(shingles, np.cumsum(n)[:-1]) if len(p)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).filter(pa.array(n > 0)),
                 pa.array([h.tobytes() for h in min_hashes(shingles, n)], type=pa.binary()),
                 pa.array(parts, type=pa.binary())],
                names=["id", "hashes", "shingles"],
            )


def least_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """After so many compared values, the fewest matches with which a pair stays.

    With any similarity equally likely beforehand, the probability that a pair with m matches of n
    reaches the threshold is that of at most m successes in n + 1 trials at the threshold.
    """
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


def similar_pairs(i: np.ndarray, j: np.ndarray, hashes: np.ndarray, sets: list[np.ndarray], similarity: float, least: dict[int, int]):
    """Of the pairs (i, j) those whose sets have at least this Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    keep = np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j])
    i, j = i[keep], j[keep]
    matches = np.zeros(len(i), dtype=np.int64)
    for n, fewest in least.items():
        matches += (hashes[i, n - STEP : n] == hashes[j, n - STEP : n]).sum(axis=1)
        keep = matches >= fewest
        i, j, matches = i[keep], j[keep], matches[keep]
    if not len(i):
        return i, j
    # Numbering the shingles of the block lets one marked array answer for all partners of a text.
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(size)[:-1])
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    marked = np.zeros(len(known), dtype=bool)
    common = np.empty(len(i), dtype=np.int64)
    cuts = np.flatnonzero(np.r_[True, i[1:] != i[:-1], True])
    for a, b in zip(cuts, cuts[1:]):
        own = parts[i[a]]
        marked[own] = True
        partners = [parts[k] for k in j[a:b]]
        starts = np.cumsum([0, *map(len, partners[:-1])])
        common[a:b] = np.add.reduceat(marked[np.concatenate(partners)], starts, dtype=np.int64)
        marked[own] = False
    keep = common >= similarity * (size[i] + size[j] - common) - 1e-9
    return i[keep], j[keep]


def _links(similarity: float):
    least = least_matches(similarity, TOLERANCE)

    def cell(rows: pd.DataFrame) -> pd.DataFrame | None:
        """Links of one bucket, or of two blocks of it: copies linked to each text, and a text its links lead to."""
        key, low, high = rows.bucket.iat[0], rows.low.iat[0], rows.high.iat[0]
        i, j = cell_pairs(rows.block.to_numpy(), low, high)
        hashes = np.frombuffer(b"".join(rows.hashes), dtype=np.uint32).reshape(len(rows), -1)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.shingles]
        i, j = similar_pairs(i, j, hashes, sets, similarity, least)
        if not len(i):
            return None
        # A pair may meet in several buckets; the one with the smallest key counts it.
        buckets = np.stack(rows.buckets.to_numpy())
        both = (buckets[i] == buckets[j]) & (buckets[i] != 0)
        i, j = (x[np.where(both, buckets[i], np.iinfo(np.int64).max).min(axis=1) == key] for x in (i, j))
        return links_of(rows.id.to_numpy(), rows.copies.to_numpy(), i, j)

    return each_cell(cell, ["bucket", "low", "high"])


def near_duplicates(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``df``: its id, ``class_id`` and ``n_links``.

    Two texts are linked when their sets of five-word shingles have at least this Jaccard similarity; case of
    A to Z does not count. ``n_links`` counts a text's links, copies included; ``class_id`` is the smallest id that
    links lead to. Texts without words, null ones too, link with nothing. Ids should be unique; rows that share an
    id are taken as copies of each other's text only where the texts agree. An empty table gives an empty result.
    """
    texts = df.select(F.col(id_col).cast("bigint").alias("id"), whole(F.col(text_col)).alias("text"))
    signed = stored(texts.mapInArrow(_signatures, "id bigint, d1 bigint, d2 bigint, size bigint, keys array<bigint>"), "near-signatures")
    # Texts with the same shingles are one class; only classes are compared.
    classes = stored(
        signed.groupBy("d1", "d2").agg(
            F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys")
        ),
        "near-classes",
    )
    members = classes.select("first", "size", F.posexplode("keys").alias("band", "key"))
    sizes = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("first")).alias("who"),
        F.min("first").alias("one"),
        F.sum("size").alias("total"),
    )
    # Buckets of different bands with the same members are one bucket.
    same = ["n", "who", "one"]
    shared = stored(sizes.where("n > 1"), "near-buckets")
    buckets = shared.join(shared.groupBy(*same).agg(F.min("key").alias("bucket")), same)
    # Long texts count as several, so that a block's sets fit in memory; there are no more blocks than texts.
    rows = F.least(F.greatest("n", F.ceil(F.col("total") / SHINGLES_PER_ROW)), F.col("n") * BLOCK)
    buckets = buckets.select("key", rows.alias("n"), "bucket")
    placed = stored(members.join(buckets, "key").select("first", "band", "n", "bucket"), "near-members")

    place = F.map_from_entries(F.collect_list(F.struct("band", "bucket")))
    per_band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.coalesce(F.try_element_at("places", k), F.lit(0)))
    involved = placed.groupBy("first").agg(place.alias("places")).select("first", per_band.alias("buckets"))
    involved = involved.join(classes.select("first", "copies"), "first")
    one_each = texts.join(involved.select(F.col("first").alias("id")), "id", "left_semi")
    sets = one_each.mapInArrow(_sets, "id bigint, hashes binary, shingles binary").dropDuplicates(["id"])
    held = sets.join(involved, F.col("id") == F.col("first")).drop("first")

    cells = in_blocks(placed.select("first", "bucket", "n").distinct(), "first", BLOCK)
    found = stored(
        cells.join(held, F.col("first") == F.col("id"))
        .drop("first")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInPandas(_links(similarity), "id bigint, links bigint, root bigint"),
        "near-links",
    )
    groups = components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, F.col("id") == F.col("node"), "left")
    per_class = classes.join(links, F.col("first") == F.col("id"), "left").select(
        F.col("d1"), F.col("d2"),
        F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    known = signed.join(per_class, ["d1", "d2"]).select("id", "class_id", "n_links")
    silent = texts.where(~F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("id", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return known.union(silent).withColumnRenamed("id", id_col)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and how many documents it is linked with."""
    return near_duplicates(documents(spark, data_dir))
