"""Near-duplicate embeddings: an exact range join by cosine.

On unit vectors a cosine limit is a distance limit, and distance is a metric. Every vector belongs to the
cell of its nearest pivot. The triangle inequality tells which other cells can hold a vector within reach. For every two
cells one is the host, and only the other's vectors visit it, so each pair meets once.

Cells are as large as a task can hold, as each vector is sent once for every cell that it visits. Inside a
cell the same rule, with pivots of its own, tells which vectors need comparing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cabflow.llm.components import components, stored

SIMILARITY = 0.98
# One pivot for so many vectors of a label, and at most so many; a cell may grow beyond that, as large ones are cut.
ROWS_PER_PIVOT, MOST_PIVOTS = 100_000, 128
# Labels with their own pivots, the largest first; the vectors of each other label share one cell.
LABELS_WITH_PIVOTS = 1000
# Numbers in all pivots together, as every task gets them.
MOST_NUMBERS = 8_000_000
# Numbers in the vectors that a task holds at once; shorter vectors count as if they had so many.
CELL_NUMBERS, LEAST_DIMS = 8_000_000, 64
# Vectors for each pivot inside a cell, and rows and columns of cosines computed at once.
BLOCK = 1024


def _unit(vectors) -> np.ndarray:
    """Rows scaled to length 1, in double precision and safe for very large and small components."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots by label and dimension, from vectors with the smallest hashes; bounded by the limits above.

    One job finds those of all labels. Each task passes on at most ``MOST_PIVOTS`` vectors of a label.
    """
    sizes = classes.groupBy("label", "dims").count().where(F.col("count") > ROWS_PER_PIVOT)
    wanted, numbers = [], 0
    for r in sizes.orderBy(F.desc("count"), "label", "dims").limit(LABELS_WITH_PIVOTS).collect():
        n = min(MOST_PIVOTS, math.ceil(r["count"] / ROWS_PER_PIVOT))
        numbers += n * r.dims
        if numbers > MOST_NUMBERS:
            break
        wanted.append((r.label, r.dims, n))
    if not wanted:
        return {}
    places = classes.sparkSession.createDataFrame(wanted, "label int, dims int, pivots int")
    by_hash = Window.partitionBy("label", "dims").orderBy(F.xxhash64("id"))
    first = classes.select("label", "dims", "id", "v").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= MOST_PIVOTS)
    chosen = first.join(F.broadcast(places), ["label", "dims"]).where("place <= pivots").orderBy("label", "dims", "place")
    found: dict[tuple[int, int], list] = defaultdict(list)
    for r in chosen.select("label", "dims", "v").collect():
        found[r.label, r.dims].append(r.v)
    return {key: _unit(vectors) for key, vectors in found.items()}


def cells_within_reach(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells that it must be in.

    If a vector within ``reach`` lies in another cell, this one is at most twice the reach
    farther from that cell's pivot than from its own, and no farther than the reach from the plane between the two.
    """
    distance = np.sqrt(np.maximum(2 - 2 * unit @ pivots.T, 0))
    home = distance.argmin(axis=1)
    nearest = distance[np.arange(len(unit)), home][:, None]
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    slack = 1e-6
    to_plane = distance**2 - nearest**2 <= 2 * between * reach + slack
    inside = (distance <= nearest + 2 * reach + slack) & to_plane
    inside[np.arange(len(unit)), home] = True
    return home, inside


def is_host(cell, other):
    """Whether vectors of the ``other`` cell visit this one; of two cells exactly one is the host, and each is its own."""
    return (cell > other) == ((cell + other) % 2 == 1)


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which leads from each place to the first of its group, after the groups of ``i`` and ``j`` are joined pairwise."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


class Cell:
    """The vectors of one cell, their links and groups. Visitors are compared as they come and are not kept."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, similarity: float):
        self.similarity, self.reach = similarity, math.sqrt(2 - 2 * similarity)
        self.pivots = unit[::BLOCK]
        home, inside = self._place(unit)
        order = np.argsort(home, kind="stable")
        self.ids, self.copies, self.unit = ids[order], copies[order], unit[order]
        self.starts = np.searchsorted(home[order], np.arange(len(self.pivots) + 1))
        self.links, self.root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in self._near(self.unit, inside[order], among_own=True):
            self.links += np.bincount(i, self.copies[j], len(ids)).astype(np.int64) + np.bincount(j, self.copies[i], len(ids)).astype(np.int64)
            self.root = join_groups(self.root, i, j)

    def _place(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [cells_within_reach(unit[k : k + 8 * BLOCK], self.pivots, self.reach) for k in range(0, len(unit), 8 * BLOCK)]
        return np.concatenate([home for home, _ in parts]), np.concatenate([inside for _, inside in parts])

    def _near(self, unit: np.ndarray, inside: np.ndarray, among_own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of own vectors and of these that are similar, some at a time; among its own each pair comes once."""
        for pivot, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            others = np.flatnonzero(inside[:, pivot])
            if among_own:
                others = others[others >= start]
            for a in range(start, end, BLOCK):
                for b in range(0, len(others), BLOCK):
                    some = others[b : b + BLOCK]
                    i, j = np.nonzero(self.unit[a : min(a + BLOCK, end)] @ unit[some].T >= self.similarity)
                    i, j = i + a, some[j]
                    if among_own:
                        i, j = i[i < j], j[i < j]
                    if len(i):
                        yield i, j

    def visit(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray) -> pd.DataFrame:
        """Links of visitors to the cell's own vectors."""
        own, links = len(self.ids), np.zeros(len(ids), dtype=np.int64)
        root = np.append(self.root, own + np.arange(len(ids)))
        for i, j in self._near(unit, self._place(unit)[1]):
            self.links += np.bincount(i, copies[j], own).astype(np.int64)
            links += np.bincount(j, self.copies[i], len(ids)).astype(np.int64)
            root = join_groups(root, i, own + j)
        self.root, linked = root[:own], links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": self.ids[root[own:][linked]]})

    def own_links(self) -> pd.DataFrame:
        linked = self.links > 0
        return pd.DataFrame({"id": self.ids[linked], "links": self.links[linked], "root": self.ids[self.root[linked]]})


def compare_cells(keys: list[str], dtype, similarity: float):
    """A function for ``mapInPandas`` that finds the links in every cell, given rows sorted by ``keys`` with visitors last."""

    def parts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(b"".join(rows.v), dtype=dtype).reshape(len(rows), -1)
        return rows.id.to_numpy(), rows.copies.to_numpy(), _unit(vectors)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, cell = None, [], None

        def filled() -> Cell:
            return cell or Cell(*(np.concatenate(x) for x in zip(*waiting)), similarity)

        for batch in batches:
            for now, rows in batch.groupby(keys, sort=False):
                if now != key:
                    if waiting:
                        yield filled().own_links()
                    key, waiting, cell = now, [], None
                own, visitors = rows[~rows.visits], rows[rows.visits]
                if len(own):
                    waiting.append(parts(own))
                if len(visitors) and waiting:
                    cell = filled()
                    yield cell.visit(*parts(visitors))
        if waiting:
            yield filled().own_links()

    return run


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``df``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels and at least this cosine are linked. A vector that is null, empty or zero, holds a null or
    non-finite component or has no label links with nothing. Vectors of different dimension never link. ``component_id`` is
    the smallest id that links lead to. Ids should be unique. An empty table gives an empty result.
    """
    kind = df.schema[vector_col].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    vector = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    is_usable = F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    usable = rows.where(is_usable)
    # Equal vectors are compared once.
    classes = stored(
        usable.withColumn("dims", F.size("v")).groupBy("label", "dims", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    pivots = choose_pivots(classes)
    reach = math.sqrt(2 - 2 * similarity)
    dtype = np.float32 if single else np.float64

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["label", "dims"]):
                if key in pivots:
                    home, inside = cells_within_reach(_unit(part.v), pivots[key], reach)
                    row, cell = np.nonzero(inside & is_host(np.arange(len(pivots[key])), home[:, None]))
                else:
                    row, home = np.arange(len(part)), np.zeros(len(part), dtype=int)
                    cell = home
                placed = part[["id", "copies", "label", "dims"]].iloc[row]
                data = [np.asarray(v, dtype=dtype).tobytes() for v in part.v]
                yield placed.assign(home=home[row], cell=cell, v=[data[k] for k in row])

    placed = classes.mapInPandas(place, "id bigint, copies bigint, label int, dims int, home int, cell int, v binary")
    # Cells too large for a task are cut, and their parts visit each other as cells do.
    keys = ["label", "dims", "cell"]
    parts = F.ceil(F.count(F.lit(1)) * F.greatest("dims", F.lit(LEAST_DIMS)) / CELL_NUMBERS).cast("int")
    large = placed.where("home = cell").groupBy(*keys).agg(parts.alias("parts")).where("parts > 1")
    cut = placed.join(F.broadcast(large), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = cut.withColumns({"own": F.pmod(F.xxhash64("id"), "parts"), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    elsewhere = F.col("home") != F.col("cell")
    work = cut.where(elsewhere | is_host(F.col("part"), F.col("own"))).select(
        *keys, "part", (elsewhere | (F.col("part") != F.col("own"))).alias("visits"), "id", "copies", "v"
    )
    keys.append("part")
    found = stored(
        work.repartition(*keys).sortWithinPartitions(*keys, "visits")
        .mapInPandas(compare_cells(keys, dtype, similarity), "id bigint, links bigint, root bigint"),
        "vector-links",
    )
    groups = components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, F.col("id") == F.col("node"), "left")
    # Rows find their class by a digest, so that vectors are not sent again.
    digest = F.unhex(F.sha2(F.concat_ws(",", F.transform("v", lambda x: F.when(x == 0, "0").otherwise(x.cast("string")))), 256))
    per_class = classes.withColumn("digest", digest).drop("v").join(links, "id", "left").select(
        "label", "digest", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("id", "label", F.when(is_usable, digest).alias("digest")).join(per_class, ["label", "digest"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links and component among those of its label."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
