"""Comparing the members of cells pair by pair, with large cells cut into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, id_col: str, most: int) -> DataFrame:
    """Members of cells with ``n`` rows, repeated for every two blocks that meet.

    A cell of up to ``most`` rows is one block. A larger one is dealt into several by
    a hash of the id, and each pair of blocks (``low``, ``high``) becomes work of its own.
    """
    blocks = F.ceil(F.col("n") / most).cast("int")
    return (
        members.withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "n")
    )


def cell_pairs(block: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within one block, or between two."""
    if low == high:
        return np.triu_indices(len(block), 1)
    i, j = np.meshgrid(np.flatnonzero(block == low), np.flatnonzero(block == high))
    return i.ravel(), j.ravel()


def links_of(ids: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame | None:
    """For each member with links how many rows they lead to, and the smallest id they reach within the cell."""
    if not len(i):
        return None
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, cut anew so that no group is spread over two frames."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        last = len(batch) - int(same[::-1].argmin()) if not same.all() else 0
        if last:
            yield pd.concat([*rest, batch.iloc[:last]], ignore_index=True)
            rest = []
        elif rest and not (rest[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        rest.append(batch.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def each_cell(compare: Callable[[pd.DataFrame], pd.DataFrame | None], keys: list[str]):
    """A function for ``mapInPandas`` that compares the rows of every cell, given rows sorted by ``keys``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            cuts = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy())
            cells = (rows.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(rows)]) if b > a + 1)
            if found := [links for cell in cells if (links := compare(cell)) is not None]:
                yield pd.concat(found)

    return run
