"""Exact deduplication by sorting whole texts.

Sampled splitters deal the rows out by the normalised text, each slice is sorted
externally, and equal texts then lie next to each other, where the window
operator compares neighbours in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import documents, free_name, lower_ascii, whole

# Splitters hold this much of a text; a hash of the whole text orders texts that begin alike.
SPLITTER_CHARS = 48


def _common_texts(df: DataFrame, norm, id_col: str, slices: int) -> DataFrame | None:
    """Texts with more copies than half a slice holds, with their kept id and count.

    There are fewer than two for each slice, so the result is safe to broadcast.
    Copies are combined before the shuffle, and whole texts are the grouping key.
    """
    hashes = df.select(F.xxhash64(norm).alias("h"))
    share = max(1, df.count() // (2 * slices))
    common = [r.h for r in hashes.groupBy("h").count().where(F.col("count") > share).select("h").collect()]
    if not common:
        return None
    return (
        df.where(F.xxhash64(norm).isin(common))
        .groupBy(norm.alias("norm"))
        .agg(F.max(id_col).alias("id"), F.count(F.lit(1)).alias("n"))
        .select(F.sha2("norm", 256).alias("sha"), "id", "n")
    )


def mark_copies(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """Every row of ``df`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z. Of equal
    texts the row with the smallest (or largest) id stays. A null text counts as
    empty, and empty texts equal each other. A null id stays only where its group has no
    other. Of rows repeated whole, id included, exactly one stays. An empty table
    gives an empty result. Input columns that have one of the four names are replaced.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    df = df.drop("keep_id", "group_size", "kept", "text_sha256")
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    norm = lower_ascii(whole(F.col(text_col)))
    signed = F.col(id_col) if keep == "largest" else -F.col(id_col)
    rank_id, head, mix, body, sha = (free_name(df, x) for x in ("_rank_id", "_head", "_mix", "_body", "_sha"))
    rows = df.withColumn(rank_id, signed)
    common = _common_texts(rows, norm, rank_id, slices)

    rows = rows.withColumns({sha: F.sha2(norm, 256), body: norm})
    c_sha, c_id, c_n = (free_name(rows, x) for x in ("_c_sha", "_c_id", "_c_n"))
    if common is not None:
        known = common.toDF(c_sha, c_id, c_n)
        rows = rows.join(F.broadcast(known), F.col(sha) == F.col(c_sha), "left").drop(c_sha)
    else:
        rows = rows.withColumns({c_id: F.lit(None).cast("bigint"), c_n: F.lit(None).cast("bigint")})
    # Rows of a common text need no comparison: they travel without a key text, spread by id.
    is_common = F.col(c_n).isNotNull()
    rows = rows.withColumn(body, F.when(~is_common, F.col(body))).withColumns(
        {
            head: F.substring(body, 1, SPLITTER_CHARS),
            mix: F.when(is_common, F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(body)),
        }
    )
    equal = Window.partitionBy(head, mix, body)
    first = equal.orderBy(F.col(rank_id).desc_nulls_last())
    marked = rows.repartitionByRange(slices, head, mix).withColumns(
        {
            "keep_id": F.first(rank_id).over(first),
            "group_size": F.count(F.lit(1)).over(equal),
            "kept": F.row_number().over(first) == 1,
        }
    )
    best = F.coalesce(c_id, "keep_id")
    return marked.select(
        *df.columns,
        (best if keep == "largest" else -best).alias("keep_id"),
        F.coalesce(c_n, "group_size").alias("group_size"),
        (F.col("kept") & (~is_common | F.col(rank_id).eqNullSafe(F.col(c_id)))).alias("kept"),
        F.col(sha).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies; of each group the one with the largest id stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return mark_copies(docs, keep="largest").drop("text")
