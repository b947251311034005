"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it stored. All but the last return documents as they came in.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import exact_dedup, mixing, near_text, pieces, quality
from cabflow.llm.components import stored
from cabflow.llm.text import word_count


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in one, so that no name is taken twice."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(None).cast("int").alias("_"), *others).alias("_others"))


def as_they_were(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """Rows that :func:`set_aside` made, with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in used else F.col("_others").getField(c).alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labelled ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.with_quality(docs, model, into="_quality")
    return scored.where(F.col("_quality") >= quality.ACCEPTED).drop("_quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    marked = exact_dedup.mark_copies(set_aside(docs, "doc_id", "text"))
    return as_they_were(marked.where("kept"), docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Only the ids to drop are gathered, so documents pass through once.
    """
    found = near_text.near_duplicates(docs)
    dropped = found.where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    used = "doc_id", "text", "source"
    mixed = mixing.with_copies(set_aside(docs, *used).withColumn("size", word_count(F.col("text"))))
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return as_they_were(repeated, docs, *used)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, and whether they decode to its text."""
    decoded = pieces.encode(docs, pieces.default_model(), decoded="decoded")
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-").lower())
    return docs


if __name__ == "__main__":
    from cabflow.session import build_session

    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
