"""The corpus pipeline: from raw documents to a tokenized, deduplicated mix.

Each stage takes the documents that its predecessor kept, written as Parquet
in between, and returns documents in the same columns; the last returns their
tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.exact_copies import exact_copies
from shipshape.llm.jaccard_join import jaccard_components
from shipshape.llm.jobs import default_vocabulary, weighed_mix
from shipshape.llm.pieces import encode_pieces
from shipshape.llm.quality import add_quality, fit_quality
from shipshape.llm.work import possible_rows, without_ids, written
from shipshape.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by a classifier fitted to the marked ones.

    Null texts are judged as empty ones. Without a good mark all documents stay.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return add_quality(docs, model, score_col="__score").where("__score >= 0.5").drop("__score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts.

    Of rows that repeat both id and text one stays; rows that share only their
    id are judged one by one. Null texts are copies of empty ones. Rows without
    an id can't be told apart by the decisions, so they all stay.
    """
    decisions = written(exact_copies(docs).select("doc_id", "kept", "text_sha256"), "exact-copies")
    kept = decisions.where("kept").select("doc_id", "text_sha256")
    per_id = decisions.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
    touched = written(per_id.where("n > 1 OR n_kept = 0"), "touched-ids")
    # Ids that occur once need no text to be looked at again.
    repeated = touched.where("n > 1 AND n_kept > 0").select("doc_id")
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    settled = (
        possible_rows(docs, repeated, "doc_id")
        .withColumn("__sha256", F.sha2(lowered, 256))
        .join(kept.join(repeated, "doc_id").toDF("__id", "__kept"), F.expr("doc_id = __id AND __sha256 = __kept"), "left_semi")
        .dropDuplicates(["doc_id", "__sha256"])
        .drop("__sha256")
    )
    return without_ids(docs, touched.select("doc_id"), "doc_id").unionByName(settled)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences.

    Rows that share an id are one document. Texts without words are no copies;
    rows without an id all stay.
    """
    groups = jaccard_components(docs, words_per_gram=5, percent=80)
    copies = written(groups.where("doc_id > component_id").select("doc_id"), "near-copies")
    return without_ids(docs, copies, "doc_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares.

    Rows that share an id, or have none, are repeated alike. Documents without
    words are left out.
    """
    taken = weighed_mix(docs, read_table(spark, sf_dir, "labels"))
    copies = taken.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__id", "__copies", "__copy")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document of the mix."""
    return encode_pieces(docs, default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep good texts", keep_good_texts),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
