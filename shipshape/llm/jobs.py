"""The corpus operators applied to the corpus tables.

Every job takes the session and the folder with the tables and returns its
whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.conversations import format_chats
from shipshape.llm.exact_copies import exact_copies
from shipshape.llm.jaccard_join import jaccard_components
from shipshape.llm.language import label_languages, learn_languages
from shipshape.llm.licenses import find_licenses
from shipshape.llm.mixing import mix_sources, word_count
from shipshape.llm.near_vectors import near_vectors
from shipshape.llm.phrases import collocations
from shipshape.llm.pieces import Vocabulary, encode_pieces
from shipshape.llm.quality import fit_quality, score_quality
from shipshape.llm.repeats import remove_repeats
from shipshape.llm.top_k import top_k
from shipshape.sources.tables import read_table


def weighed_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Mix sources; documents marked good weigh 2, bad ones 0.5 and the rest 1.

    Words are counted before the join, so that no text is shuffled.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return mix_sources(sizes.join(marks, "doc_id", "left").withColumn("weight", weight), quality=F.col("weight"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when the sources are mixed 5 : 2 : 1."""
    return weighed_mix(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another and which one stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def in_learning_fold() -> Column:
    """Two thirds of the documents may be learned from; the rest measures what was learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    fold = in_learning_fold()
    model = fit_quality(docs.where(fold), read_table(spark, data_dir, "labels").where(fold))
    return score_quality(docs, model).select(
        "doc_id", (~fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    fold = in_learning_fold()
    model = learn_languages(docs.where(fold))
    return label_languages(docs, model).select("doc_id", (~fold).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in SentencePiece tokens, checked by decoding them."""
    return encode_pieces(read_table(spark, data_dir, "documents"), default_vocabulary())


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings closest to every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return jaccard_components(read_table(spark, data_dir, "documents"), words_per_gram=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), min_count=30, top=2000)
