"""Named jobs of the text operators over a folder of corpus tables.

Each takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``conversations.parquet``,
``embeddings.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubereport.llm import (collocations, decontaminate, embeddings, language, neighbours, packing, pages, quality, shards, simhash,
                            toxicity)
from cubereport.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from the two labels: 0 poor text, 1 good but toxic, 2 good and clean."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def vocabulary_file() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def collocations_sql() -> str:
    """What ``language_phrases`` returns, in the SQL of DuckDB over a view named documents."""
    return (resources.files("cubereport.llm") / "collocations.sql").read_text(encoding="utf-8")


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of an acceptable grade and selection of every document, learned from four fifths of the ratings."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, graded_labels(table(spark, data_dir, "labels").where(~held_out(5, 0))), 3)
    return quality.grade_texts(docs.select("doc_id", "text"), model).drop("text").withColumn("held_out", held_out(5, 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out(5, 0)))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return decontaminate.benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), vocabulary_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str, count: int = 40) -> DataFrame:
    """The place of every document in ``count`` shuffled shards, read back from their files."""
    docs, path = table(spark, data_dir, "documents"), fresh_dir(spark, "shards")
    shards.write_shards(docs.select("doc_id", "text"), path, count)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id bigint, text string, slot bigint, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + shards.ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(4, 2)).select("doc_id", "text", "lang"))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "switched")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return pages.render_pages(table(spark, data_dir, "pages")).select("page_id", "url", "text")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with a cosine of 0.98 or more."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"), least_cosine=0.98)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    return collocations.mine_phrases(table(spark, data_dir, "documents"), top=2000, least_count=10, covering_percent=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, count=5)
