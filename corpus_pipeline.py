"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage reads what the one before has kept. ``run`` stores every stage's
result, so that a lost executor costs the current stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubereport.llm import decontaminate, jobs, packing, quality, simhash, toxicity
from cubereport.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not predict to be toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that probably have an acceptable grade."""
    model = quality.fit_quality(docs, jobs.graded_labels(jobs.table(spark, sf_dir, "labels")), 3)
    return quality.grade_texts(docs, model).where("selected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs, shingle_words=3, max_distance=2))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontaminate.benchmark_overlaps(docs, jobs.table(spark, sf_dir, "benchmark"))
    return decontaminate.remove_contaminated(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
