"""Clean a corpus and pack it for training: each stage works on what the one before it kept.

Toxic texts, texts without any language, all but one of each group of near
duplicates, and texts that hold benchmark items are dropped; the rest is packed
into sequences of equal length.

Null and empty texts are not toxic, but have no language. Repeated rows are
treated alike, and near duplicates are dropped by id, so rows that repeat a kept
id all stay. Columns besides doc_id, text and lang pass through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm import decontamination, language, near_duplicates, packing, toxicity
from pawgrid.llm.common import read
from pawgrid.operators.common import broadcast_checked
from pawgrid.session import checkpoint_dir

#: Near duplicates share this many per cent of their shingles of so many words.
SHINGLE_WORDS, SIMILARITY = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    scored = toxicity.score(docs, toxicity.train(docs, read(spark, sf_dir, "labels")))
    return scored.filter(F.col("toxicity.score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are written in some language."""
    found = language.identify(docs, language.train(docs))
    return found.filter(F.col("language.name") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates.duplicates(docs, SHINGLE_WORDS, SIMILARITY)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(broadcast_checked(others, near_duplicates.BROADCAST_ROWS), "doc_id", "left_anti").select(
        *docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item; a few words that some item consists of are no reason to drop a text."""
    found = decontamination.leaks(docs, decontamination.build_index(read(spark, sf_dir, "benchmark"), docs))
    proof = F.exists("leaks", lambda leak: leak["words"] >= decontamination.LEAST_WORDS)
    return found.filter(~proof).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{base}/corpus-{uuid.uuid4()}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
