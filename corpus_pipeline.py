"""Turn a table of raw documents into token sequences for training a language model.

Each stage takes what the one before it kept: drop texts of poor quality, keep one document of
each group of near duplicates, redact personal data, mix the sources to their target weights,
and encode the texts as pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.near_duplicates import drop_near_duplicates
from tripgrid.llm.personal_data import redact_personal_data
from tripgrid.llm.piece_lattice import encode_pieces
from tripgrid.llm.quality_rules import keep_good_texts
from tripgrid.llm.source_mixing import mix_sources
from tripgrid.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised quality rules keep."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 0.8 similar."""
    return drop_near_duplicates(docs, as_read=True)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; documents of scarce sources repeat."""
    return mix_sources(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with the piece ids of their texts.

    Workers live through all stages and keep what they remember, so here that is little.
    """
    return encode_pieces(docs, remembered=60_000)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixing", mixing),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
