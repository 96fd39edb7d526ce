"""From raw documents to training sequences, one written table a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalerts.llm import packing, quality
from hostalerts.llm.exact_dedup import drop_exact_copies
from hostalerts.llm.near_dedup import drop_near_copies
from hostalerts.llm.queries import END_OF_DOCUMENT, GOOD_ENOUGH, vocabulary
from hostalerts.llm.repeated_spans import cut_repeats
from hostalerts.llm.rows import table
from hostalerts.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic and poor documents, judged by a model of the rated ones."""
    model = quality.fit_grades(quality.rated_documents(docs, table(spark, folder, "labels")))
    return quality.grade(docs, model).where(F.col("p_good") >= GOOD_ENOUGH).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_variants(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (0.8 of their shingles shared)."""
    return drop_near_copies(docs, percent=80)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stand in earlier documents."""
    cut = cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_variants),
    ("repeated_passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
