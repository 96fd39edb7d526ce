"""The corpus operators over whole tables, with their production settings.

Each function takes the session and the folder of the tables.  Texts and token ids
are returned as digests, so that results of two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalerts.llm import bpe, packing, quality
from hostalerts.llm.chat_format import as_events, format_chats, loss_text, parse_turns
from hostalerts.llm.exact_dedup import exact_groups
from hostalerts.llm.language_id import fit_languages, predict_language
from hostalerts.llm.lexical_search import search
from hostalerts.llm.near_dedup import near_groups
from hostalerts.llm.repeated_spans import repeated_spans
from hostalerts.llm.rows import digest, table
from hostalerts.llm.source_audit import audit_sources
from hostalerts.llm.source_mix import mix_sources
from hostalerts.llm.url_filter import Rule, filter_urls
from hostalerts.llm.vector_search import nearest

#: Hosts and paths with a settled verdict.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]
END_OF_DOCUMENT = 2
#: Least chance of a good grade with which a document stays.
GOOD_ENOUGH = 0.6


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from them."""
    said: Column = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chats = format_chats(as_events(turns)).withColumn("turns", parse_turns(F.col("formatted")))
    chats = chats.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(said).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    groups = near_groups(table(spark, folder, "documents"))
    return groups.select(F.col("_id").alias("doc_id"), "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, then decode its tokens."""
    file = vocabulary("byte_bpe_50k.json")
    tokens = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
    return bpe.decode(tokens, file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade, and whether it is good enough to stay."""
    docs = table(spark, folder, "documents")
    model = quality.fit_grades(quality.rated_documents(docs, table(spark, folder, "labels")))
    graded = quality.grade(docs.select("doc_id", "text"), model).drop("text")
    return graded.withColumn("kept", F.col("p_good") >= GOOD_ENOUGH)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts."""
    groups = exact_groups(table(spark, folder, "documents"))
    return groups.select(F.col("_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by model."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when repeated passages of 100 bytes are cut out."""
    cut = repeated_spans(table(spark, folder, "documents"))
    return cut.select(
        F.col("_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of at most 4,096 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return audit_sources(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken for sources to reach their target weights."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select(F.col("_id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
