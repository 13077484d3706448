"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from suite_analytics.llm.decontamination import benchmark_leaks
from suite_analytics.llm.exact_duplicates import exact_duplicates
from suite_analytics.llm.lexical_search import best_documents
from suite_analytics.llm.near_duplicates import near_duplicates
from suite_analytics.llm.page_text import extract_main_text
from suite_analytics.llm.quality_model import score_quality, train_quality_model
from suite_analytics.llm.quality_rules import judge_documents
from suite_analytics.llm.repeated_sentences import remove_repeated_sentences
from suite_analytics.llm.repeated_substrings import remove_repeated_substrings
from suite_analytics.llm.secrets import find_secrets
from suite_analytics.llm.source_mix import mix_sources
from suite_analytics.llm.surrogates import replace_private_data

#: Spark leaves settings with "secret" in their name out of its logs.
SURROGATE_KEY_SETTING = "spark.corpus.surrogateSecret"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels no model is fitted on."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the similarity."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into a mix of one and a half times the corpus, by source weights 5, 2, 1."""
    documents, _ = mix_sources(_table(spark, tables_dir, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; from 0.7 on it counts as good."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, on shingles of four words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def documents_without_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_sentences(_table(spark, tables_dir, "documents"))


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it and its source pass."""
    return judge_documents(_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced.

    The key is the session setting ``spark.corpus.surrogateSecret``; without one, each run draws
    a new key, and its surrogates match those of no other run.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or secrets.token_hex(32)
    return replace_private_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones, as a digest."""
    cut = remove_repeated_substrings(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text that occurs more than once."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
