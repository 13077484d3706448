"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept. Its result is written as a table and
read back, so a lost executor never repeats an earlier stage.

Null and empty texts count as bad prose and go in the first stage, if the model was taught so.
Repeated rows share one fate until the mix, which counts each row. A row without an id is in no
group of near duplicates and in no leak, so only the first stage and the mix can leave it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from suite_analytics.llm.decontamination import benchmark_leaks
from suite_analytics.llm.jobs import held_out
from suite_analytics.llm.near_duplicates import near_duplicates
from suite_analytics.llm.quality_model import score_quality, train_quality_model
from suite_analytics.llm.secrets import redact_secrets
from suite_analytics.llm.source_mix import mix_sources
from suite_analytics.session import reliable

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_DEFAULT = "67108864b"


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python by 4 MB instead of 10,000 rows, so that memory depends on the longest text alone.

    A limit that the session already has stays.
    """
    if spark.conf.get(BATCH_BYTES) == SPARK_DEFAULT:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network scores 0.7 or more."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_quality(docs, train_quality_model(docs, labels)).where("score >= 0.7").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    limit_batches(spark)
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their text."""
    limit_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``size`` and ``taken`` in words; more than ``size`` means repeats.

    Rows are numbered first, so that those without an id or with a repeated one are found again.
    """
    numbered = reliable(docs.withColumn("_row", F.monotonically_increasing_id()))
    documents, _ = mix_sources(numbered, carry=("_row",))
    return numbered.join(documents.where("taken > 0").select("_row", "size", "taken"), "_row").select(*docs.columns, "size", "taken")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable(stage(spark, docs, sf_dir))
    return docs
