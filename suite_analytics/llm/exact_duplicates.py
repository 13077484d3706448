"""Exact duplicates: equal texts up to white space, found without a hot task.

Equal texts are combined in three stages, each of which compares the full content:
every task first reduces its own rows to one per text (the map side of the
aggregation), then the copies of a text meet in ``salts`` groups per digest, and
last the few winners of these groups are combined. A text that a third of all rows
share therefore never lies in one task. The decision goes back to the documents the
same way, once per group, so that the lookup is spread as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SPACES = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    they are identical after replacing every run of white space by one space; a null
    text is an empty one. Of equal texts the row with the smallest id stays. ``text_sha256``
    is the digest of the text with single spaces.

    Repeated rows count separately in ``group_size`` and share one fate, as they have one
    id. Rows without an id are dropped in favour of an equal text that has one, and all
    stay if there is none. An empty table gives an empty result.
    """
    if not 1 <= salts <= 64:
        raise ValueError("salts must lie between 1 and 64")
    content = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ")
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")).select(
        "doc_id", "content", F.sha2("content", 256).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))

    salted = documents.groupBy("digest", "content", "salt").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    # Most texts are unique and need no answer: a document that finds none stays.
    answers = groups.where("group_size > 1").select(
        "digest", "keep_id", "group_size", F.explode(F.expr("filter(sequence(0, 63), s -> getbit(salts, s) = 1)")).alias("salt"))
    return documents.join(answers, ["digest", "salt"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
