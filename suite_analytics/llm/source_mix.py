"""Mix document sources to target weights with a low-discrepancy schedule.

Every source is a stream of words: its documents in a shuffled order, repeated as
often as its target allows. The streams are cut into blocks of equal size, and the
mix is a sequence of slots that take one block each. Slots are dealt to sources by
the van der Corput sequence: its points are mapped through the sources' cumulative
block counts, so any stretch of the mix, however short, holds the sources close to
their weights, and the whole mix holds them exactly.

No step needs a source in one task: documents get their place in the stream from
hash parts of bounded size, and slots get their rank from stretches of the schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from suite_analytics.session import reliable

WORD = "[^\\x20\\x09-\\x0D]+"
#: Documents of a source that are ordered in one task.
PART_ROWS = 10_000
#: Slots of the schedule that are ranked in one task.
STRETCH = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per ``source`` with ``source_size``. Sources in code-point
    order, null last, take the ``weights`` in turn and split ``share`` times all words
    by them. No target exceeds ``most`` times its source; the excess goes to the others
    by weight until none is above. Adds ``source_no``, ``weight`` and ``target``.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    numbered = sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
    turn = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod("source_no", F.lit(len(weights))))
    # Sources reach their limit in the order of limit / weight. The common level is the
    # first that the next source in this order can take; of equal sources, the first one's.
    by_limit = Window.orderBy("ratio", "source_no")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    leveled = (
        numbered.withColumn("weight", turn).withColumn("limit", most * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                                      F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no"))).over(Window.partitionBy()))
    )
    target = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit")
    return leveled.select("source", "source_no", "source_size", "weight", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 256,
    carry: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """The documents with what the mix takes of them, and the mix itself.

    ``docs`` has ``doc_id``, ``text`` and ``source``; of the others, those named in ``carry`` come with
    the first result, for instance a row number where ids are missing or repeated. The first
    result has every row's ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` and ``taken``, the words taken with repeats. The second has one row per piece
    of a document in a slot: ``slot``, ``source``, ``doc_id``, ``first_word`` and ``n_words``;
    read by ``slot`` and ``place``, it is the mix. Reruns give the same mix.

    Null sources are one source. Empty and null texts have size 0 and are never taken;
    repeated rows each count. An empty table gives two empty results.
    """
    sized = reliable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carry))
    spark = sized.sparkSession
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    goal = F.round("target").cast("long")
    slots_up_to = F.sum("slots").over(Window.orderBy("source_no"))
    sources = reliable(
        source_targets(per_source, weights, share, most)
        .join(per_source.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("goal", goal).withColumn("slots", F.ceil(F.col("goal") / block_words))
        .withColumn("first", slots_up_to - F.col("slots")))

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.col("rows") / PART_ROWS))
    parted = sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("part", part)
    part_ends = Window.partitionBy("source_no").orderBy("part")
    starts = parted.groupBy("source_no", "part").agg(F.sum("size").alias("words")) \
        .select("source_no", "part", (F.sum("words").over(part_ends) - F.col("words")).alias("part_start"))
    shuffled = Window.partitionBy("source_no", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = reliable(
        parted.join(starts, ["source_no", "part"])
        .withColumn("place", F.col("part_start") + F.sum("size").over(shuffled) - F.col("size"))
        .select("doc_id", "source", "source_no", "size", "source_size", "target", "goal", "place", *carry))

    # Each pass over a source's stream is cut at block bounds and ends at the source's goal.
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1))
    begin = F.col("pass") * F.col("source_size") + F.col("place")
    pieces = (
        placed.where("size > 0").withColumn("pass", passes).withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "goal")).where("begin < end")
        .withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
        .withColumn("from", F.greatest("begin", F.col("block") * block_words))
        .select("source_no", "source", "block", "doc_id", "place", "size", F.col("from").alias("at"),
                (F.col("from") - F.col("begin")).alias("first_word"),
                (F.least("end", (F.col("block") + 1) * block_words) - F.col("from")).alias("n_words")))
    # Slots grow with the corpus, but Spark estimates them by the few sources they are made from.
    mixed = pieces.join(_ranked_slots(sources).hint("merge"), ["source_no", "block"])

    taken = mixed.groupBy("source_no", "place", "size").agg(F.sum("n_words").alias("taken"))
    documents = placed.join(taken, ["source_no", "place", "size"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), *carry)
    return documents, mixed.select("slot", F.col("at").alias("place"), "source", "doc_id", "first_word", "n_words")


def _ranked_slots(sources: DataFrame) -> DataFrame:
    """Every slot with its source and its rank among that source's slots, which is the block it takes."""
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(int(total - 1).bit_length(), 1)
    # Point i of the van der Corput sequence is i with its bits reversed; the source whose
    # stretch of the cumulative block counts holds that point gets slot i.
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    runs = sources.where("slots > 0").select(
        "source_no", "first", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {STRETCH}"))).alias("run"))
    begin = F.col("first") + F.col("run") * STRETCH
    points = runs.repartition("source_no", "run").select(
        "source_no", F.explode(F.sequence(begin, F.least(begin + STRETCH, F.col("first") + F.col("slots")) - 1)).alias("point"))
    slots = points.select("source_no", slot.alias("slot")).withColumn("stretch", F.expr(f"slot div {STRETCH}"))
    earlier = Window.partitionBy("source_no").orderBy("stretch")
    counts = slots.groupBy("source_no", "stretch").agg(F.count("*").alias("n")).select(
        "source_no", "stretch", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    return slots.hint("merge").join(counts, ["source_no", "stretch"]).select("source_no", "slot", (F.col("before") + rank).alias("block"))
