"""Find benchmark items that leaked into documents.

A leak is a window of a document, as long as a benchmark item, that is nearly equal to
it. Windows are taken wherever a document holds one of a few rare shingles of an item, of
which every similar window has at least one. Each window gets a 64-bit SimHash of its
shingles, weighted by their length. Fingerprints are looked up in a multi-index: cut
into eight blocks, two fingerprints within 23 bits of each other differ by at most two bits
in one block, so listing every item under all block values within two bits finds all
items within that radius. An exact comparison of weighted shingles then decides.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from suite_analytics.session import reliable

RADIUS = 23
#: Benchmark anchors that are sent to every task at a time. For each further block of anchors the documents are read again.
MAX_BROADCAST_ANCHORS = 200_000
_SPACE = " \t\n\x0b\f\r"


def _normal(text: Column) -> Column:
    """Lower-case text with single spaces between its words."""
    trimmed = F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE))
    return F.regexp_replace(trimmed, "[ \\x09-\\x0D]+", " ")


def _shingles(words: str, size: int) -> Column:
    """Distinct (hash, weight) of every run of ``size`` words; the weight is the run's number of characters."""
    return F.expr(
        f"array_distinct(transform(sequence(1, greatest(size({words}) - {size - 1}, 1)), "
        f"i -> struct(xxhash64(slice({words}, i, {size})) as h, length(array_join(slice({words}, i, {size}), ' ')) as w)))")


def _simhash(shingles: str) -> Column:
    """Bit i is set where the weights of shingles with bit i outweigh the others."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, i) -> bits | shiftleft(cast(aggregate({shingles}, 0L, "
        "(sum, s) -> sum + if(getbit(s.h, i) = 1, s.w, -s.w)) > 0 as bigint), i))")


def _near_block_values() -> Column:
    """All differences of at most two bits in a block of eight."""
    ones = [1 << i for i in range(8)]
    return F.array(*map(F.lit, [0, *ones, *(a | b for a in ones for b in ones if a < b)]))


def _weight(shingles: str) -> Column:
    return F.expr(f"aggregate({shingles}, 0L, (sum, s) -> sum + s.w)")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per leak: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Case and white space don't count. An item shorter than a shingle is one
    shingle, and a document shorter than an item is one window. Each document and item give one
    row, the best window. Null and empty texts have no leaks; repeated rows count once.
    """
    items = (
        benchmark.select("item_id", F.split(_normal(F.col("text")), " ").alias("words")).where("words[0] <> ''")
        .select("item_id", "words", F.size("words").alias("n_words"), F.explode(F.array(_shingles("words", shingle_words))).alias("shingles"))
        .withColumn("print", _simhash("shingles")))
    anchors = reliable(_anchors(items, shingle_words, similarity))
    blocks_of_anchors = anchors.count() // MAX_BROADCAST_ANCHORS + 1
    few = blocks_of_anchors == 1

    begin = F.expr("greatest(least(position - offset, size(words) - n_words), 0)")

    def windows_at(anchors: DataFrame) -> DataFrame:
        # Each text is split once; a hit looks only at the words around it.
        return (
            docs.select("doc_id", F.split(_normal(F.col("text")), " ").alias("words"))
            .select("doc_id", "words", F.posexplode("words").alias("position", "word")).join(F.broadcast(anchors), "word")
            .where(F.expr(f"array_join(slice(words, position + 1, least({shingle_words}, n_words)), ' ') = shingle"))
            .select("doc_id", "words", "n_words", begin.alias("first_word"))
            .select("doc_id", "n_words", "first_word", F.expr("slice(words, first_word + 1, n_words)").alias("window")))

    # A shuffle by word would copy a whole text for each of its words, so anchors come to the texts, block by block.
    block_of = F.pmod(F.xxhash64("shingle"), F.lit(blocks_of_anchors))
    windows = reduce(DataFrame.union, [windows_at(anchors.where(block_of == i)) for i in range(blocks_of_anchors)]).distinct()
    windows = windows.select("doc_id", "n_words", "first_word", F.explode(F.array(_shingles("window", shingle_words))).alias("shingles")) \
        .withColumn("print", _simhash("shingles"))

    block = lambda value: F.expr(f"cast(shiftrightunsigned({value}, 8 * block) & 255 as int)")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(7)))
    index = items.select("n_words", F.col("print").alias("item_print")).distinct() \
        .withColumn("block", blocks).withColumn("near", F.explode(_near_block_values())) \
        .select("n_words", "block", block("item_print").bitwiseXOR(F.col("near")).alias("value"), "item_print")
    prints = items.select("n_words", F.col("print").alias("item_print"), "item_id", F.col("shingles").alias("item_shingles"))
    found = (
        windows.withColumn("block", blocks).withColumn("value", block("print")).join(index if few else index.hint("merge"), ["n_words", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .drop("block", "value").distinct().join(prints, ["n_words", "item_print"])
        .withColumn("common", F.array_intersect("shingles", "item_shingles")))
    common = _weight("common")
    exact = common / (_weight("shingles") + _weight("item_shingles") - common)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first"), "n_words")).alias("best")
    return (
        found.withColumn("similarity", exact).where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id").agg(best)
        .select("doc_id", "item_id", (-F.col("best.first")).alias("first_word"), "best.n_words", "best.similarity"))


def _anchors(items: DataFrame, size: int, similarity: float) -> DataFrame:
    """Shingles of which every window similar enough to an item has at least one.

    Such a window lacks at most ``1 - similarity`` of the item's weight, so shingles that
    weigh more than that are enough. Those that start with long words are taken, because
    they are rare.
    """
    runs = items.select("item_id", "n_words", "words", F.posexplode(F.expr(
        f"transform(sequence(1, greatest(size(words) - {size - 1}, 1)), i -> array_join(slice(words, i, {size}), ' '))")).alias("offset", "shingle"))
    rare_first = Window.partitionBy("item_id", "words").orderBy(F.length("word").desc(), "shingle")
    return (
        runs.groupBy("item_id", "words", "n_words", "shingle").agg(F.collect_set("offset").alias("offsets"))
        .withColumn("word", F.substring_index("shingle", " ", 1)).withColumn("weight", F.length("shingle"))
        .withColumn("before", F.sum("weight").over(rare_first) - F.col("weight"))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("item_id", "words")))
        .where(F.col("before") <= (1 - similarity) * F.col("total"))
        .select("word", "shingle", "n_words", F.explode("offsets").alias("offset")).distinct())
