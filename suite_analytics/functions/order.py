"""The place of every row in a sort order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suite_analytics.session import reliable

_ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in these bits


def with_place(rows: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` with a ``place`` from 0 on in the order of ``keys``.

    Rows are range-partitioned and sorted by the keys and kept that way; the sizes of the
    partitions before a row's own complete its place. Keys should tell rows apart, so that
    no partition must hold very many equal ones.
    """
    ordered = reliable(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_row", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("size"))
    # One row per partition, so a single ordered window is cheap and the table small enough to send.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before"))
    return ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        "place", F.col("_before") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)).drop("_part", "_row", "_before")
