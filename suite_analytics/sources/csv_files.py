"""CSV result files read by path.

Quoted fields may span lines, so whether a line end closes a record depends on all
quotes before it in the file. Files are nevertheless read in splits, many tasks to a
large file: each line's quotes are counted, the counts of whole splits are added up per
file, and from their parity every line knows whether a quote is open where it begins.
Only lines of records that span several are then grouped. From there on the records are
checked and typed like uploaded lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suite_analytics.session import reliable
from suite_analytics.sources.uploads import executions_of, parsed_uploads, upload_validation


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the files at ``path`` with their place: ``file``, ``split``, ``row``, ``line`` and ``quotes``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    # Rows are numbered as they are read, so the numbers are kept before anything is shuffled.
    return reliable(lines.withColumn("quotes", F.expr("length(line) - length(replace(line, '\"', ''))")))


def csv_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, files) of ``csv_lines``.

    Records have ``file``, their place (``split``, ``row``) and ``line``, which holds line ends if the
    record spans several; carriage returns at line ends and empty lines are dropped. Files have
    ``file`` and ``closed``, false when a quote is still open at the end. Of such a file only
    the records within one line are listed, since a longer one may be all that follows a stray quote.
    """
    per_split = lines.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    # One row per split from here on: a few thousand for a file of a terabyte.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = per_split.select("file", "split", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("before"))
    files = per_split.groupBy("file").agg((F.sum("quotes") % 2 == 0).alias("closed"))

    earlier = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.join(files, "file").join(splits, ["file", "split"]).withColumn(
        "open", (F.col("before") + F.coalesce(F.sum("quotes").over(earlier), F.lit(0))) % 2 == 1)
    continued = F.col("open") != (F.col("quotes") % 2 == 1)
    place = F.struct("split", "row")
    whole = placed.where(~F.col("open") & ~continued).select("file", "split", "row", "line")

    # Lines of longer records: each belongs to the last one before it at which a record begins.
    parts = placed.where(F.col("closed") & (F.col("open") | continued)).withColumn("begin", F.when(~F.col("open"), place))
    until = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("begin", F.last("begin", ignorenulls=True).over(until))
    last_begin = parts.groupBy("file", "split").agg(F.max("begin").alias("last"))
    carried = last_begin.select("file", "split", F.last("last", ignorenulls=True).over(before).alias("carried"))
    joined = parts.join(carried, ["file", "split"]).groupBy("file", F.coalesce("begin", "carried").alias("begin")).agg(
        F.sort_array(F.collect_list(F.struct("split", "row", "line"))).alias("lines"))
    spanning = joined.select("file", "begin.split", "begin.row", F.array_join("lines.line", "\n").alias("line"))
    records = whole.union(spanning).withColumn("line", F.regexp_replace("line", "\r+$", "")).where("line <> ''")
    return records, files


def _files_at(spark: SparkSession, path: str) -> DataFrame:
    """Every ``file`` at ``path`` and its ``file_name``, those of zero bytes too, which Spark lists but reads no row of."""
    name = F.element_at(F.split("file", "/"), -1)
    return spark.createDataFrame([(file,) for file in spark.read.text(path).inputFiles()], "file string").withColumn(
        "file_name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def load_csv_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the executions of all valid files below ``target`` and return them.

    ``path`` is a file, a folder or a pattern. ``target`` must not hold earlier results. A file
    that is empty, lacks a required column, leaves a quote open, or has a line with the wrong number of
    fields or an unreadable value is rejected whole. ``target/rejected`` lists these files with every
    missing column, ``target/executions`` holds one row per record of the others.
    """
    records, read = csv_records(csv_lines(spark, path))
    records = reliable(records)
    first = records.groupBy("file").agg(F.min(F.struct("split", "row")).alias("first"))
    # The header is line 0 of its file; the order of the others does not matter.
    lines = records.join(first, "file").select(
        F.col("file").alias("upload_id"), F.when(F.struct("split", "row") == F.col("first"), 0).otherwise(1).alias("line_no"), "line")
    files = reliable(_files_at(spark, path).join(read, "file", "left").select(
        F.col("file").alias("upload_id"), "file_name", F.coalesce("closed", F.lit(True)).alias("closed")))
    verdict = reliable(
        upload_validation(lines, files).join(files.select("upload_id", "closed"), "upload_id")
        .withColumn("accepted", F.col("accepted") & F.col("closed")))
    verdict.where("not accepted").select("file_name", "missing_columns", "bad_lines", (~F.col("closed")).alias("open_quote")) \
        .write.parquet(f"{target}/rejected")
    typed, _ = parsed_uploads(lines)
    accepted = verdict.where("accepted").select("upload_id", "file_name")
    rows = executions_of(typed)
    rows.join(accepted, "upload_id").select("file_name", *rows.drop("upload_id", "line_no").columns).write.parquet(f"{target}/executions")
    return spark.read.parquet(f"{target}/executions")
