"""Streaming log ingest: every line of rotated log files into a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripgrid.sources.index import SearchIndex
from tripgrid.streaming.runner import start

LOG_DOCUMENT = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)


def log_line_stream(spark: SparkSession, root: str, log_type: str, max_files: int | None = None) -> DataFrame:
    """Lines of new log files under ``root`` (any depth), unparsed, tagged with ``log_type``.

    Spark's file source picks up new files, not lines appended to a file it has
    seen, so this follows a folder of rotated files.  ``file_path`` is the file's
    path below ``root``; ``block`` is where the part of the file that a line was
    read in begins, as large files are read by several tasks.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    base = root.rstrip("/").removeprefix("file:")
    return reader.load(root).select(
        F.regexp_extract("_metadata.file_path", r"\Q" + base + r"\E(/.*)$", 1).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        F.lit(log_type).alias("type"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Lines of whole files with their 1-based ``line_no``.

    Lines are numbered inside each block, and the lines of the file's earlier
    blocks are added, so no task needs a whole file.
    """
    placed = batch.withColumn("_read", F.monotonically_increasing_id())
    before = W.partitionBy("file_path").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = (
        batch.groupBy("file_path", "block").agg(F.count("*").alias("lines"))
        .select("file_path", "block", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("_before"))
    )
    in_block = F.row_number().over(W.partitionBy("file_path", "block").orderBy("_read"))
    numbered = placed.withColumn("_place", in_block).join(blocks, ["file_path", "block"])
    return numbered.select("file_path", (F.col("_before") + F.col("_place")).alias("line_no"), "line", "type")


def index_log_lines(lines: DataFrame, index: SearchIndex, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each line of a log stream to ``index``; the document id is the file path and line number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = number_lines(batch).withColumn("doc_id", F.concat_ws(":", "file_path", F.col("line_no").cast("string")))
        index.write_batch(docs, batch_id, "doc_id")

    return start(lines.writeStream.foreachBatch(write), checkpoint, once)
