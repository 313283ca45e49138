"""Log records with the lines below them, from raw log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RECORD = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) +([A-Z]+) +\[([^\[\]]+)\] (.*)$"
LINES_PER_PART = 50_000


def _record_time(text) -> Column:
    """The time at the start of a record; NULL for lines that are none."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss,SSS"))


def log_events(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, ts, level, thread, text)``: one row per log record of ``lines``.

    A record line has a real time, a level, a thread in brackets and a message; the lines
    below it, such as a stack trace, continue its text up to the next record of the file.
    Lines above a file's first record belong to none.  Each line finds its record inside its
    part of the file, or else it is the last one of the parts before, so a long file is
    shared by many tasks.  Copies of a line count once.
    """
    part = lambda name: F.regexp_extract("line", RECORD, name)
    parsed = lines.dropDuplicates(["file_path", "line_no"]).select(
        "file_path", "line_no", "line",
        F.floor(F.col("line_no") / LINES_PER_PART).alias("part"),
        _record_time(part(1)).alias("ts"),
        part(2).alias("level"), part(3).alias("thread"), part(4).alias("message"),
    )
    parsed = parsed.withColumn("record", F.when(F.col("ts").isNotNull(), F.col("line_no")))
    in_part = W.partitionBy("file_path", "part").orderBy("line_no")
    before = W.partitionBy("file_path").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parsed.groupBy("file_path", "part").agg(F.max("record").alias("last")).select(
        "file_path", "part", F.max("last").over(before).alias("earlier")
    )
    owned = (
        parsed.withColumn("own", F.max("record").over(in_part))
        .join(parts, ["file_path", "part"])
        .withColumn("event", F.coalesce("own", "earlier"))
        .where("event IS NOT NULL")
    )
    is_record = F.col("record").isNotNull()
    text = F.sort_array(F.collect_list(F.struct("line_no", F.when(is_record, F.col("message")).otherwise(F.col("line")).alias("text"))))
    return owned.groupBy("file_path", F.col("event").alias("line_no")).agg(
        *(F.max(F.when(is_record, F.col(c))).alias(c) for c in ("ts", "level", "thread")),
        F.array_join(F.transform(text, lambda x: x["text"]), "\n").alias("text"),
    )


def message_patterns(lines: DataFrame) -> DataFrame:
    """``(level, pattern, records, files, first_ts, last_ts)``: log records that differ only in their numbers.

    A pattern is a record's message with each run of digits written as ``#``.  Lines that are
    no records are left out.  Records are counted per file first, so a message that fills the
    logs is one row per task and file before it is shuffled.
    """
    part = lambda name: F.regexp_extract("line", RECORD, name)
    records = lines.select(
        "file_path", part(2).alias("level"), F.regexp_replace(part(4), "[0-9]+", "#").alias("pattern"), _record_time(part(1)).alias("ts")
    ).where("ts IS NOT NULL")
    per_file = records.groupBy("level", "pattern", "file_path").agg(
        F.count("*").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_file.groupBy("level", "pattern").agg(
        F.sum("records").alias("records"), F.count("*").alias("files"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
