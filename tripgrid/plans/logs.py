"""Log jobs: searchable events from job log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators.log_events import log_events, message_patterns
from tripgrid.session import scratch_path
from tripgrid.sources.index import SearchIndex
from tripgrid.sources.lake import read_table


def index_log_events(spark: SparkSession, root: str, index: SearchIndex | None = None) -> DataFrame:
    """Write every log record, with the stack trace below it, to a search index; returns the index."""
    index = index or SearchIndex("log-events", path=scratch_path(spark, "log-events"))
    events = log_events(read_table(spark, root, "app_logs"))
    index.write_batch(events.withColumn("doc_id", F.concat_ws(":", "file_path", "line_no")), 0, "doc_id")
    return index.read(spark, events.schema)


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which log messages recur, apart from their numbers: how often, in how many files and since when."""
    return message_patterns(read_table(spark, root, "app_logs"))


# Reference SQL (DuckDB dialect).
LOG_MESSAGE_PATTERNS_SQL = r"""
WITH found AS (
  SELECT file_path, regexp_extract(line,
    '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]{3}) +([A-Z]+) +\[([^\[\]]+)\] (.*)$',
    ['at', 'ms', 'level', 'thread', 'message']) AS r FROM app_logs),
records AS (
  SELECT file_path, r.level AS level, regexp_replace(r.message, '[0-9]+', '#', 'g') AS pattern,
         TRY_CAST(r.at || '.' || r.ms AS TIMESTAMP) AS ts FROM found WHERE r.at <> '')
SELECT level, pattern, count(*) AS records, count(DISTINCT file_path) AS files, min(ts) AS first_ts, max(ts) AS last_ts
FROM records WHERE ts IS NOT NULL GROUP BY level, pattern
"""
