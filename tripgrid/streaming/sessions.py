"""User sessions from a stream of bookings in which any row may come late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripgrid.operators.guests import MINUTES_BETWEEN, booking_sessions, join_sessions
from tripgrid.streaming.runner import start

SESSIONS = "user_id int, started timestamp, ended timestamp, bookings long"


def record_sessions(stream: DataFrame, out: str, checkpoint: str, minutes: int = MINUTES_BETWEEN, once: bool = True) -> StreamingQuery:
    """Store the sessions within each micro-batch of ``stream`` under ``out``.

    Windows in Spark's state store close at a watermark and lose what comes later; here bookings
    weeks late still count, and can join two sessions into one.  So nothing is closed:
    :func:`read_sessions` joins what the batches found.  A batch that is run again after a
    stop replaces its own folder.
    """
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        booking_sessions(batch, minutes).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return start(stream.writeStream.foreachBatch(write), checkpoint, once)


def read_sessions(spark: SparkSession, out: str, minutes: int = MINUTES_BETWEEN) -> DataFrame:
    """``(user_id, started, ended, bookings)`` of all sessions that :func:`record_sessions` stored under ``out``."""
    return join_sessions(spark.read.schema(SESSIONS).parquet(out), minutes)
