"""Streaming booking jobs: index every booking, keep the stay report current, export valid stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgrid.functions.dates import parse_day
from tripgrid.functions.stays import dominant_stay_type
from tripgrid.operators.bookings import bookings_in_year, with_nights
from tripgrid.operators.reports import stay_profile
from tripgrid.schemas import BOOKING_CORE_COLUMNS, BOOKINGS
from tripgrid.sources.files import CSV_READ, CSV_ROUND_TRIP
from tripgrid.sources.index import SearchIndex
from tripgrid.streaming.runner import start


def booking_csv_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New CSV files in ``folder`` (with a header) as an unbounded 20-column booking table.

    Quoted text may hold line breaks.
    """
    reader = spark.readStream.schema(BOOKINGS).options(**CSV_READ).option("header", "true").option("multiLine", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(folder)


def booking_parquet_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of bookings in ``folder`` as an unbounded table."""
    reader = spark.readStream.schema(BOOKINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_to_index(stream: DataFrame, index: SearchIndex, id_col: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each row of ``stream`` to ``index`` as a document with id ``id_col``.

    Rows are written unfiltered.  Because the id is the document id, replaying a
    batch after a restart overwrites instead of duplicating.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: index.write_batch(batch, batch_id, id_col))
    return start(writer, checkpoint, once)


def stay_profile_stream(bookings: DataFrame, year: int = 2017) -> DataFrame:
    """Running per-site stay-type counts of one check-in year (a streaming aggregate)."""
    counts = stay_profile(bookings_in_year(bookings, year), by=("site_name",))
    return counts.drop("most_popular_stay_type")


def publish_stay_report(stream: DataFrame, report_root: str, checkpoint: str, year: int = 2017, once: bool = True) -> StreamingQuery:
    """Keep the stay report for ``year`` current: after each batch the full report is written.

    The running counts live in the query's state store.  Each batch writes the
    whole report into its own ``reports/epoch=<batch id>`` folder (a replayed
    batch overwrites its folder) and then a commit record under ``commits``;
    ``read_stay_report`` reads the newest committed report.
    """
    counts = stay_profile_stream(stream, year)
    root = report_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        report = batch.withColumn("most_popular_stay_type", dominant_stay_type())
        report.write.mode("overwrite").parquet(f"{root}/reports/epoch={batch_id}")
        batch.sparkSession.createDataFrame([(batch_id,)], "committed long").write.mode("overwrite").json(
            f"{root}/commits/epoch={batch_id}"
        )

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, checkpoint, once)


def read_stay_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The newest committed stay report written by ``publish_stay_report``."""
    root = report_root.rstrip("/")
    commits = spark.read.schema("committed long").json(f"{root}/commits")
    latest = commits.agg(F.max("committed").alias("epoch")).first()["epoch"]
    return spark.read.parquet(f"{root}/reports/epoch={latest}")


def export_valid_stays_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append bookings of 2-30 nights as headerless CSV into one folder per check-in year.

    The file sink records committed files in its own log, so each input row is
    written exactly once across restarts.
    """
    valid = (
        with_nights(stream)
        .filter(F.col("nights").between(2, 30))
        .select(*BOOKING_CORE_COLUMNS, "nights", F.year(parse_day("srch_ci")).alias("year"))
    )
    writer = (
        valid.writeStream.format("csv")
        .options(**CSV_ROUND_TRIP)
        .option("header", "false")
        .partitionBy("year")
        .outputMode("append")
    )
    return start(writer, checkpoint, once, path=out)
