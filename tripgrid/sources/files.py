"""File sources and sinks: Avro, CSV, Parquet and text.

Writers never trim text: leading and trailing blanks are data.  NULL is written as
an empty field and an empty string as ``""``, so CSV round trips keep the two apart.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripgrid.session import AVRO, scratch_path

# CSV options shared by writers and readers so that values survive a round trip.
CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text with line breaks makes a file readable only from its start, so files stay small.
ROWS_PER_FILE = 1_000_000

# Reading: an unquoted empty field is NULL and a quoted one (``""``) the empty
# string.  The parser returns NULL for the former by itself; the null marker is
# set to a character that never occurs so the latter is not turned into NULL.
CSV_READ = {**CSV_ROUND_TRIP, "nullValue": "\u0000"}


def scan_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files (a folder or glob) with their embedded schema."""
    return spark.read.format(AVRO).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro files, replacing the dataset by default."""
    df.write.format(AVRO).mode(mode).save(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True, multiline: bool = False, infer: bool = True
) -> DataFrame:
    """CSV with a header.  Types come from ``schema`` or are inferred; without ``infer`` all columns are text.

    ``multiline`` allows quoted fields with line breaks; it makes each file one
    task, so the writers here bound the rows of a file.  A missing path is an
    error, raised as ``FileNotFoundError``.
    """
    reader = spark.read.options(**CSV_READ).option("header", header).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    try:
        return reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise


def export_csv(df: DataFrame, path: str, files: int = 1, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV with a header into exactly ``files`` files.

    The input is read and decoded in parallel and then shuffled into ``files``
    partitions (``coalesce`` would pull the whole read into those few tasks).
    ``files=1`` gives the single file a downstream tool expects; only that last
    write runs in one task, so large exports should raise ``files`` or use
    ``export_one_csv``.
    """
    out = df.repartition(files)
    out.write.options(**CSV_ROUND_TRIP).option("header", header).mode(mode).csv(path)


def _copy_into(target: str) -> Callable[[tuple[str, int]], None]:
    """Copies a file to its place, given in bytes, in the file ``target``."""

    def copy(part: tuple[str, int]) -> None:
        source, start = part
        with open(source, "rb") as rows, open(target, "r+b") as whole:
            whole.seek(start)
            shutil.copyfileobj(rows, whole, 1 << 20)

    return copy


def export_one_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a single CSV file with a header, in the new folder ``path``; all tasks write at once.

    Each task writes its rows to a file of its own first.  Their lengths tell where each
    belongs in the single file, and tasks copy them there.  Stores other than folders that
    all machines share can't write within a file, so there one task writes it.

    Returns whether a text holds a line break.  If none does, the file can be read by many
    tasks, each from any line on; otherwise only from its start (``multiline``).
    """
    breaks = Observation()
    texts = [F.col(name).rlike("[\\r\\n]") for name, kind in df.dtypes if kind == "string"]
    df = df.observe(breaks, F.max(F.coalesce(F.greatest(*texts, F.lit(False), F.lit(False)), F.lit(False))).alias("any"))
    path = path.removeprefix("file://").removeprefix("file:")
    parts = scratch_path(df.sparkSession, "csv-parts")
    if ":" in path.split("/")[0] or not os.path.isdir(os.path.dirname(parts)):
        export_csv(df, path)
        return bool(breaks.get["any"])

    os.makedirs(path)
    write_csv(df, parts)
    names = ['"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name for name in df.columns]
    unfinished = os.path.join(path, "_part-00000.csv")
    with open(unfinished, "wb") as whole:
        whole.write((",".join(names) + "\n").encode())
        end, places = whole.tell(), []
        for name in sorted(os.listdir(parts)):
            if name.startswith("part-"):
                places.append((os.path.join(parts, name), end))
                end += os.path.getsize(places[-1][0])
    if places:
        df.sparkSession.sparkContext.parallelize(places, len(places)).foreach(_copy_into(unfinished))
    os.rename(unfinished, os.path.join(path, "part-00000.csv"))
    shutil.rmtree(parts)
    return bool(breaks.get["any"])


def write_csv_partitioned(df: DataFrame, path: str, by: list[str], header: bool = False) -> None:
    """Headerless CSV, one folder per value of ``by``; fails if ``path`` exists."""
    writer = df.write.options(**CSV_ROUND_TRIP).option("header", header).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.partitionBy(*by).mode("errorifexists").csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Headerless, unpartitioned CSV."""
    writer = df.write.options(**CSV_ROUND_TRIP).option("header", header).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.mode(mode).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False, multiline: bool = False
) -> DataFrame:
    """Read CSV written by these writers back with a known schema (see ``scan_csv`` for ``multiline``)."""
    reader = spark.read.options(**CSV_READ).option("header", header).option("multiLine", str(multiline).lower())
    return reader.schema(schema).csv(path)


def export_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tab-separated text without a header, NULL written as ``NULL``, no quoting."""
    (
        df.write.option("sep", "\t")
        .option("nullValue", "NULL")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode(mode)
        .csv(path)
    )


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)
