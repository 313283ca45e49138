"""Mix the texts of several sources to target weights by weighted fair queueing.

Each source sends its texts in a shuffled order.  A text's virtual finish time is what its
source has sent by its end, in words, divided by the source's target; a source that has to
send more than it holds starts over.  Serving all sources in order of finish time until the
total budget is used gives every source its share, evenly spread over the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripgrid.llm.storage import stored

# Weights of the sources in code-point order, repeating; a missing source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
# A source's shuffled order and the common timeline are each summed up in two steps: over
# this many slots, then inside a slot.  So no task has to hold a source.
SLOT_BITS = 12


def word_count(text: str = "text") -> Column:
    """Runs of characters other than blanks; 0 for a null text."""
    words = F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), "")
    return F.when(F.col(text).isNull(), 0).otherwise(F.size(words)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (_mix_source, source_size) with each source's ``target``.

    The targets share the total of all sizes by weight.  No target exceeds ``MOST_REPEATS``
    times its source's size; the excess goes to the others by weight.  That is one common
    level of target per weight, cut off at each source's limit: the level is the largest of
    those found when the sources with the lowest limits per weight are taken as full.
    """
    in_order = W.orderBy("_mix_source")
    weights = F.array(*map(F.lit, WEIGHTS))
    weighted = sizes.withColumn(
        "weight", F.element_at(weights, (F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1)
    ).withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
    by_limit = W.orderBy(F.col("most") / F.col("weight"), "_mix_source")
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(W.currentRow, W.unboundedFollowing))
    return (
        weighted.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("_mix_source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def schedule_texts(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", keep_text: bool = True, seed: int = 7
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target``, ``finishes`` and ``taken``.

    ``finishes`` are the virtual finish times of the copies that the mix takes, ``taken`` is
    the words of those copies.  A source's taken words differ from its target by about one
    text.  Texts without words have size 0 and take nothing of the budget; a null source is
    a source of its own; repeated rows are separate texts; an empty table gives an empty
    mix.  The shuffled order comes from a hash of ``seed``, key and text, so runs agree.
    Existing columns with these names are replaced; ``keep_text=False`` drops the text.
    """
    added = ["size", "source_size", "target", "finishes", "taken"]
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = docs.select(
        *(c for c in docs.columns if c not in added and (keep_text or c != text)),
        word_count(text).alias("size"),
        F.struct(F.col(source).isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name")).alias("_mix_source"),
        ticket.alias("_mix_ticket"),
        F.shiftright(ticket, 63 - SLOT_BITS).alias("_mix_slot"),
    )
    sized = stored(sized, "sized-texts")

    slots = sized.groupBy("_mix_source", "_mix_slot").agg(F.sum("size").alias("_mix_slot_size"))
    before = W.partitionBy("_mix_source").orderBy("_mix_slot").rowsBetween(W.unboundedPreceding, -1)
    slots = slots.withColumn("_mix_before", F.coalesce(F.sum("_mix_slot_size").over(before), F.lit(0)))
    targets = source_targets(slots.groupBy("_mix_source").agg(F.sum("_mix_slot_size").alias("source_size")))
    slots = slots.join(targets, "_mix_source").drop("_mix_slot_size")

    in_slot = W.partitionBy("_mix_source", "_mix_slot").orderBy("_mix_ticket", "size").rowsBetween(W.unboundedPreceding, 0)
    sent = F.col("_mix_before") + F.sum("size").over(in_slot)
    finishes = F.array(
        *((sent + F.col("source_size") * F.lit(copy)) / F.nullif("target", F.lit(0.0)) for copy in range(MOST_REPEATS))
    )
    timed = sized.join(slots, ["_mix_source", "_mix_slot"]).withColumn("finishes", finishes)
    end = budget_end(timed.select("size", F.explode("finishes").alias("finish")), targets)
    return (
        timed.withColumn("finishes", F.filter("finishes", lambda finish: finish <= end))
        .withColumn("taken", F.col("size") * F.size("finishes"))
        .drop("_mix_source", "_mix_slot", "_mix_ticket", "_mix_before")
    )


def budget_end(copies: DataFrame, targets: DataFrame) -> float:
    """The last finish time up to which all ``copies`` (size, finish) fit the sum of the targets."""
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    copies = copies.where("size > 0 AND finish IS NOT NULL").withColumn("step", F.floor(F.col("finish") * (1 << SLOT_BITS)))
    so_far = W.orderBy("step").rowsBetween(W.unboundedPreceding, 0)
    steps = copies.groupBy("step").agg(F.sum("size").alias("size")).withColumn("sum", F.sum("size").over(so_far))
    over = steps.where(F.col("sum") > budget).orderBy("step").first()
    if over is None:
        return float("inf")
    inside = copies.where(F.col("step") == over["step"]).groupBy("finish").agg(F.sum("size").alias("size"))
    so_far = W.orderBy("finish").rowsBetween(W.unboundedPreceding, 0)
    fits = inside.withColumn("sum", F.sum("size").over(so_far)).where(F.col("sum") <= budget - over["sum"] + over["size"])
    last = fits.agg(F.max("finish")).first()[0]
    return over["step"] / (1 << SLOT_BITS) if last is None else last


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mix itself: a row per copy taken, in order of virtual finish time, columns as in ``docs``."""
    row = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), F.col(source).alias("source"), F.col(key).alias("key")
    )
    taken = schedule_texts(row, key="key", keep_text=False).select("row", F.explode("finishes").alias("finish"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return taken.repartitionByRange(parts, "finish").sortWithinPartitions("finish").select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into the mix, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return schedule_texts(docs, keep_text=False).select("doc_id", "size", "source_size", "target", "taken", "source")
