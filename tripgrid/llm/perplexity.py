"""Text quality by perplexity under a Kneser-Ney model of trusted text.

The model predicts each UTF-16 unit of a text from the three before it.  Four units fill a 64-bit
number, so any script is counted as it is written, and Spark cuts contexts and shorter n-grams
out of the numbers.  Interpolated modified Kneser-Ney smoothing is then a few joins between the
counts of n-grams, of their contexts and of the n-grams one unit shorter.  The finished table grows
with the trusted text.  It is dealt into shards of bounded size, by the two units that all
n-grams and contexts of one place in a text share; each shard goes to the tasks in turn and scores
those places, so neither the table nor the texts are shuffled for scoring.

A text is kept while its perplexity stays under a limit taken from a quantile of trusted texts in
its language that the model has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.storage import picked, stored

ORDER, UNIT_BITS = 4, 16
# Rows of the model in a shard, 16 bytes each.
SHARD_ROWS = 4_000_000
SHARE_PRIME = 1_000_003
# Texts are counted and scored together up to so many units.
UNITS_AT_ONCE = 1_000_000
START = "\n" * (ORDER - 1)
# Every so many trusted texts are kept from the model, to set the limits.
HELD_OUT = 5
# The limit leaves this share of them, and short texts more room: one of so many units may exceed it by its own factor e.
KEPT_SHARE = 0.99
STEADY_UNITS = 20


def _chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, n-grams, texts' first n-grams) of texts joined up to ``UNITS_AT_ONCE``; null and empty ones are left out."""
    rows, units, size = [], [], 0
    for row, text in enumerate(texts):
        if text:
            rows.append(row)
            units.append(np.frombuffer((START + text).encode("utf-16-le", "surrogatepass"), np.uint16))
            size += len(units[-1])
        if rows and (size >= UNITS_AT_ONCE or row == len(texts) - 1):
            line = np.concatenate(units).astype(np.uint64)
            grams = reduce(lambda gram, i: gram << np.uint64(UNIT_BITS) | line[i : len(line) - ORDER + 1 + i], range(1, ORDER), line[: len(line) - ORDER + 1])
            sizes = np.array([len(part) - ORDER + 1 for part in units])
            # An n-gram that begins in one text and ends in the next is none.
            inside = np.ones(len(line), bool)
            borders = np.cumsum([len(part) for part in units])
            for i in range(1, ORDER):
                inside[borders - i] = False
            yield np.array(rows), grams[inside[: len(grams)]], np.cumsum(sizes) - sizes
            rows, units, size = [], [], 0


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, grams, _ in _chunks(batch["text"]):
            found, times = np.unique(grams, return_counts=True)
            yield pd.DataFrame({"gram": found.view(np.int64), "n": times})


def _context(gram: str | Column) -> Column:
    return F.shiftrightunsigned(gram, UNIT_BITS)


def _ending(gram: str | Column, units: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << UNIT_BITS * units) - 1))


def _smoothed(counts: DataFrame, shorter: DataFrame | None, order: int) -> DataFrame:
    """(order, gram, p, rest) of one order: each n-gram's probability, and each context's share for the rest.

    ``shorter`` has the probabilities of n-grams one unit shorter; without it, all units share
    evenly.  A context is a row with ``rest`` and without ``p``.
    """
    of_counts = {row["n"]: row["times"] for row in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()}
    n1, n2, n3, n4 = (max(of_counts.get(i, 0), 1) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = [min(max(step, 0.1), most) for step, most in ((1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.9))]
    discount = F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])
    counts = counts.withColumn("context", _context("gram")).withColumn("discount", discount)
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
    if shorter is None:
        lower = counts.withColumn("p_shorter", F.lit(1 / (counts.count() + 1)))
    else:
        lower = counts.withColumn("ending", _ending("gram", order - 1)).join(shorter.where("p IS NOT NULL").select(F.col("gram").alias("ending"), F.col("p").alias("p_shorter")), "ending")
    p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * F.col("p_shorter")
    grams = lower.join(contexts, "context").select(F.lit(order).alias("order"), "gram", p.alias("p"), F.lit(None).cast("double").alias("rest"))
    return grams.union(contexts.select(F.lit(order), "context", F.lit(None).cast("double"), "rest"))


def train(texts: DataFrame, text: str = "text") -> DataFrame:
    """The model (order, gram, p, rest) of a column of trusted texts; empty without any text.

    Shorter n-grams count by how many different units they follow.
    """
    counts = texts.select(F.col(text).alias("text")).mapInPandas(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    by_order = {ORDER: stored(counts, "gram-counts")}
    for order in range(ORDER - 1, 0, -1):
        by_order[order] = by_order[order + 1].select(_ending("gram", order).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    levels, shorter = [], None
    for order in range(1, ORDER + 1):
        shorter = stored(_smoothed(by_order[order], shorter, order), "gram-probabilities")
        levels.append(shorter)
    return reduce(DataFrame.union, levels)


@dataclass
class Shard:
    """Sorted n-grams and contexts of each order with their logarithms."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unknown: float

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Shard:
        keys, order = rows["gram"].to_numpy(np.int64).view(np.uint64), rows["order"].to_numpy()
        tables = []
        for name in ("p", "rest"):
            values, found = rows[name].to_numpy(np.float64), {}
            for i in range(1, ORDER + 1):
                mine = np.flatnonzero((order == i) & ~np.isnan(values))
                mine = mine[np.argsort(keys[mine])]
                found[i] = (keys[mine], np.log(values[mine]).astype(np.float32))
            tables.append(found)
        return cls(*tables, -math.log(len(tables[0][1][0]) + 1))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """That of the last unit of each n-gram: of its longest known ending, and the shares left to it by longer contexts."""
        result, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys = grams[open_] if order == ORDER else grams[open_] & np.uint64((1 << UNIT_BITS * order) - 1)
            known, value = _look_up(self.grams[order], keys)
            result[open_[known]] += value[known]
            open_, keys = open_[~known], keys[~known]
            known, value = _look_up(self.contexts[order], keys >> np.uint64(UNIT_BITS))
            result[open_[known]] += value[known]
        result[open_] += self.unknown
        return result


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table[0]) or not len(keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[0][at] == keys, table[1][at]


def with_perplexity(docs: DataFrame, model: DataFrame, key: str = "doc_id", text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """(``key``, ``others``, units, perplexity): each whole text's perplexity per UTF-16 unit under ``model``.

    Null and empty texts have none.  No two rows may have the same ``key``.  The texts are read
    once for each shard of the model.
    """
    model = stored(model, "gram-model")
    shards = max(1, math.ceil(model.count() / SHARD_ROWS))
    # The two units before the last are in every n-gram of three or more and in every longer context.
    inner = F.when(F.col("p").isNotNull(), _context("gram")).otherwise(F.col("gram")).bitwiseAND(F.lit((1 << 2 * UNIT_BITS) - 1))
    share = inner % SHARE_PRIME % shards

    def scored(number: int) -> DataFrame:
        rows = model.where((F.col("order") < 3) | (share == number)).toPandas()
        shard = docs.sparkSession.sparkContext.broadcast(Shard.of(rows))

        @F.pandas_udf("log_p double, units long")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                total, units = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
                for rows, grams, starts in _chunks(texts):
                    pairs = grams >> np.uint64(UNIT_BITS) & np.uint64((1 << 2 * UNIT_BITS) - 1)
                    mine = pairs % np.uint64(SHARE_PRIME) % np.uint64(shards) == number if shards > 1 else slice(None)
                    values = np.zeros(len(grams))
                    values[mine] = shard.value.log_probabilities(grams[mine])
                    total[rows], units[rows] = np.add.reduceat(values, starts), np.diff(np.r_[starts, len(grams)])
                yield pd.DataFrame({"log_p": total, "units": units})

        return docs.select(key, *others, score(F.col(text)).alias("score")).select(key, *others, "score.*")

    parts = reduce(DataFrame.union, map(scored, range(shards)))
    if shards > 1:
        parts = parts.groupBy(key, *others).agg(F.sum("log_p").alias("log_p"), F.max("units").alias("units"))
    return parts.select(key, *others, "units", F.when(F.col("units") > 0, F.exp(-F.col("log_p") / F.col("units"))).alias("perplexity"))


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(``key``, ``lang``, perplexity, limit, kept) for every row of ``docs``.

    ``trusted`` holds in its column ``key`` the rows to learn from.  Every fifth of them, by a
    checksum, is kept from the model; the limit of a language is a high quantile of their
    perplexity, a null language being one of its own.  A language without such texts gets the
    limit of all of them, and with none at all everything is kept.  Null and empty texts are not
    kept.  No two rows may have the same ``key``.
    """
    ids = stored(trusted.select(F.col(key)).dropna().distinct(), "trusted")
    held_out = F.crc32(F.col(key).cast("string").cast("binary")) % HELD_OUT == 0
    model = train(picked(docs.select(key, text), ids.where(~held_out), key), text)
    scores = stored(with_perplexity(docs, model, key, text, (lang,)), "perplexities")
    room = F.lit(float(STEADY_UNITS)) / F.greatest("units", F.lit(1))
    known = picked(scores, ids.where(held_out), key).dropna(subset=["perplexity"]).withColumn("level", F.log("perplexity") - room)
    highest = F.percentile_approx("level", KEPT_SHARE, 10_000)
    limits = known.groupBy(F.col(lang).alias("known_lang")).agg(highest.alias("own"))
    overall = known.agg(highest.alias("level")).first()["level"]
    judged = scores.join(limits, F.col(lang).eqNullSafe(F.col("known_lang")), "left")
    limit = F.exp(F.coalesce("own", F.lit(math.inf if overall is None else overall)) + room)
    return judged.select(key, lang, "perplexity", limit.alias("limit")).withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False))
    )


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good and harmless, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 AND toxic = 0")
    return judge_by_perplexity(docs, good)
