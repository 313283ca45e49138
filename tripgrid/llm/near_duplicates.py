"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  Equal sets are merged first, so exact copies
cost nothing later.  Each remaining set is hashed once into bins that keep their smallest
hash; an empty bin borrows from a filled one that its own random order names (optimal
densification).  Bands of bins form buckets.  A bucket proposes a star, every member paired
with its smallest member, instead of all pairs.  Pairs are confirmed on the full sets, and
confirmed pairs joined into components.  A star can miss links between its outer members.  So
documents that are related, but still apart from the largest component of their relatives, are
compared with every relative, in blocks.  Members of a bucket that are no relatives are compared
in the same way, so every pair that shares a bucket is either compared or known to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.storage import picked, stored
from tripgrid.session import checkpoint_root

# With 40 bands of 5 bins, a pair of similarity 0.8 shares no bucket about once in 10^7 times.
BANDS, ROWS = 40, 5
BINS = BANDS * ROWS
SIMILARITY_PERCENT = 80
# Pairs of a star from this similarity on make their members relatives.
RELATED_PERCENT = 50
BLOCK_DOCS = 2000
SEED = 5
BLOCK_BYTES = 500_000
# Shingles of one document are looked up until so many places are found, whatever its length.
PLACES_AT_ONCE = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class _Shingler:
    def __init__(self, words: int):
        rng = np.random.default_rng(SEED)
        self.words = words
        self.letters = rng.integers(0, 2**64, 256, np.uint64)
        self.base = int(rng.integers(0, 2**62)) * 2 + 1
        self.order = rng.permuted(np.tile(np.arange(BINS, dtype=np.int32), (BINS, 1)), axis=1)
        self.rows = rng.integers(0, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers(BLOCK_BYTES)

    def powers(self, size: int) -> None:
        steps = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self.up, self.down = steps(self.base), steps(pow(self.base, -1, 2**64))

    def word_hashes(self, text: bytes) -> np.ndarray:
        """A hash of each word's bytes, in order; words are runs of other than ASCII white space."""
        raw = np.frombuffer(text, np.uint8)
        if len(raw) >= len(self.up):
            self.powers(2 * len(raw))
        edges = np.flatnonzero(np.diff(np.r_[True, (raw == 32) | ((raw >= 9) & (raw <= 13)), True].astype(np.int8)))
        start, end = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(self.letters[raw] * self.up[: len(raw)])]
        return _mix((sums[end] - sums[start]) * self.down[start])

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct hashes of all windows of words; of all words at once if they are fewer."""
        hashes = self.word_hashes((text or "").encode().lower())
        if not len(hashes):
            return hashes
        width = min(self.words, len(hashes))
        windows = np.full(len(hashes) - width + 1, width, np.uint64)
        for i in range(width):
            windows = windows * _ODD + hashes[i : len(hashes) - width + 1 + i]
        return np.unique(_mix(windows))

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One bucket key per band.  Sorted hashes fall into rising bins, so each bin's first is its smallest."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        bins = ((shingles >> np.uint64(40)) * np.uint64(BINS)) >> np.uint64(24)
        filled, first = np.unique(bins.astype(np.int64), return_index=True)
        signature = np.empty(BINS, np.uint64)
        signature[filled] = shingles[first]
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        signature[empty] = shingles[first[self.order[np.ix_(empty, filled)].argmin(axis=1)]]
        keys = (signature.reshape(BANDS, ROWS) * self.rows).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        return _mix(keys).view(np.int64)


@lru_cache(maxsize=2)
def _shingler(words: int) -> _Shingler:
    return _Shingler(words)


def _with_bands(docs: DataFrame, words: int) -> DataFrame:
    """(id, text) to (id, n, set_a, set_b, bands): size, 128-bit identity and bucket keys of each set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = _shingler(words)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                found = shingler.shingles(text)
                same = [int(_mix(found + np.uint64(i)).sum(dtype=np.uint64).view(np.int64)) for i in (1, 2)]
                rows.append((key, len(found), *same, shingler.bands(found)))
            yield pd.DataFrame(rows, columns=["id", "n", "set_a", "set_b", "bands"])

    return docs.mapInPandas(describe, "id long, n long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, set) of the full shingle sets of the documents in ``ids``."""

    @F.pandas_udf("array<long>")
    def shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = _shingler(words)
        for texts in batches:
            yield pd.Series([shingler.shingles(text).view(np.int64) for text in texts])

    return picked(docs, stored(ids.select("id").distinct(), "set-ids"), "id").select("id", shingle_set("text").alias("set"))


def _related(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are related by their full ``sets``, and whether they are ``linked``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    percent = 100 * shared / (F.size("set_a") + F.size("set_b") - shared)
    compared = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", percent.alias("percent"))
    return compared.where(F.col("percent") >= RELATED_PERCENT).select("a", "b", (F.col("percent") >= SIMILARITY_PERCENT).alias("linked"))


def _missed_links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between components of one family, from ``placed`` (id, family, component) and full ``sets``.

    Everyone outside a family's largest component is held against the whole family.  Both
    sides are dealt into blocks of bounded size, and only links leave a task.  An id may be in
    several families.
    """
    parts = placed.groupBy("family", "component").agg(F.count("*").alias("n"))
    families = parts.groupBy("family").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("apart"),
    ).where("apart > 0")
    sets = placed.join(families, "family").join(sets, "id")
    blocks = lambda size: F.ceil(F.col(size) / BLOCK_DOCS).cast("int")
    deal = lambda size: F.pmod(F.hash("id"), blocks(size))
    every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    sets = stored(sets.withColumn("block", deal("size")).withColumn("ask", deal("apart")), "families")
    asked = sets.where("component != largest").withColumn("block", every("size"))
    there = sets.withColumn("ask", every("apart"))
    columns = ["family", "block", "ask", "id", "set"]

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            ids, sizes = there["id"].to_numpy(), there["set"].map(len).to_numpy()
            values, owners = np.concatenate(there["set"].to_list()), np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            for key, own in zip(asked["id"], asked["set"]):
                first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
                hits, shared = last - first, np.zeros(len(ids), np.int64)
                for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(np.cumsum(hits) // PLACES_AT_ONCE)) + 1):
                    n, start = hits[part], first[part]
                    places = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    shared += np.bincount(owners[places], minlength=len(ids))
                for other in ids[100 * shared >= SIMILARITY_PERCENT * (len(own) + sizes - shared)]:
                    if other != key:
                        found.append((min(key, other), max(key, other)))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    keys = ["family", "block", "ask"]
    links = asked.select(columns).groupBy(keys).cogroup(there.select(columns).groupBy(keys)).applyInPandas(compare, "a long, b long")
    return links.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it can reach.

    Each pass takes the smallest label among an id and its neighbours, then the label of
    that label, so long chains shrink quickly.
    """
    checkpoint_root(links.sparkSession)
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    labels = labels.select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        nearby = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy("a").agg(F.min("component").alias("near"))
            .withColumnRenamed("a", "id")
        )
        lower = labels.join(nearby, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        lower = lower.join(jump, "to").select("id", "was", F.least("to", "beyond").alias("component")).checkpoint()
        labels = lower.select("id", "component")
        if lower.where("component < was").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, words: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) for every row of ``docs``.

    ``key`` must be a whole number that no other row has.  Two documents are linked if their
    sets of ``words``-word shingles, in lower case for A to Z, have a similarity of at least
    0.8; ``component_id`` is the smallest key reachable over links.  A document with fewer
    words is one shingle; one without words, or with a null text, has none and is alone.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(_with_bands(docs, words), "shingle-bands")
    identity = ["n", "set_a", "set_b"]
    classes = sets.where("n > 0").groupBy(*identity).agg(F.min("id").alias("first"))
    first = sets.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    members = first.select("id", F.explode("bands").alias("bucket"))
    stars = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(stars, "bucket"), "buckets")
    outer = members.where("id > hub")
    pairs = stored(outer.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    full_sets = stored(_sets(docs, paired, words), "shingle-sets")
    related = stored(_related(pairs, full_sets), "related")
    links = related.where("linked").select("a", "b")
    components = connected_components(links)
    families = connected_components(related.select("a", "b")).withColumnRenamed("component", "family")
    placed = families.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Outer members of a bucket can be alike without being related to its hub.  There the
    # families take the part of the components.  Should a bucket have the number of a family,
    # the two are compared as one, which loses nothing.
    strangers = outer.where("size > 2").join(families, "id", "left").select(
        "id", F.col("bucket").alias("family"), F.coalesce("family", "id").alias("component")
    )
    missed = stored(_missed_links(placed.select("id", "family", "component").union(strangers), full_sets), "missed-links")
    if not missed.isEmpty():
        components = connected_components(links.union(missed))

    named = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        *identity, F.coalesce("component", "first").alias("component_id")
    )
    return sets.drop("bands").join(named, identity, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _placed_rows(docs: DataFrame) -> DataFrame:
    """(place, row) of ``docs``, a table as read from Parquet files.

    A place is made of the number of the row's file and the row's number in it, so it stays
    the same however Spark splits the files among tasks.
    """
    paths = sorted(row[0] for row in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "file long, path string")
    rows = docs.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("index"), F.struct("*").alias("row"))
    return rows.join(F.broadcast(files), "path").select((F.shiftleft("file", 40) + F.col("index")).alias("place"), "row")


def drop_near_duplicates(docs: DataFrame, words: int = 5, text: str = "text", as_read: bool = False) -> DataFrame:
    """``docs`` with one row, the first by place, of every group of near duplicates.

    Rows are told apart by their place, so nulls, repeated keys and repeated rows are fine:
    of equal rows one stays.  ``as_read`` says that ``docs`` is a table just as read from
    Parquet files, whose rows have a lasting place; of anything else a numbered copy is
    stored first.  Texts without words are no duplicates and all stay.
    """
    if as_read:
        rows = _placed_rows(docs)
    else:
        rows = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row")), "placed-rows")
    groups = near_duplicate_groups(rows.select("place", F.col("row")[text].alias("text")), words, "place")
    return rows.join(groups.where("place != component_id"), "place", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
