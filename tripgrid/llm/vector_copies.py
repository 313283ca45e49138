"""Near-duplicate vectors by cosine, found with product quantisation.

Vectors are kept in coarse lists around centroids, each vector in the lists of its nearest few,
so that two near-duplicates practically always share one.  Within a list a vector is written as
a short code of its residual, the difference to the centroid: one code word for each part of the
components.  Distances from a vector to all codes of its list come from small lookup tables.
How far each code is from its vector is known too, so by the triangle inequality the pairs that
the tables leave out can be no near-duplicates; those left are confirmed by their exact cosine.

Equal vectors are merged first.  Pairs never leave the task that finds them: it returns how many
links a vector has, and enough of them to keep it connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.curve_search import usable
from tripgrid.llm.near_duplicates import connected_components
from tripgrid.sources.lake import stored

COSINE = 0.95
# Of random pairs with the least cosine, over 99.9 % share one of so many nearest lists.
LISTS_EACH = 4
ROWS_IN_LIST, MOST_LISTS = 1000, 4096
# Larger lists are compared in blocks of at most about so many vectors.
BLOCK = 2000
PARTS, WORDS = 8, 64
# Centroids and code words are fitted on about so many vectors at most; all others are only looked up.
SAMPLE = 50_000
ROUNDS = 6
PAIRS_AT_ONCE = 100_000
# Rows meet all centroids in steps of at most so many products.
PRODUCTS_AT_ONCE = 2_000_000
SEED = 23


def _nearest(rows: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """For each of ``rows``, the places of its ``count`` nearest centroids, in no order."""
    count, half = min(count, len(centroids)), (centroids**2).sum(axis=1) / 2
    found = np.empty((len(rows), count), np.int64)
    step = max(1, PRODUCTS_AT_ONCE // len(centroids))
    for start in range(0, len(rows), step):
        far = half - rows[start : start + step] @ centroids.T
        found[start : start + step] = far.argmin(axis=1)[:, None] if count == 1 else np.argpartition(far, count - 1, axis=1)[:, :count]
    return found


def _centroids(rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` centroids of ``rows`` by k-means; one that loses all its rows stays where it is."""
    chosen = np.random.default_rng(SEED).permutation(len(rows))[:count]
    centroids = rows[chosen].copy()
    for _ in range(ROUNDS):
        nearest = _nearest(rows, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass
class Quantiser:
    """Centroids of the coarse lists, and for each part of the components its code words for residuals."""

    centroids: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centroids = _centroids(sample, lists)
        residuals = sample - centroids[_nearest(sample, centroids, 1)[:, 0]]
        return cls(centroids, [_centroids(part, WORDS) for part in np.array_split(residuals, min(PARTS, sample.shape[1]), axis=1)])

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.words), axis=1)

    def tables(self, residuals: np.ndarray) -> list[np.ndarray]:
        """Per part, the squared distance of each residual to each code word."""
        return [
            (part**2).sum(axis=1, keepdims=True) - 2 * part @ words.T + (words**2).sum(axis=1)
            for part, words in zip(self.parts(residuals), self.words)
        ]


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    # The largest component goes first, as squares of very large or small ones leave the range of numbers.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sample(classes: DataFrame) -> np.ndarray:
    """About ``SAMPLE`` vectors of ``classes``, a stored table, chosen by a hash of their ids; all, if there are fewer.

    Each task keeps its share, so no more than the sample is sent, however many tasks there are.
    """
    share = min(1.0, SAMPLE / classes.count())
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_007)) < math.ceil(share * 1_000_000_007)).select("id", "vector").toArrow()
    vectors = chosen["vector"].combine_chunks().flatten().to_numpy().reshape(len(chosen), -1)
    return _unit(vectors[np.argsort(chosen["id"].to_numpy(), kind="stable")])


def _in_lists(vectors: DataFrame, model) -> DataFrame:
    """Each of ``vectors`` (id, n, vector) once for each of its lists, with its code there and how far off that is."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quantiser = model.value
        for batch in batches:
            if not len(batch):
                continue
            rows = _unit(batch["vector"])
            lists = _nearest(rows, quantiser.centroids, LISTS_EACH)
            lists.sort(axis=1)
            for place in range(lists.shape[1]):
                tables = quantiser.tables(rows - quantiser.centroids[lists[:, place]])
                code = np.stack([table.argmin(axis=1) for table in tables], axis=1).astype(np.uint8)
                off = np.sqrt(np.maximum(sum(table.min(axis=1) for table in tables), 0))
                yield batch.assign(list=lists[:, place], lists=list(lists), code=[bytes(c) for c in code], off=off)

    return vectors.mapInPandas(place, f"id long, n long, vector {dict(vectors.dtypes)['vector']}, list int, lists array<int>, code binary, off double")


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    found = np.full(len(linked), -1)
    for start in range(len(linked)):
        edge = np.array([start]) if found[start] < 0 else np.empty(0, int)
        while len(edge):
            found[edge] = start
            edge = np.flatnonzero(linked[edge].any(axis=0) & (found < 0))
    return found


def link_near_vectors(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``key``, n_links, component_id): how many other vectors are linked to each row's, and the group it belongs to.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``;
    ``component_id`` is the smallest whole-number ``key`` reachable over links.  Vectors that
    are null, all zeros, hold a null or a number that is not finite, or have another length
    than most, are linked with nothing.  Every row gives one row; repeated rows are copies of
    each other.  An empty table gives none.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    main = rows.where(usable("vector")).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "size").first()
    if main is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    part = rows.where(usable("vector") & (F.size("vector") == main["size"]))
    classes = stored(part.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n")).select("id", "n", "vector"), "vector-classes")
    sample = _sample(classes)
    lists = min(MOST_LISTS, len(sample), math.ceil(LISTS_EACH * main["rows"] / ROWS_IN_LIST))
    model = rows.sparkSession.sparkContext.broadcast(Quantiser.fit(sample, lists))
    placed = stored(_in_lists(classes, model), "vector-lists")

    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Every two blocks of a list meet once, and each block meets itself.
    dealt = placed.join(sizes, "list").withColumn("mine", mine).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        quantiser, this = model.value, group["list"].iloc[0]
        group = group.sort_values("id", ignore_index=True)
        rows, home = _unit(group["vector"]), group["lists"].map(np.array).to_list()
        tables = quantiser.tables(rows - quantiser.centroids[this])
        code = np.stack([np.frombuffer(c, np.uint8) for c in group["code"]])
        home, block, weight = np.stack(home), group["mine"].to_numpy(), group["n"].to_numpy()
        apart = group["low"].iloc[0] != group["high"].iloc[0]
        most = (reach + group["off"].to_numpy()) ** 2
        linked, links = np.zeros((len(rows), len(rows)), bool), np.zeros(len(rows), np.int64)
        step = max(1, PAIRS_AT_ONCE // len(rows))
        for start in range(0, len(rows), step):
            near = sum(table[start : start + step, column] for table, column in zip(tables, code.T)) <= most
            a, b = np.nonzero(near)
            a += start
            known = (a < b) & ((block[a] != block[b]) | (not apart))
            a, b = a[known], b[known]
            # A pair belongs to the first list that both are in.
            earlier = ((home[a][:, :, None] == home[b][:, None, :]) & (home[a] < this)[:, :, None]).any(axis=(1, 2))
            a, b = a[~earlier], b[~earlier]
            sure = np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine
            a, b = np.r_[a[sure], b[sure]], np.r_[b[sure], a[sure]]
            linked[a, b] = True
            np.add.at(links, a, weight[b])
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": links, "first": ids[_components(linked)]})[links > 0]

    columns = ["list", "low", "high", "mine", "id", "n", "vector", "lists", "code", "off"]
    found = dealt.select(columns).groupBy("list", "low", "high").applyInPandas(compare, "id long, links long, first long")
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    judged = classes.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(judged, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, their group, and whether it is the one to keep."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return link_near_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
