"""Approximate nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected onto a few random directions, and a Hilbert curve through the projected
space puts near points near each other in one order.  Several projections with shifted grids
make up for neighbours that one curve separates.  Each order is cut into ranges of equal size;
a query is compared with the vectors in its own range and those next to it, but only once with
each, on the first curve that brings them together.  The finds of all curves are merged and
ranked by their true inner products.  Vectors of very different length are searched apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripgrid.llm.storage import stored

CURVES = 4
DIRECTIONS, BITS = 8, 7
SEED = 17
# Vectors with hardly any structure need wide windows: this share of all on either side finds
# over 0.9 of the true neighbours among them.
WINDOW_SHARE = 0.22
# Small tables have fewer ranges, so that every window holds many vectors, or all.
RANGES, LEAST_IN_RANGE, MOST_IN_RANGE = 40, 200, 10_000
# Lengths that differ by less than a factor of two are searched together; the last band holds all shorter ones.
LENGTH_BANDS = 8
# Equal places on a curve are put in an order of their own, so that ranges can divide them.
SALT_BITS = 7


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (one row each, coordinates below 2 to the ``bits``).

    Going from the coarsest bit to the finest, each cell's coordinates are turned as the curve
    turns in the half it lies in; a Gray code then numbers the corners along the way.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper_half = (axis >> bit) & 1 == 1
            swapped = np.where(upper_half, 0, (axes[0] ^ axis) & lower)
            axes[i] = axis ^ swapped
            axes[0] = np.where(upper_half, axes[0] ^ lower, axes[0] ^ swapped)
    key, corner = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            corner = corner ^ ((axis >> bit) & 1)
            key = key << 1 | corner
    return key


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_keys(vectors: DataFrame, size: int, longest: float, queries: bool) -> DataFrame:
    """``vectors`` with ``keys``, their places on all curves.

    An extra component gives every candidate the length of the longest, so that the largest
    inner product is the least distance; a query is stretched to that length instead.
    """

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rng = np.random.default_rng(SEED)
        curves = [
            (np.linalg.qr(rng.normal(size=(size + 1, DIRECTIONS)))[0] if size >= DIRECTIONS else rng.normal(size=(size + 1, DIRECTIONS)),
             rng.uniform(0, 0.25, DIRECTIONS))
            for _ in range(CURVES)
        ]
        factors = rng.integers(1, 2**40, CURVES) * 2 + 1
        for batch, ids in batches:
            salts = [(ids.to_numpy() * factor >> 20) & (2**SALT_BITS - 1) for factor in factors]
            x = np.stack(batch.to_list()).astype(np.float64) / longest if len(batch) else np.empty((0, size))
            length = np.linalg.norm(x, axis=1, keepdims=True)
            x = np.hstack([x / length, 0 * length]) if queries else np.hstack([x, np.sqrt(np.maximum(1 - length**2, 0))])
            found = []
            for salt, (directions, shift) in zip(salts, curves):
                # Projections of unit vectors spread by about one over the root of their size.
                place = (x @ directions * math.sqrt(size) / 8 + 0.5 + shift) / 1.25
                found.append(hilbert_keys(np.clip(place * 2**BITS, 0, 2**BITS - 1)) << SALT_BITS | salt)
            yield pd.Series(list(np.stack(found, axis=1)), dtype=object)

    return vectors.withColumn("keys", keys("vector", "id"))


def _smallest_of_equals(vectors: DataFrame, n: int) -> DataFrame:
    """At most the ``n`` smallest ids of each distinct vector: no more can be among the ``n`` nearest.

    Done within parts of the ids first, so a vector that many rows share is never in one task whole.
    """
    for keys in (["vector", F.xxhash64("id") % 256], ["vector"]):
        place = F.row_number().over(W.partitionBy(*keys).orderBy("id"))
        vectors = vectors.withColumn("place", place).where(F.col("place") <= n).drop("place")
    return vectors


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, n: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, ``key``, score) of the ``n`` nearest ``vectors`` found for each of ``queries``.

    Both tables have a whole-number ``key`` and a ``vector``.  The score is the inner product in
    double precision; of equal scores the smaller key comes first.  A query's own key is no
    neighbour of it.  Vectors that are null, all zeros, or hold a null or a number that is not
    finite take no part, nor do those of another length than most.  Repeated rows count once.
    """
    plain = lambda df: df.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    everything = plain(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sizes = everything.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    main = sizes.orderBy(F.desc("rows"), "size").first()
    result = "query_id long, rank int, vec_id long, score double".replace("vec_id", key)
    if main is None:
        return vectors.sparkSession.createDataFrame([], result)
    same = F.size("vector") == main["size"]
    band = F.least(F.floor(F.log2(F.lit(main["longest"]) / length)), F.lit(LENGTH_BANDS - 1)).cast("int")
    candidates = _smallest_of_equals(everything.where(same).dropDuplicates(["id"]), n + 1).withColumn("band", band)
    candidates = stored(candidates, "search-vectors")
    asked = plain(queries).where(same).dropDuplicates(["id"])
    bands = candidates.withColumn("length", length).groupBy("band").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect()
    finds = [
        _search(candidates.where(F.col("band") == part["band"]).drop("band"), asked, n, main["size"], part["rows"], part["longest"])
        for part in bands
    ]
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = reduce(DataFrame.union, finds).withColumn("rank", rank).where(F.col("rank") <= n)
    return found.select("query_id", "rank", F.col("id").alias(key), "score")


def _search(candidates: DataFrame, asked: DataFrame, n: int, size: int, rows: int, longest: float) -> DataFrame:
    """(query_id, id, score) of up to ``n`` finds per curve and range among ``candidates`` of similar length."""
    keyed = stored(_with_keys(candidates, size, longest, False), "curve-keys")
    ranges = max(1, math.ceil(rows / MOST_IN_RANGE), min(RANGES, rows // LEAST_IN_RANGE))
    reach = math.ceil(WINDOW_SHARE * ranges)
    cuts = np.zeros((CURVES, 0), np.int64)
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        places = keyed.select(F.posexplode("keys").alias("curve", "key")).groupBy("curve")
        found = places.agg(F.percentile_approx("key", shares, 100 * ranges).alias("cuts")).orderBy("curve").collect()
        cuts = np.array([row["cuts"] for row in found])

    @F.pandas_udf("array<int>")
    def in_ranges(keys: pd.Series) -> pd.Series:
        places = np.stack(keys.to_list()) if len(keys) else np.empty((0, CURVES), np.int64)
        return pd.Series(list(np.stack([np.searchsorted(cut, place) for cut, place in zip(cuts, places.T)], axis=1).astype(np.int32)))

    placed = lambda df: df.withColumn("ranges", in_ranges("keys")).select("id", "vector", "ranges", F.posexplode("ranges").alias("curve", "range"))
    near = F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))))
    asked = placed(_with_keys(asked, size, longest, True)).withColumn("range", near)

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            curve = there["curve"].iloc[0]
            x, ids = np.stack(there["vector"].to_list()).astype(np.float64), there["id"].to_numpy()
            earlier = np.stack(there["ranges"].to_list())[:, :curve]
            for query, vector, home in zip(asked["id"], asked["vector"], asked["ranges"]):
                # Earlier curves have compared those that are close on them.
                new = np.flatnonzero((np.abs(earlier - home[:curve]) > reach).all(axis=1) & (ids != query))
                scores = (x[new] * vector.astype(np.float64)).sum(axis=1)
                worst = np.partition(scores, -n)[-n] if len(scores) > n else -np.inf
                best = np.flatnonzero(scores >= worst)
                best = best[np.lexsort((ids[new[best]], -scores[best]))[:n]]
                found.append(pd.DataFrame({"query_id": query, "id": ids[new[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    groups = asked.groupBy("curve", "range").cogroup(placed(keyed).groupBy("curve", "range"))
    return groups.applyInPandas(compare, "query_id long, id long, score double")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id, among all of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
