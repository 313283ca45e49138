"""Remove long byte strings that an earlier document already has.

Every 50-byte string of a text is a suffix prefix to look up.  So that equal strings meet in
one task without shipping each by itself, a string goes where its smallest 10-byte part points;
neighbouring strings mostly agree on that part and travel as one piece of text.  Each batch of
texts arrives in a bucket as a sorted array of its strings.  The bucket keeps a logarithmic
family of such arrays: a new one is merged with the last as long as they are of similar size.
A string is then looked up in the few arrays left, for the smallest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50
PART = 10
CHUNK_BYTES = 3_000_000
# A bucket holds the strings of about so many bytes of text, and a partition several buckets at least.
BUCKET_BYTES, BUCKETS_PER_PARTITION = 8_000_000, 8
# Strings of one bucket that make up a new array.
BATCH_STRINGS = 250_000
PIECE = "bucket long, strings binary, counts binary, starts binary, docs binary"
FOUND = "id long, start long, n long"

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(23).integers(0, 2**64, 256, np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of one length, put together from those of halves."""
    if len(raw) < length:
        return np.zeros(0, np.uint64)
    doubled, size, done, at = _LETTERS[raw], 1, None, 0
    while length:
        if length & 1:
            step = np.uint64(pow(_BASE, size, 2**64))
            done = doubled if done is None else done[: len(doubled) - at] * step + doubled[at : at + len(done)]
            at += size
        length >>= 1
        if length:
            doubled = doubled[:-size] * np.uint64(pow(_BASE, size, 2**64)) + doubled[size:]
            size *= 2
    return _mix(done)


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@lru_cache(maxsize=2)
def _packer(level: int) -> zstandard.ZstdCompressor:
    """One for all calls in a worker, as setting it up costs more than packing little."""
    return zstandard.ZstdCompressor(level)


def _pack(values: np.ndarray) -> bytes:
    return _packer(6).compress(values.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _pieces(ids: np.ndarray, texts: list[bytes], buckets: int) -> Iterator[tuple]:
    """A chunk's strings by bucket; strings repeated from a smaller document of the chunk are settled."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    if len(raw) < LENGTH:
        return
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = (np.cumsum(sizes) - sizes)[owner]
    whole = np.zeros(len(raw) - LENGTH + 1, bool)
    whole[:] = owner[: len(whole)] == owner[LENGTH - 1 :]

    # The smallest part's hash with its place, so that the leftmost of equal parts wins.
    parts = string_hashes(raw, PART)
    bits = np.uint64(int(len(raw)).bit_length())
    ranked = (parts >> bits << bits) | np.arange(len(parts), dtype=np.uint64)
    smallest = _smallest_in_window(ranked, LENGTH - PART + 1)
    cuts = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (owner[1 : len(whole)] != owner[: len(whole) - 1])])
    cuts = cuts[whole[cuts]]
    ends = np.r_[cuts[1:], len(whole)]
    inside = np.r_[0, np.cumsum(whole)]
    counts = np.minimum(inside[ends] - inside[cuts], LENGTH - PART + 1)

    hashes = string_hashes(raw, LENGTH)
    content = _mix(hashes[cuts] * np.uint64(3) + hashes[cuts + counts - 1]) + counts.astype(np.uint64)
    order = np.lexsort((ids[owner[cuts]], content))
    new = np.r_[True, content[order][1:] != content[order][:-1]]
    smallest_id = np.empty(len(cuts), np.int64)
    smallest_id[order] = ids[owner[cuts]][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    settled = ids[owner[cuts]] > smallest_id
    starts = cuts - first[cuts]
    if settled.any():
        yield int(ids[0]) % buckets, b"", _pack(counts[settled]), _pack(starts[settled]), _pack(ids[owner[cuts[settled]]])

    place = (smallest[cuts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    bucket = (parts[place] % np.uint64(buckets)).astype(np.int64)
    open_ = np.flatnonzero(~settled)
    open_ = open_[np.argsort(bucket[open_], kind="stable")]
    for rows in np.split(open_, np.flatnonzero(np.diff(bucket[open_])) + 1):
        if len(rows):
            span = counts[rows] + LENGTH - 1
            take = np.repeat(cuts[rows] - (np.cumsum(span) - span), span) + np.arange(span.sum())
            yield int(bucket[rows[0]]), _pack(raw[take]), _pack(counts[rows]), _pack(starts[rows]), _pack(ids[owner[cuts[rows]]])


class LevelIndex:
    """Sorted arrays of string hashes with the smallest document of each, merged when of similar size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, docs: np.ndarray) -> None:
        while len(hashes):
            order = np.argsort(hashes, kind="stable")  # two sorted arrays are merged, not sorted anew
            hashes, docs = hashes[order], docs[order]
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            hashes, docs = hashes[first], np.minimum.reduceat(docs, first)
            if not self.levels or len(self.levels[-1][0]) > 2 * len(hashes):
                self.levels.append((hashes, docs))
                return
            level = self.levels.pop()
            hashes, docs = np.r_[level[0], hashes], np.r_[level[1], docs]

    def smallest_doc(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), np.iinfo(np.int64).max)
        for level, docs in self.levels:
            at = np.minimum(np.searchsorted(level, hashes), len(level) - 1)
            found = np.where(level[at] == hashes, np.minimum(found, docs[at]), found)
        return found


def _look_up(batches: pd.DataFrame) -> pd.DataFrame:
    """All strings of a bucket that a smaller document has, as runs (id, start, n)."""
    index, waiting, found, batch = LevelIndex(), [], [], []

    def close_batch() -> None:
        hashes, owners, places = map(np.concatenate, zip(*batch))
        order = np.argsort(hashes)
        waiting.append((hashes[order], owners[order], places[order]))
        index.add(*waiting[-1][:2])
        batch.clear()

    for _, strings, *columns in batches.itertuples(index=False):
        counts, starts, docs = (_unpack(column, np.int64) for column in columns)
        if not strings:
            found.append((docs, starts, counts))
            continue
        begin = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = string_hashes(_unpack(strings, np.uint8), LENGTH)[np.repeat(begin, counts) + within]
        batch.append((hashes, np.repeat(docs, counts), np.repeat(starts, counts) + within))
        if sum(len(part[0]) for part in batch) >= BATCH_STRINGS:
            close_batch()
    if batch:
        close_batch()
    for hashes, owners, places in waiting:
        known = index.smallest_doc(hashes) < owners
        owners, places = owners[known], places[known]
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        edge = np.flatnonzero(np.r_[True, (owners[1:] != owners[:-1]) | (places[1:] != places[:-1] + 1)][: len(owners)])
        found.append((owners[edge], places[edge], np.diff(np.r_[edge, len(owners)])))
    docs, starts, counts = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pd.DataFrame({"id": docs, "start": starts, "n": counts})


def repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start, n): n strings of 50 bytes from byte ``start`` on that a smaller ``key`` also has."""
    size = docs.agg(F.sum(F.octet_length(text)).alias("size")).first()["size"] or 0
    buckets = max(size // BUCKET_BYTES, BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key)
                texts.append((text or "").encode())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield pd.DataFrame(_pieces(np.array(ids), texts, buckets), columns=names)
                    ids, texts, size = [], [], 0
            if ids:
                yield pd.DataFrame(_pieces(np.array(ids), texts, buckets), columns=names)

    names = [column.split()[0] for column in PIECE.split(", ")]
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    return plain.mapInPandas(cut, PIECE).groupBy("bucket").applyInPandas(_look_up, FOUND)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``removed``, byte ranges (start, end) of ``text``, and ``kept_bytes``, the rest.

    A byte is removed if a string of 50 bytes over it also starts in a document with a smaller
    ``key``, judged on the texts as given.  ``key`` must be a whole number that no other row
    has.  Null texts count as empty; texts under 50 bytes are kept whole.  A cut may fall
    inside a character, so what is kept are bytes.  Existing columns with these names are replaced.
    """
    runs = repeated_strings(docs, key, text).groupBy(F.col("id").alias("_repeated_id")).agg(F.collect_list(F.struct("start", "n")).alias("_repeated_runs"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else _packer(1).compress(text.encode()))

    @F.pandas_udf("string")
    def unpacked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else zstandard.decompress(text).decode())

    @F.pandas_udf("removed array<struct<start: long, end: long>>, kept_bytes binary")
    def cut_out(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, runs in zip(texts, found):
                raw, removed, kept, done = zstandard.decompress(text) if text else b"", [], [], 0
                for start, end in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in (() if runs is None else runs)):
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], end)
                    else:
                        removed.append({"start": start, "end": end})
                for span in removed:
                    kept.append(raw[done : span["start"]])
                    done = span["end"]
                rows.append((removed, b"".join(kept) + raw[done:]))
            yield pd.DataFrame(rows, columns=["removed", "kept_bytes"])

    # Texts are shuffled to their runs in packed form.
    joined = docs.drop("removed", "kept_bytes").withColumn(text, packed(text)).join(runs, F.col(key) == F.col("_repeated_id"), "left").drop("_repeated_id")
    cut = joined.withColumn("_repeated_cut", cut_out(F.col(text), F.col("_repeated_runs"))).select("*", "_repeated_cut.*").drop("_repeated_runs", "_repeated_cut")
    return cut.withColumn(text, unpacked(text))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats strings of earlier ones, with a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = without_repeats(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return kept.select(
        "doc_id",
        (n_removed + F.octet_length("kept_bytes")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
