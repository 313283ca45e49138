"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a row are bound
into one vector by shifting each by its place and multiplying; a text's profile is the sum of
the vectors of all its letter triples, and a language's profile that of all its texts.  A text
has the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
# 0 stands for anything that is no letter, 1 to 26 for a to z; other letters share the rest.
SYMBOLS = 64
SEED = 11
UNDETERMINED = "und"
# Characters handled at once; a longer text is a block of its own.
BLOCK_CHARS = 250_000


class _Profiler:
    def __init__(self):
        letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        points = np.arange(0x110000)
        self.symbols = np.where(letter, 27 + points * 40503 % (SYMBOLS - 27), 0).astype(np.int32)
        self.symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
        vectors = np.random.default_rng(SEED).choice([-1.0, 1.0], (SYMBOLS, DIMENSIONS)).astype(np.float32)
        self.placed = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]

    def triples(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter triples of the texts as numbers, and the place of each one's text."""
        texts = [text.lower() for text in texts]
        line = self.symbols[np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
        inside = line[1:-1] > 0
        numbers = (line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:]
        return numbers[inside], owner[: len(inside)][inside]

    def bound(self, triples: np.ndarray) -> np.ndarray:
        first, second, third = self.placed
        return first[triples // SYMBOLS**2] * second[triples // SYMBOLS % SYMBOLS] * third[triples % SYMBOLS]

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One profile per text; all zeros for a text without letters."""
        triples, owner = self.triples(texts)
        used, column = np.flatnonzero(np.bincount(triples, minlength=SYMBOLS**3)), np.zeros(SYMBOLS**3, np.int64)
        column[used] = np.arange(len(used))
        counts = np.bincount(owner * len(used) + column[triples], minlength=len(texts) * len(used))
        return counts.reshape(len(texts), len(used)).astype(np.float32) @ self.bound(used)


@lru_cache(maxsize=1)
def _profiler() -> _Profiler:
    return _Profiler()


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        if block and chars + len(text or "") > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(text or "")
        chars += len(text or "")
    if block:
        yield block


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The profile of every language in ``docs``.

    Rows with a null text or language are left out.  Each task adds up its own texts, so a
    language with most of the rows costs no more than another.  What comes back has
    ``DIMENSIONS`` numbers per language, however many texts there are.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, counts = _profiler(), {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                total = counts.setdefault(name, np.zeros(SYMBOLS**3, np.int64))
                for block in _blocks(texts):
                    total += np.bincount(profiler.triples(block)[0], minlength=SYMBOLS**3)
        for name, total in counts.items():
            profile = np.zeros(DIMENSIONS)
            for used in np.array_split(np.flatnonzero(total), 64):
                profile += total[used] @ profiler.bound(used).astype(np.float64)
            yield pd.DataFrame({"lang": name, "i": np.arange(DIMENSIONS), "value": profile.astype(np.int64)})

    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = texts.mapInPandas(add_up, "lang string, i int, value long").groupBy("lang", "i").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("profile")).collect()
    return {row["lang"]: [float(x["value"]) for x in row["profile"]] for row in rows}


def with_language(docs: DataFrame, profiles: dict[str, list[float]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine (0 to 1) with that language's profile.

    Only the text is looked at.  A text that is null or has no letter, and every text if no
    language was learned, gets ``und`` and score 0; of equal cosines the first language by
    name wins.  Existing columns with these names are replaced.
    """
    names = sorted(profiles)
    known = np.array([profiles[name] for name in names], dtype=np.float64).reshape(len(names), DIMENSIONS)
    lengths = np.linalg.norm(known, axis=1, keepdims=True)
    known = (known / np.where(lengths > 0, lengths, 1)).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = _profiler()
        for texts in batches:
            found = [np.empty((0, 2), object)]
            for block in _blocks(texts):
                profile = profiler.profiles(block)
                length = np.linalg.norm(profile, axis=1)
                if names:
                    cosine = profile @ known.T / np.where(length > 0, length, 1)[:, None]
                    best = cosine.argmax(axis=1)
                    found += [[(names[b], float(min(max(c[b], 0), 1))) if n else (UNDETERMINED, 0.0) for b, c, n in zip(best, cosine, length)]]
                else:
                    found += [[(UNDETERMINED, 0.0)] * len(block)]
            yield pd.DataFrame([pair for part in found for pair in part], columns=["lang_pred", "score"])

    guess = identify(F.col(text))
    return docs.drop("lang_pred", "score").withColumn("_guess", guess).select("*", "_guess.*").drop("_guess")


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the rows, by checksum of their key, that no profile is learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    guessed = with_language(docs.select("doc_id", "text"), profiles)
    return guessed.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
