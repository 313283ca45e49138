"""Group spelling variants: words that are one edit away from a far more frequent one.

Of two words that differ by one edit, the first half or the second half is the same.  So the
vocabulary is sorted twice, by the words and by the words read backwards, and cut into blocks
of words that share their first half there.  Within a block all words search the sorted list at
once, letter by letter.  The places of a search are ranges of words with a common prefix, each
with its row of the edit matrix, of which one edit leaves three cells.  Words that share a
longer prefix than the range share the row too, so it is worked out once for all of them, and a
range is left as soon as its row holds nothing below two edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.sources.lake import stored

LEAST_LENGTH, LEAST_COUNT = 7, 2
# A word is taken for a variant of a near one that occurs so many times as often.
TIMES = 10
LETTERS = r"A-Za-z\u00C0-\u00FF"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Whole blocks are gathered up to so many words, of which so many search at a time.
WORDS_AT_ONCE, ASKING_AT_ONCE = 50_000, 4_000
END = 0


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = LEAST_LENGTH) -> DataFrame:
    """(``key``, run): every unbroken run of at least ``shortest`` Latin letters, A to Z in lower case.

    Letters are A to Z and U+00C0 to U+00FF; only A to Z change their case.  A null text has none.
    """
    runs = F.filter(F.split(text, f"[^{LETTERS}]+"), lambda run: F.length(run) >= shortest)
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    return docs.select(F.col(key), F.explode(runs).alias("run")).withColumn("run", lower)


def _coded(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters as numbers, one row each, with ``END`` behind the last, and their lengths."""
    lengths = words.str.len().to_numpy()
    codes = np.full((len(words), lengths.max() + 2), END, np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes, lengths


def near_pairs(codes: np.ndarray, lengths: np.ndarray, asking: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all pairs one edit apart, ``a`` among ``asking``, whose first ``shared`` letters are the same.

    ``codes`` and ``lengths`` are those of sorted, distinct words.
    """
    # How long a prefix each word shares with the one before it; less than ``shared`` where a block begins.
    common = np.r_[0, (codes[1:] != codes[:-1]).argmax(axis=1)]
    blocks = np.flatnonzero(common < shared)
    home = np.searchsorted(blocks, asking, "right")
    low, high = blocks[home - 1], np.r_[blocks, len(codes)][home]
    # A range's prefix against as many letters of the asking word, one fewer and one more.
    fewer, same, more = np.ones(len(asking), np.int8), np.zeros(len(asking), np.int8), np.ones(len(asking), np.int8)
    found = [(asking[:0], asking[:0])]
    for depth in range(shared, codes.shape[1] - 1):
        if not len(asking):
            break
        # Each range splits into those of the words that go on with the same letter.
        starts = np.flatnonzero(common <= depth)
        begin = np.searchsorted(starts, low)
        times = np.searchsorted(starts, high) - begin
        parent = np.repeat(np.arange(len(low)), times)
        child = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(len(parent))
        low, high, asking = starts[child], np.r_[starts, len(codes)][child + 1], asking[parent]
        fewer, same, more = fewer[parent], same[parent], more[parent]
        letter = codes[low, depth]
        # A word that ends here is as far off as the cell in which the asking word ends too.
        ended = letter == END
        left = lengths[asking] - depth
        distance = np.select([left == -1, left == 0, left == 1], [fewer, same, more], 2)
        near = ended & (distance == 1)
        found.append((asking[near], low[near]))
        unlike = [(codes[asking, at] != letter).astype(np.int8) for at in (depth - 1, depth, min(depth + 1, codes.shape[1] - 1))]
        to_fewer = np.minimum(same + 1, fewer + unlike[0])
        to_same = np.minimum(np.minimum(more, to_fewer) + 1, same + unlike[1])
        to_more = np.minimum(to_same + 1, more + unlike[2])
        going = ~ended & (np.minimum(np.minimum(to_fewer, to_same), to_more) <= 1)
        low, high, asking = low[going], high[going], asking[going]
        # Two edits are as bad as more; this also keeps the cells small.
        fewer, same, more = (np.minimum(cell[going], 2) for cell in (to_fewer, to_same, to_more))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _near_in(part: pd.DataFrame, backwards: bool, length: int) -> pd.DataFrame:
    """Near words within one side's blocks of words with ``length`` letters or one more."""
    codes, lengths = _coded(part["sorted"])
    # Pairs of two longer words belong to the blocks of the next length.
    asking = np.flatnonzero(lengths == length)
    half = length // 2
    shared = length - half if backwards else half
    pairs = [near_pairs(codes, lengths, asking[i : i + ASKING_AT_ONCE], shared) for i in range(0, len(asking), ASKING_AT_ONCE)]
    a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (asking, asking)
    if backwards:
        # Words that begin alike as well have met on the other side.
        alike = np.all([codes[a, lengths[a] - 1 - i] == codes[b, lengths[b] - 1 - i] for i in range(half)], axis=0)
        a, b = a[~alike], b[~alike]
    longer = lengths[b] > length
    a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
    words, n = part["word"].to_numpy(), part["n"].to_numpy()
    near = pd.DataFrame({"word": words[a], "form": words[b], "form_n": n[b]}).sort_values(["form_n", "form"], ascending=[False, True])
    groups = near.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather whole blocks from sorted batches and find the near words in them."""
    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat([waiting, batch], ignore_index=True)
        if len(waiting) >= WORDS_AT_ONCE:
            last = waiting["block"].iloc[-1]
            whole = waiting["block"] != last
            yield from _searched(waiting[whole])
            waiting = waiting[~whole]
    yield from _searched(waiting)


def _searched(blocks: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(blocks):
        for (backwards, length), part in blocks.groupby(["backwards", "length"], sort=False):
            yield _near_in(part, backwards, length)[["word", "n_near", "form", "form_n"]]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many words of ``vocabulary`` (word, n) are one edit away, and the most frequent of them.

    Of equally frequent ones the first in code-point order is taken.  Words without any are left out.
    """
    length = F.length("word")
    # A word meets those of its own length and one more, and those of one less.
    rows = vocabulary.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("length", F.explode(F.array(length, length - 1)))
    half = F.floor(F.col("length") / 2).cast("int")
    shared = F.when(F.col("backwards"), F.col("length") - half).otherwise(half)
    rows = rows.withColumn("sorted", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    rows = rows.withColumn("block", F.concat_ws(" ", "backwards", "length", F.substring("sorted", F.lit(1), shared)))
    in_order = rows.repartition("block").sortWithinPartitions("block", "sorted").select("block", "backwards", "length", "sorted", "word", "n")
    found = in_order.mapInPandas(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def group_spellings(words: DataFrame, word: str = "word") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word with at least 7 letters and 2 occurrences.

    Words are near if one inserted, deleted or replaced letter makes one the other.  A word's
    ``form`` is the most frequent near word, if that occurs 10 times as often at least;
    ``root`` is where following the forms ends, the word itself if it has none.  ``n`` counts
    occurrences and ``n_near`` near words.  Nulls are left out; an empty table gives none.
    """
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT)), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_variant = F.col("form_n") >= TIMES * F.col("n")
    judged = stored(near.select(
        "word", F.when(is_variant, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("form_n")).alias("form_n"),
    ), "spellings")
    # Each form is at least 10 times as frequent as the last, so there are only few steps to a root.
    steps = judged.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = steps.toDF("word", "root")
    while True:
        further = stored(roots.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
