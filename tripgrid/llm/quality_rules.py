"""Weakly supervised quality rules.

Each rule votes a text good or bad, or abstains.  No rule is trusted by itself: how often
good and bad texts get each vote is estimated from all votes by expectation-maximisation,
and a text is kept by the posterior probability that it is good.  Everything runs as
DataFrame expressions; the estimation works on the counts of distinct vote patterns, of
which there are at most 3 to the number of rules however many texts there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.storage import stored
from tripgrid.session import checkpoint_root

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
# Share of bad texts, and how often bad and good texts get a vote, from which the estimation starts.
START_BAD = 0.05
START_RATES = {"bad": (0.5, 0.05), "good": (0.3, 0.6)}
# Texts that no rule objects to say little about the bad ones.  So no estimate may claim that
# a rule objects to fewer good texts, or approves of more bad ones, than this.
LEAST_FALSE_ALARMS = 0.02
MOST_FALSE_APPROVALS = 0.3
KEEP_FROM = 0.5
ITERATIONS = 30
SETTLED = 1e-3

# Each rule: a measure, the value up to which it votes good (None: it never does) and the
# value from which it votes bad.  Otherwise it abstains, also where the measure is undefined.
RULES = {
    "marks_per_word": (0.35, 0.5),
    "symbols_per_word": (None, 0.1),
    "capitals_per_char": (None, 0.4),
    "shouts_per_word": (None, 0.2),
    "repeated_share": (None, 0.35),
    "repeated_lines": (None, 0.3),
    "chars_per_word": (None, 14.0),
}

WINDOWS = """
slice(
    zip_with(
        zip_with(hashes, slice(hashes, 2, size(hashes)), (a, b) -> xxhash64(a, b)),
        slice(hashes, 3, size(hashes)), (ab, c) -> xxhash64(ab, c)),
    1, greatest(size(hashes) - 2, 0))
"""
FOUND_AGAIN = """
sort_array(transform(
    filter(placed, (x, k) -> x.w = get(placed, k + 1).w OR (k > 0 AND x.w = get(placed, k - 1).w)),
    x -> x.i))
"""
# Each window found again adds the words that the one before it has not covered.
COVERED = """
aggregate(found_again, struct(-3 AS last, 0L AS n),
    (a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n), a -> a.n)
"""


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of word, line and character counts of each whole text.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed
    and carriage return.  ``n_repeat_words`` counts the words inside three-word windows that
    the text holds twice or more.  Vowel signs and accents written as characters of their own
    belong to their letters and are no marks.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    left = lambda value, drop: F.length(F.regexp_replace(value, drop, "")).cast("long")
    measured = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(body, BLANKS), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace(body, r"[\p{L}\p{M}\p{N}\s]+", "").alias("marks"),
        left(body, r"\P{Lu}+").alias("n_capitals"),
    )
    # Windows are compared by 64-bit hashes of their words, side by side once sorted.  Only
    # texts with equal windows need to know where these are.
    measured = (
        measured.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("windows", F.expr(WINDOWS))
        .withColumn("again", F.size(F.array_distinct("windows")) < F.size("windows"))
        .withColumn(
            "placed", F.expr("if(again, sort_array(transform(windows, (x, i) -> struct(x AS w, i AS i))), NULL)")
        )
        .withColumn("found_again", F.expr(FOUND_AGAIN))
    )
    n_words = F.size("words").cast("long")
    return measured.select(
        "row.*",
        F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            left(F.col("marks"), rf"[^{SYMBOLS}]+").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.expr(COVERED), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.length("marks").cast("long").alias("n_marks"),
            "n_capitals",
            left(F.col("marks"), r"[^!?]+").alias("n_shouts"),
        ).alias("measures"),
    )


def rule_votes(measures: str = "measures") -> Column:
    """The votes of ``RULES`` as 1.0 or 0.0: an array of 1, then per rule "bad" and "good"."""
    m = lambda name: F.col(f"{measures}.{name}").cast("double")
    share = lambda part, whole: F.when(m(whole) > 0, m(part) / m(whole))
    values = {
        "marks_per_word": share("n_marks", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "shouts_per_word": share("n_shouts", "n_words"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "repeated_lines": F.when(m("n_lines") > 1, m("n_dup_lines") / m("n_lines")),
        "chars_per_word": share("word_chars", "n_words"),
    }
    votes = [F.lit(True)]
    for name, (good, bad) in RULES.items():
        votes += [values[name] >= bad, F.lit(False) if good is None else values[name] <= good]
    return F.array(*(F.coalesce(vote, F.lit(False)).cast("double") for vote in votes))


def _bad_probability(votes: Column, weights: list[float]) -> Column:
    """Posterior probability of a bad text: prior odds times the likelihood ratio of each vote cast."""
    products = F.zip_with(votes, F.lit(weights), lambda vote, weight: vote * weight)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda total, x: total + x)))


def _weights(share: float, rates: list[tuple[float, float]]) -> list[float]:
    return [math.log(share / (1 - share))] + [math.log(in_bad / in_good) for in_bad, in_good in rates]


def fit_vote_weights(votes: DataFrame) -> list[float]:
    """Estimate what each vote of a column ``votes`` says, as logarithms of odds for a bad text.

    The first weight is that of the share of bad texts; then come those of each rule's bad
    and good vote.  An empty table gives the starting values.
    """
    checkpoint_root(votes.sparkSession)
    patterns = votes.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    start = list(START_RATES.values()) * len(RULES)
    weights = _weights(START_BAD, start)
    for _ in range(ITERATIONS):
        bad = F.col("n") * F.col("vote") * F.col("p")
        counted = (
            patterns.select("n", _bad_probability(F.col("votes"), weights).alias("p"), F.posexplode("votes").alias("i", "vote"))
            .groupBy("i")
            .agg(F.sum(bad).alias("bad"), F.sum(F.col("n") * F.col("vote") - bad).alias("good"))
        )
        total, *cast = [(row["bad"], row["good"]) for row in counted.orderBy("i").collect()] or [None]
        if total is None:
            break
        # One imagined text of each kind with the starting rates steadies rules that hardly vote.
        rates = [
            ((in_bad + b) / (total[0] + 1), (in_good + g) / (total[1] + 1))
            for (in_bad, in_good), (b, g) in zip(cast, start)
        ]
        for i, (in_bad, in_good) in enumerate(rates):
            if i % 2 == 0:  # a bad vote never speaks for a text
                in_good = max(in_good, LEAST_FALSE_ALARMS)
                rates[i] = (max(in_bad, in_good), in_good)
            else:  # nor a good vote against it
                rates[i] = (min(in_bad, in_good, MOST_FALSE_APPROVALS), in_good)
        before, weights = weights, _weights((total[0] + START_BAD) / (sum(total) + 1), rates)
        if max(abs(x - y) for x, y in zip(before, weights)) < SETTLED:
            break
    return weights


def score_quality(docs: DataFrame, text: str = "text", keep_text: bool = True, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``quality`` (posterior, 0 to 1) and ``kept``.

    A text fails the base rules with under 50 words or with over half its words in repeated
    three-word windows; it is then never kept.  Others are kept from a posterior of
    ``keep_from``.  Null and empty texts have no words and fail.  Every row is judged by its
    text alone, so repeated rows get equal verdicts and nulls in other columns change
    nothing; existing columns with these names are replaced.

    Measuring is the dear part, so the measured rows are written once to the session's
    checkpoint folder and read for both the estimation and the verdict.  ``keep_text=False``
    leaves the text out of them and out of the result.
    """
    added = {"measures", "base_failed", "quality", "kept"} - {text}
    measured = with_text_measures(docs.drop(*added), text)
    if not keep_text:
        measured = measured.drop(text)
    measured = stored(measured, "text-measures")
    return _judged(measured, fit_vote_weights(measured.select(rule_votes().alias("votes"))), keep_from)


def _judged(measured: DataFrame, weights: list[float], keep_from: float) -> DataFrame:
    n_words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (
        measured.withColumn("base_failed", (n_words < 50) | (100 * repeated > 50 * n_words))
        .withColumn("quality", 1 - _bad_probability(rule_votes(), weights))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
    )


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept by :func:`score_quality`, columns unchanged.

    Whole rows are too large to store on the way, so only the votes are, and the texts are
    measured once more for the verdict.  That verdict is a filter, which Spark would copy the
    measuring into wherever it names a measure; as the output of a generator the measures are
    settled before.
    """
    votes = stored(with_text_measures(docs.select(F.col(text).alias("text"))).select(rule_votes().alias("votes")), "votes")
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    measured = with_text_measures(row).select("row", F.explode(F.array("measures")).alias("measures"))
    return _judged(measured, fit_vote_weights(votes), KEEP_FROM).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document with the verdict of the quality rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, keep_text=False).select(
        "doc_id",
        *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "quality",
    )
