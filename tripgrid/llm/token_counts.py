"""Token counts of whole texts under a byte-pair tokenizer.

Most words of a corpus are vocabulary entries, so counting rarely needs a merge.  The
shortcut table holds every vocabulary string that is proven to come out as one token
when it stands alone; a word found there counts one, and only the other words run
through the tokenizer's merges (once per distinct word and worker).
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, pre_tokenizers

TOKENIZER_FILE = "word_bpe_49k.json"
# Merged words kept per worker; the table is emptied when it is full.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED_WORD = 64
# Characters that are already composed and on whose case, kind and white space the
# tokenizer and Python agree.  Other texts are normalised and split by the tokenizer.
COMMON_TEXT = regex.compile(r"[\t-\r\x20-\x7E¡-ɏ‐-‧]*+")


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The words that the tokenizer's merges turn into exactly one token."""
    word_end = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"] or ""
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    to_text = decoders.ByteLevel()
    proven = set()
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith(word_end) and len(entry) > len(word_end):
            stored = entry[: len(entry) - len(word_end)]
            word = to_text.decode([stored])
            same = [piece for piece, _ in to_bytes.pre_tokenize_str(word)] == [stored]
            if same and len(tokenizer.model.tokenize(stored)) == 1:
                proven.add(word)
    return proven


class _WordSizes(dict):
    """Tokens per word between blanks: proven words from the start, others on first sight.

    Another word is split as the tokenizer splits it; parts that are proven count one
    and the rest is merged.
    """

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str], split: Callable):
        super().__init__(dict.fromkeys(whole, 1))
        self._whole = whole
        self._split = split
        self._merge = tokenizer.model.tokenize
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def merged(self, part: str) -> int:
        if part in self._whole:
            return 1
        if part.isascii() and part.isprintable():  # visible ASCII stands for itself in the vocabulary
            return len(self._merge(part))
        return sum(len(self._merge(piece)) for piece, _ in self._bytes.pre_tokenize_str(part))

    def __missing__(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            size = len(self._merge(word))
        else:
            size = sum(map(self.merged, self._split(word)))
        if len(word) <= LONGEST_REMEMBERED_WORD:
            if len(self) >= len(self._whole) + REMEMBERED_WORDS:
                self.clear()
                self.update(dict.fromkeys(self._whole, 1))
            self[word] = size
        return size


@lru_cache(maxsize=2)
def _counter(spec: str, whole: frozenset[str]) -> Callable[[str], int]:
    tokenizer = Tokenizer.from_str(spec)
    layout = json.loads(spec)
    pattern = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    library_split = pre_tokenizers.Split(Regex(pattern), behavior="removed", invert=True)
    specials = [token["content"] for token in layout["added_tokens"]]
    cut_specials = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)").split
    normalize = tokenizer.normalizer.normalize_str
    sizes = _WordSizes(tokenizer, whole, regex.compile(pattern).findall)

    def count(text: str) -> int:
        parts = cut_specials(text)
        total = len(parts) - 1
        for part in parts:
            if COMMON_TEXT.fullmatch(part):
                total += sum(map(sizes.__getitem__, part.lower().split()))
            else:
                words = library_split.pre_tokenize_str(normalize(part))
                total += sum(sizes.merged(word) for word, _ in words)
        return total

    return count


def with_token_counts(
    docs: DataFrame, text: str = "text", into: str = "n_tokens", tokenizer: str | None = None
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``into``.

    ``tokenizer`` is the path of a tokenizer file on the driver (default: the word
    tokenizer in ``TOKENIZER_DIR``).  Its vocabulary, whose size is fixed by the file, is
    sent to the workers.  Counts are those of the tokenizer library without added special
    tokens, truncation or padding; special strings inside a text count one each.  A null
    or empty text has 0 tokens.  Rows are counted one by one, so repeated rows, ties and
    nulls elsewhere change nothing; an existing column ``into`` is replaced.
    """
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        spec = file.read()
    table = docs.sparkSession.sparkContext.broadcast(
        (spec, frozenset(whole_tokens(Tokenizer.from_str(spec))))
    )

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(*table.value)
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, n_tokens(F.col(text)))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
