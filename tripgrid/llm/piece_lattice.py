"""SentencePiece encoding and decoding over a lattice of pieces.

A word's lattice has an edge for every substring that is a piece.  Byte-pair models don't pick
the path with the best sum of scores, so the fold goes by what their merges leave standing: a
path is the encoding exactly if each piece survives the merges alone and so does each pair of
neighbours.  Only one such path leads to any place of the word, so a walk from left to right
settles it.  Words are settled once per worker and looked up after that.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("-inf")
# No piece holds a space mark after another character, so nothing spans these units.
UNIT = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Twice as many words and pairs are remembered at most: once so many are new, the older ones go.
REMEMBERED = 250_000
# Texts encoded at once; piece ids take more room than the text they come from.
ROWS_AT_ONCE = 500
LONGEST_REMEMBERED = 64


class Memory:
    """What was worked out lately: when ``most`` new entries have come, those not asked for since are dropped."""

    def __init__(self, most: int = REMEMBERED):
        self.most = most
        self.new: dict = {}
        self.old: dict = {}

    def get(self, key):
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is not None:
                self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self.new) >= self.most:
            self.old, self.new = self.new, {}
        self.new[key] = value


class PieceLattice:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.ids = {processor.id_to_piece(i): i for i in plain}
        self.scores = {processor.id_to_piece(i): processor.get_score(i) for i in plain}
        self.bytes = {int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)}
        self.raw = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        merges = {piece: self.merges(piece) for piece in self.ids}
        # Pieces that the merges make of their own text, with the steps that lead there.
        self.steps = {piece: steps for piece, steps in merges.items() if len(steps) == len(piece) - 1}
        # The lengths of pieces, longest first, for each first three characters, so that few substrings are tried.
        lengths: dict[str, set[int]] = {}
        for piece in self.steps:
            lengths.setdefault(piece[:3], set()).add(len(piece))
        short = {start: found | lengths.get(start[:2], set()) for start, found in lengths.items()}
        self.lengths = {start: sorted(found | {1}, reverse=True) for start, found in short.items()}
        self.words = Memory()
        # For each piece, whether it stands before others; forgotten as a whole once there are too many.
        self.after: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        # All pieces' bytes in a row, a plain space for each mark, to decode many ids at once.
        spaced = [self.raw.get(i, b"").replace(SPACE.encode(), b" ") for i in ids]
        self.letters = np.frombuffer(b"".join(spaced), np.uint8)
        self.sizes = np.array([len(piece) for piece in spaced])
        self.places = np.cumsum(self.sizes) - self.sizes

    def merges(self, text: str) -> list[tuple[float, str, str]]:
        """The model's merges of a short text, best score first, then leftmost: each score, and the first and last part after it."""
        parts, steps, score = list(text), [], self.scores.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NEVER)
            steps.append((best, parts[0], parts[-1]))
        return steps

    def stand(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what the merges leave of their text.

        Each piece comes about by its own steps, the better score first, unless a merge across
        the border between them is better than both next steps at any time.
        """
        score = self.scores.get
        if left + right in self.scores:
            return False
        ours, theirs = iter(self.steps.get(left, ())), iter(self.steps.get(right, ()))
        last, first, end = left[-1], right[0], (NEVER, "", "")
        mine, other, across = next(ours, end), next(theirs, end), score(last + first, NEVER)
        while mine is not end or other is not end:
            if across > mine[0] and across >= other[0]:
                return False
            if mine[0] >= other[0]:
                changed, last, mine = mine[2] != last, mine[2], next(ours, end)
            else:
                changed, first, other = other[1] != first, other[1], next(theirs, end)
            if changed:
                across = score(last + first, NEVER)
        return across == NEVER

    def word(self, text: str) -> bytes:
        """The ids of a unit's pieces, given without its first space mark, as 32-bit numbers; remembered unless it is very long."""
        found = self.words.get(text)
        if found is None:
            found = np.array(self.settle(SPACE + text), np.int32).tobytes()
            if len(text) <= LONGEST_REMEMBERED:
                self.words.put(text, found)
        return found

    def settle(self, text: str) -> list[int]:
        """Follow the word's edges from the left, longest first, while each stands beside the last.

        A place from which no edge goes on is closed; as only one standing path leads to any
        place, no other way there has to be tried.
        """
        path, at, closed, steps = [], 0, set(), self.steps
        if self.pairs > REMEMBERED:
            self.after, self.pairs = {}, 0
        while at < len(text):
            before = path[-1] if path else ""
            after = self.after.get(before)
            if after is None:
                after = self.after[before] = {}
            lengths = self.lengths.get(text[at : at + 3])
            if lengths is None:
                lengths = self.lengths.get(text[at : at + 2], (1,))
            for length in lengths:
                piece = text[at : at + length]
                stands = after.get(piece)
                if stands is None and (piece in steps or length == 1):
                    stands = after[piece] = not before or self.stand(before, piece)
                    self.pairs += 1
                if stands and at + len(piece) not in closed:
                    path.append(piece)
                    at += len(piece)
                    break
            else:
                closed.add(at)
                at -= len(path.pop())
        found = []
        for piece in path:
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.bytes[byte] for byte in piece.encode()]
        return found

    def encode(self, text: str) -> bytes:
        """The piece ids of a text as 32-bit numbers."""
        if SPACE in text or "  " in text or text[-1:] == " " or text[:1] in ("", " "):
            units = [unit[1:] for unit in UNIT.findall(SPACE + text.replace(" ", SPACE))] if text else []
        else:
            units = text.split(" ")
        known = self.words.new.get
        return b"".join([known(unit) or self.word(unit) for unit in units])

    def decode(self, pieces: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, pieces)).decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def decode_all(self, pieces: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of several texts from all their piece ids; a text's ids end at its place in ``ends``."""
        sizes = self.sizes[pieces]
        filled = np.cumsum(sizes)
        letters = self.letters[np.repeat(self.places[pieces] - filled + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        borders = np.r_[0, np.r_[0, filled][ends]]
        # The first space mark belongs to no text.
        return [letters[start + 1 : end] for start, end in zip(borders, borders[1:])]


@lru_cache(maxsize=2)
def _lattice(model: bytes) -> PieceLattice:
    return PieceLattice(model)


def _model(docs: DataFrame, path: str | None):
    """The model file's content, whose size is fixed, for all workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(
    docs: DataFrame, text: str = "text", into: str = "pieces", restored: str | None = None, model: str | None = None, remembered: int = REMEMBERED
) -> DataFrame:
    """``docs`` with the piece ids of each whole text, as the model's own library gives them.

    No begin or end pieces are added.  Characters without a piece become byte pieces.  A null
    or empty text has no pieces.  With ``restored``, that column says whether the pieces decode
    to the text again.  Each worker remembers up to twice ``remembered`` words, 200 bytes each or
    so; with fewer it works more of them out again.  Rows are encoded one by one, so nulls, ties and repeated rows elsewhere
    change nothing; existing columns with these names are replaced.
    """
    content = _model(docs, model)

    added = [T.StructField(into, T.ArrayType(T.IntegerType()))]
    if restored:
        added.append(T.StructField(restored, T.BooleanType()))
    passed = [name for name in docs.columns if name not in (into, restored)]
    rows = docs.select(*passed, F.col(text).alias("_encoded_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(content.value)
        lattice.words.most = remembered
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                *columns, texts = batch.slice(start, ROWS_AT_ONCE).columns
                texts = [text or "" for text in texts.to_pylist()]
                pieces = [lattice.encode(text) for text in texts]
                ends = np.cumsum([len(ids) // 4 for ids in pieces], dtype=np.int32)
                ids = np.frombuffer(b"".join(pieces), np.int32)
                columns.append(pa.ListArray.from_arrays(np.r_[np.int32(0), ends], ids))
                if restored:
                    back = lattice.decode_all(ids, ends)
                    columns.append(pa.array([found == text.encode() for found, text in zip(back, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = T.StructType(rows.schema.fields[:-1] + added)
    names = schema.fieldNames()
    return rows.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, pieces: str = "pieces", into: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with the text that each array of piece ids stands for; null for a null array.

    Decoding restores every encoded text, but for space marks (U+2581) in it, which become spaces.
    """
    content = _model(docs, model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = _lattice(content.value)
        for arrays in batches:
            yield pd.Series([None if ids is None else lattice.decode(ids) for ids in arrays], dtype=object)

    return docs.withColumn(into, decode(F.col(pieces)))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document, and whether decoding them gives back its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_pieces(docs, restored="restored")
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "restored", "pieces")
