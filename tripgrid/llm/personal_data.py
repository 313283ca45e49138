"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Spans in a strict written form always count.  Looser patterns propose further candidates, such
as a phone number without its plus or an address with "at" spelled out.  Boosted trees judge
them by their format and the words around them, and a candidate is added from a probability
that keeps false finds rare.  The trees learn from examples that this module writes itself, so
no text of a corpus is needed to train them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.boosted_trees import fit_trees, probability

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

AT, DOT = r"(?: ?[\[(] ?at ?[\])] ?| at )", r"(?: ?[\[(] ?dot ?[\])] ?| dot |\.)"
LOOSE_EMAIL = re.compile(rf"\b[A-Za-z0-9][A-Za-z0-9._+-]{{0,63}}{AT}[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{1,63}}){{1,4}}", re.I)
SPELLED_AT = re.compile(AT, re.I)
LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-]|\.[0-9])")
CUES = {
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|teléfono|téléphone)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\b", re.I),
    "email": re.compile(r"\b(?:mail|e-mail|email|contact|write|reach|correo|courriel)\b", re.I),
}
CONTEXT_CHARS = 30
# Added spans must be right this often among held-back examples.
PRECISION = 0.995
EXAMPLES = 1000


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost one look."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the data in strict form, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        number = lambda match: re.sub(r"[^0-9]", "", match[0])
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(number(m)) <= 19 and luhn(number(m))]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(number(m)) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data in a looser form; they may overlap."""
    found = []
    if SPELLED_AT.search(text):
        found += [("email", *m.span()) for m in LOOSE_EMAIL.finditer(text)]
    if DIGIT.search(text):
        for m in LOOSE_NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            found += [("phone", *m.span())] * (7 <= digits <= 15) + [("card", *m.span())] * (13 <= digits <= 19)
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    digits = re.sub(r"[^0-9]", "", span)
    groups = re.findall(r"[0-9]+", span)
    cue = lambda name: float(bool(CUES[name].search(before)))
    return [
        len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        float("(" in span), span.count("-"), span.count("."), span.count(" "),
        float(len(digits) > 12 and luhn(digits)), cue("phone"), cue("card"), cue("email"),
        float(bool(re.search(r"[\[(] ?(?:at|dot)", span, re.I))), float(" dot " in span.lower()),
        float(bool(re.match(r"(?:19|20)[0-9]{2}[-. ]", span))), float(bool(re.match(r" ?[%$€£]", after) or re.search(r"[$€£#] ?$", before))),
    ]


def _examples(rng: np.random.Generator) -> Iterator[tuple[str, str, str, int]]:
    """Made-up labelled candidates: (kind, text before, span, label)."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    plain = lambda: pick("the total was ", "of the ", "and then ", "in version ", "order ", "see page ", "")
    for _ in range(EXAMPLES):
        a, b, c = digits(3), digits(3), digits(4)
        phone = pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}")
        yield "phone", pick("phone: ", "call me at ", "tel. ", "my mobile is "), phone, 1
        yield "phone", plain(), f"({a}) {b}-{c}", 1
        number = pick(
            digits(9), f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(3)} {digits(3)} {digits(3)}", digits(12),
            f"{digits(2)}.{digits(2)}.20{digits(2)}", f"{digits(4)}-20{digits(2)}", f"{a}-{b}-{c}", digits(14),
        )
        yield "phone", plain(), number, 0
        body = digits(14)
        check = next(d for d in "0123456789" if luhn(body + d))
        yield "card", pick("card number ", "my visa ", "credit card: "), body + check, 1
        wrong = pick(*(d for d in "0123456789" if d != check))
        yield "card", pick(plain(), "card "), body + wrong, 0
        yield "card", plain(), body + check, 0
        name, host, end = pick("ann", "joe.lee", "info", "m.diaz7"), pick("mail", "example", "post-box"), pick("com", "org", "de")
        yield "email", pick("write to ", "contact ", ""), f"{name} {pick('[at]', '(at)')} {host} {pick('[dot]', '(dot)', 'dot')} {end}", 1
        yield "email", pick("mail me: ", "e-mail "), f"{name} at {host} dot {end}", 1
        yield "email", plain(), pick(f"look at {host}.{end}", f"met at noon.{name}", f"stop at dot {name}.{host}"), 0
    for _ in range(EXAMPLES):
        name, at, host = pick("ann", "joe.lee", "info", "m.diaz7"), pick("[at]", "(at)", " [at] ", " (at) "), pick("mail", "example", "post-box")
        yield "email", pick("write to ", "contact ", plain()), f"{name}{at}{host}.{pick('com', 'org', 'de', 'co.uk')}", 1
        yield "email", pick("write to ", "contact ", "reach "), f"{pick('us', 'me', 'them')} at {host}.{pick('com', 'org', 'de', 'co.uk')}", 0


@lru_cache(maxsize=1)
def trained_judge() -> dict[str, tuple[list, float]]:
    """Per kind the trees and the probability from which a candidate is added."""
    rows = {kind: ([], []) for kind in ("phone", "card", "email")}
    for kind, before, span, label in _examples(np.random.default_rng(3)):
        rows[kind][0].append(features(before + span, kind, len(before), len(before) + len(span)))
        rows[kind][1].append(label)
    judge = {}
    for kind, (x, y) in rows.items():
        x, y = np.array(x), np.array(y)
        held = np.random.default_rng(4).random(len(y)) < 0.3
        trees = fit_trees(x[~held], y[~held])
        chance = probability(trees, x[held])
        right = [(cut, y[held][chance >= cut].mean()) for cut in np.linspace(0.5, 0.99, 50) if (chance >= cut).any()]
        judge[kind] = (trees, min((cut for cut, share in right if share >= PRECISION), default=2.0))
    return judge


def all_spans(text: str, judge: dict[str, tuple[list, float]]) -> list[tuple[str, int, int, bool]]:
    """Strict spans and the added ones, by kind and place.  Added ones overlap no other span."""
    found = [(*span, True) for span in strict_spans(text)]
    scored = []
    for kind, start, end in candidates(text):
        trees, cut = judge[kind]
        chance = float(probability(trees, np.array([features(text, kind, start, end)]))[0])
        if chance >= cut:
            scored.append((-chance, start, end, kind))
    for _, start, end, kind in sorted(scored):
        if all(end <= other[1] or start >= other[2] for other in found):
            found.append((kind, start, end, False))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the array ``into`` of (kind, start, end, strict), in code points, end exclusive.

    Spans are ordered by kind, then place.  A null or empty text has none.  Every row is
    searched by itself and whole; an existing column ``into`` is replaced.
    """
    judge = trained_judge()

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "strict")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in all_spans(t or "", judge)] for t in texts], dtype=object)

    return docs.withColumn(into, find(F.col(text)))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one replacement, named after the first.  Null texts stay null.
    """
    judge = trained_judge()

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: _redacted(t, all_spans(t, judge)) if t else t)

    return docs.withColumn(text, redact(F.col(text)))


def _redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of strict personal data per document, a digest of their places, and all spans found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_personal_data(docs).withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
