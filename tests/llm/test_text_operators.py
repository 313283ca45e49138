"""Operators that look at one text at a time, against plain Python and the tokenizer libraries."""

from __future__ import annotations

import math
import os
import random
import re
import unicodedata
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripgrid.llm import language_profiles, perplexity, personal_data, piece_lattice, quality_rules, token_counts

# Made-up texts with the odd cases: null, empty, blanks only, marks, other scripts, very long words.
TEXTS = [
    None, "", " \n\t ", "one", "Hello, world!  It's 2024 <|endoftext|> done.", "naïve Ünïcödé 漢字 \x1d x́",
    "the cat sat. the cat sat. the cat ran\nsame line\nsame line\n\n", "a" * 3000, "word " * 400, "▁ marks ▁▁ and  blanks ",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, a null key, and columns whose names the operators use themselves."""
    rows = [(i, text, "x", 7) for i, text in enumerate(TEXTS)] * 2 + [(None, "no key", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, size int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_token_counts_equal_the_library(docs, nothing):
    library = Tokenizer.from_file(token_counts.tokenizer_path())
    got = token_counts.with_token_counts(docs, into="size").collect()
    assert len(got) == 2 * len(TEXTS) + 1
    for row in got:
        assert row["size"] == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert token_counts.with_token_counts(nothing).count() == 0


def test_pieces_equal_the_library_and_decode_back(docs, nothing):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_lattice.MODEL_FILE))
    coded = piece_lattice.decode_pieces(piece_lattice.encode_pieces(docs), into="back").collect()
    for row in coded:
        assert row.pieces == library.encode(row.text or ""), row.text
        assert row.back == (row.text or "").replace("▁", " ")
    assert piece_lattice.encode_pieces(nothing).count() == 0


def test_text_measures_equal_plain_counts(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        again = {place for i, window in enumerate(windows) if times[window] > 1 for place in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)

    for row in quality_rules.with_text_measures(docs).collect():
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(row.text or ""), row.text


def test_quality_rules_drop_junk_and_keep_prose(spark, nothing):
    words = lambda seed: ["".join(random.Random(1000 * seed + i).choices("abdeilmnorstu", k=2 + (i * seed) % 7)) for i in range(120)]
    prose = lambda seed: " ".join(words(seed)) + "."
    # Made-up junk: symbols after every word, and shouting.
    junk = lambda seed: " ".join(word + "$$$" for word in words(seed))
    loud = lambda seed: " ".join(word.upper() + "!!" for word in words(seed))
    rows = [(i, prose(i + 11), 1) for i in range(40)] + [(50, junk(13), 0), (51, loud(17), 0), (52, "short", 0), (53, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert {row.doc_id for row in quality_rules.keep_good_texts(docs).collect()} == set(range(40))
    assert quality_rules.keep_good_texts(docs).columns == docs.columns
    assert quality_rules.keep_good_texts(nothing).count() == 0


# Made-up prose in scripts that write vowel signs or accents as characters of their own.
HINDI = (
    "सुबह की हल्की धूप में गाँव के लोग अपने खेतों की ओर निकल पड़े। नदी के किनारे बच्चे कागज़ की नावें बना रहे थे और उनकी हँसी दूर तक सुनाई देती थी। "
    "पुराने पीपल के नीचे बैठे दादाजी ने एक लंबी कहानी शुरू की, जिसमें एक राजा और उसका ईमानदार मंत्री था। शाम होते ही सब घर लौट आए, "
    "माँ ने चूल्हे पर रोटियाँ सेंकीं और पूरे आँगन में ताज़ी दाल की खुशबू फैल गई।"
)
VIETNAMESE = unicodedata.normalize("NFD", (
    "Buổi sáng hôm ấy trời trong xanh và gió thổi nhẹ qua những cánh đồng lúa chín vàng. Người dân trong làng dậy sớm để chuẩn bị cho phiên chợ "
    "cuối tuần bên bờ sông. Bà cụ bán bánh mỉm cười với lũ trẻ đang chạy quanh gốc đa già, còn ông lão đánh cá kể lại chuyến đi dài ngoài biển "
    "khi còn trẻ. Đến chiều mọi người trở về nhà, mang theo rau tươi và nhiều câu chuyện vui."
))


def test_quality_rules_keep_prose_with_combining_signs(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    added = spark.createDataFrame([(-1, HINDI), (-2, VIETNAMESE)], documents.schema)
    kept = quality_rules.keep_good_texts(documents.union(added)).where("doc_id < 0")
    assert {row.doc_id for row in kept.collect()} == {-1, -2}


def test_languages_are_told_apart_on_held_out_documents(spark, data_dir, docs, nothing):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    profiles = language_profiles.learn_profiles(documents.where(~language_profiles.held_out()))
    tested = language_profiles.with_language(documents.where(language_profiles.held_out()), profiles)
    assert tested.where("lang_pred = lang").count() >= 0.97 * tested.count()
    odd = {row.text: row for row in language_profiles.with_language(docs, profiles).collect()}
    assert odd[None].lang_pred == odd[""].lang_pred == odd[" \n\t "].lang_pred == "und" and odd[None].score == 0
    assert all(0 <= row.score <= 1 for row in odd.values())
    unlearned = language_profiles.with_language(docs, language_profiles.learn_profiles(nothing.withColumn("lang", nothing.text)))
    assert {row.lang_pred for row in unlearned.collect()} == {"und"}


# Made-up contact data.
PRIVATE = [
    ("write to ann.lee@mail.example.org now", ["email:9:33"]),
    ("from 10.0.0.255 or 300.1.1.1", ["ip:5:15"]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", ["card:5:24"]),
    ("call +1 (555) 123-4567 today", ["phone:5:22"]),
    ("é@b.c x@y é 12 3", []),
]


def test_personal_data_in_strict_form():
    for text, want in PRIVATE:
        assert [f"{kind}:{start}:{end}" for kind, start, end in personal_data.strict_spans(text)] == want


def test_personal_data_in_loose_form_and_redaction(spark, docs, nothing):
    judge = personal_data.trained_judge()
    loose = personal_data.all_spans("my mobile is (555) 123-4567 ok", judge)
    assert [(kind, strict) for kind, _, _, strict in loose] == [("phone", False)]
    assert personal_data.all_spans("in the year 2017-10-12 we sold 1234567 items on page 12", judge) == []
    texts = spark.createDataFrame([(text,) for text, _ in PRIVATE] + [(None,), ("",)], "text string")
    redacted = [row.text for row in personal_data.redact_personal_data(texts).collect()]
    assert redacted[0] == "write to [email] now" and redacted[3] == "call [phone] today" and redacted[-2:] == [None, ""]
    assert personal_data.with_personal_data(docs).where("size(spans) > 0").count() == 0
    assert personal_data.with_personal_data(nothing).count() == 0


def test_spelled_out_addresses_are_proposed_in_any_case():
    # Made-up addresses.
    for address in ("ann[AT]example.com", "ann (AT) example.com", "Ann AT Mail.com", "ann [ at ] example.com", "ann At mail Dot com"):
        assert personal_data.candidates(address) == [("email", 0, len(address))], address
    judge = personal_data.trained_judge()
    found = [personal_data.all_spans(f"write to ann[AT]example.com {rest}", judge) for rest in ("today", "at noon")]
    assert found[0] == found[1] == [("email", 9, 27, False)]


def test_perplexity_keeps_trusted_text_and_drops_noise(spark):
    # Made-up prose and noise; some texts repeat, and one language has no trusted text.
    good = [(i, f"the quiet river runs past the old mill number {i} and the green hills", "en") for i in range(60)]
    odd = [(100, "QX%%zj$$ ##VVkq ~~ww{{}}||zzQQ %%%% $$$$ @@xx^^", "en"), (101, None, None), (102, "", None)]
    more = [(103, "the quiet river runs past the old mill and the green hills", None), (104, "the quiet river runs past the green hills", "xx")]
    docs = spark.createDataFrame(good + odd + more, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 60").select("doc_id").union(spark.createDataFrame([(None,), (777,)], "doc_id long"))
    judged = {row.doc_id: row for row in perplexity.judge_by_perplexity(docs, trusted).collect()}
    assert {key for key, row in judged.items() if row.kept} == {*range(60), 103, 104}
    assert judged[101].perplexity is None and judged[102].perplexity is None
    assert perplexity.judge_by_perplexity(docs.where("doc_id < 0"), trusted).count() == 0
    assert perplexity.judge_by_perplexity(docs, trusted.limit(0)).where("kept").count() == len(docs.dropna(subset=["text"]).collect()) - 1


def test_model_equals_kneser_ney_by_hand_and_shards_change_nothing(spark, monkeypatch):
    texts = ["abra cadabra", "a bar abroad 😀", "brb", "漢字 abra", None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts * 3)], "doc_id long, text string")
    model = perplexity.train(docs).cache()

    def by_hand(text: str) -> float:
        """The same model from plain counts."""
        lines = ["\n\n\n" + t for t in texts * 3 if t]
        units = lambda t: [t.encode("utf-16-le")[i : i + 2] for i in range(0, len(t.encode("utf-16-le")), 2)]
        counts = {4: Counter(tuple(u[i : i + 4]) for u in map(units, lines) for i in range(len(u) - 3))}
        for order in (3, 2, 1):
            counts[order] = Counter(gram[1:] for gram in counts[order + 1])
        discounts = {}
        for order, found in counts.items():
            n1, n2, n3, n4 = (max(list(found.values()).count(i), 1) for i in (1, 2, 3, 4))
            y = n1 / (n1 + 2 * n2)
            raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
            discounts[order] = [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]

        def p(gram: tuple) -> float:
            if not gram:
                return 1 / (len(counts[1]) + 1)
            found, off = counts[len(gram)], discounts[len(gram)]
            same = {g: n for g, n in found.items() if g[:-1] == gram[:-1]}
            if not same:
                return p(gram[1:])
            cut = lambda n: off[min(n, 3) - 1]
            own = max(found[gram] - cut(found[gram]), 0) if gram in found else 0
            return (own + sum(map(cut, same.values())) * p(gram[1:])) / sum(same.values())

        line = units("\n\n\n" + text)
        return math.exp(-sum(math.log(p(tuple(line[i : i + 4]))) for i in range(len(line) - 3)) / (len(line) - 3))

    asked = spark.createDataFrame([(0, "abra"), (1, "a bard 😀"), (2, "zz 漢 z"), (3, "b")], "doc_id long, text string")
    for rows in (perplexity.SHARD_ROWS, 40):
        monkeypatch.setattr(perplexity, "SHARD_ROWS", rows)
        monkeypatch.setattr(perplexity, "UNITS_AT_ONCE", rows)
        for row in perplexity.with_perplexity(asked, model).join(asked, "doc_id").collect():
            assert row.perplexity == pytest.approx(by_hand(row.text), rel=1e-4), row.text
