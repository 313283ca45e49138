"""The jobs over whole document tables, against plain Python on the smallest lake and on one of odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from tripgrid.llm import language_profiles, near_duplicates, perplexity, personal_data, quality_rules, suffix_index, token_counts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, lake):
    return {row.doc_id: row.text for row in spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text").collect()}


def _by_id(table):
    rows = table.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts_and_limit(spark, lake, texts):
    library = Tokenizer.from_file(token_counts.tokenizer_path())
    got = _by_id(token_counts.document_token_counts(spark, lake))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[key].n_bytes, got[key].n_tokens, got[key].over_limit) == (len((text or "").encode()), n, n > 2048)


def test_quality_counts_and_base_rules(spark, lake, texts):
    got = _by_id(quality_rules.document_quality(spark, lake))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = len(words) < 50 or 100 * got[key].n_repeat_words > 50 * len(words)
        assert (got[key].n_words, got[key].base_failed) == (len(words), failed) and not (failed and got[key].kept)


def test_digests_of_what_earlier_documents_lack(spark, lake, texts):
    got, earlier = _by_id(suffix_index.documents_without_repeats(spark, lake)), set()
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        covered = bytearray(len(raw) + 1)
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        for i, string in enumerate(strings):
            if string in earlier:
                covered[i : i + 50] = b"\1" * 50
        earlier.update(strings)
        kept = bytes(byte for byte, gone in zip(raw, covered) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        row = got[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), len(raw) - len(kept), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_languages_are_held_out_by_checksum(spark, lake, texts):
    got = _by_id(language_profiles.document_languages(spark, lake))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        assert got[key].held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        assert (got[key].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[key].score <= 1


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _strict_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and _luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    }
    return [(kind, *match.span()) for kind, (form, fits) in forms.items() for match in re.finditer(form, text) if fits(match[0])]


def test_strict_personal_data_stays_among_the_finds(spark, lake, texts):
    got = _by_id(personal_data.document_personal_data(spark, lake))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        spans = [":".join(map(str, span)) for span in _strict_spans(text or "")]
        assert got[key].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[key].spans.split(","))


def test_one_document_of_each_group_is_kept(spark, lake, texts):
    got = _by_id(near_duplicates.document_near_duplicates(spark, lake))
    assert got.keys() == texts.keys()
    for key, row in got.items():
        assert row.kept == (key == row.component_id) and row.component_id <= key and got[row.component_id].kept


def test_perplexity_judges_every_document(spark, lake, texts):
    got = _by_id(perplexity.document_perplexity(spark, lake))
    assert got.keys() == texts.keys()
    assert all((row.perplexity is None) == (not texts[key]) for key, row in got.items())
