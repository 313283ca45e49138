"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tripgrid.llm import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _expected(words: list[str]) -> dict[str, tuple]:
    counts = {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other), default=None) for word, others in near.items()}
    forms = {word: form for word, form in best.items() if form and counts[form] >= 10 * counts[word]}
    found = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (forms.get(word), root, n, len(near[word]), counts[forms[word]] if word in forms else None)
    return found


@pytest.mark.parametrize("at_once", [spelling_variants.WORDS_AT_ONCE, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling_variants, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(spelling_variants, "ASKING_AT_ONCE", at_once)
    # Made-up words of few letters, so that many are near, with edits at both ends, and a chain of rarer forms.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 10))) for _ in range(250)] + ["x" * 40, "x" * 41, "y" + "x" * 39]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 2, 3, 40]))]
    words += ["gardens"] * 300 + ["gardenz"] * 30 + ["pardenz"] * 3 + ["\U0001d4cdardenz"] * 2 + ["\uffffardenz"] * 2
    table = spark.createDataFrame([(word, "form") for word in words] + [(None, "form")], "word string, form string")
    got = {row.word: tuple(row)[1:] for row in spelling_variants.group_spellings(table).collect()}
    assert got == _expected(words)
    assert got["pardenz"][1] == "gardens"
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_runs_are_cut_at_other_characters_and_keep_accents_in_case(spark):
    docs = spark.createDataFrame([(1, "Überall L'ÉCOLIÈRE_gardens2gardens short żgardens"), (2, None), (3, "")], "doc_id long, text string")
    got = sorted(tuple(row) for row in spelling_variants.letter_runs(docs).collect())
    assert got == sorted([(1, "Überall"), (1, "ÉcoliÈre"), (1, "gardens"), (1, "gardens"), (1, "gardens")])
