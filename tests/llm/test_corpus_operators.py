"""Operators that compare texts, vectors or sources with each other, against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.llm import curve_search, near_duplicates, source_mixing, suffix_index


def _texts() -> list[str | None]:
    """Made-up texts: exact and near copies, a shared passage, short, empty and missing ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = fresh(120), fresh(40)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(passage + fresh(60)), " ".join(fresh(30) + passage + fresh(30))]
    for _ in range(25):
        changed = list(base)
        for place in rng.sample(range(120), rng.randint(1, 14)):
            changed[place] = rng.choice(words)
        texts.append(" ".join(changed))
    return texts + [" ".join(fresh(50)) for _ in range(20)] + [None, "", "  ", "one", "One", "two words", "é" * 60, "aé" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 5, text, None, 1) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int")


def _components(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets[key] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    found = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if linked and found[a] < found[b]:
                    found[b], changed = found[a], True
    return found


def test_near_duplicate_groups_equal_brute_force(docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == _components(texts, 2)
    assert near_duplicates.near_duplicate_groups(docs.where("doc_id < 0")).count() == 0


def test_one_row_of_each_group_stays(spark, docs):
    doubled = docs.union(docs).union(spark.createDataFrame([(None, "two words", None, None)], docs.schema))
    kept = near_duplicates.drop_near_duplicates(doubled)
    texts = {row.doc_id: row.text for row in docs.collect()}
    worded = {key for key, text in texts.items() if text and text.split()}
    groups = {root for key, root in _components(texts, 5).items() if key in worded}
    assert kept.columns == docs.columns
    assert kept.where("text RLIKE '[^ ]'").count() == len(groups)
    assert kept.where("text IS NULL OR NOT text RLIKE '[^ ]'").count() == 2 * (len(texts) - len(worded))


def test_rows_keep_their_place_when_files_are_split_anew(spark, scratch):
    import corpus_pipeline

    # Every third text is the same; the others are unlike each other.
    rows = [(i, " ".join(f"w{0 if i % 3 == 0 else i}x{j}" for j in range(40))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "doc_id").write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        ids = [row.doc_id for row in kept.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(i for i in ids if i % 3) == [i for i in range(300) if i % 3]
    assert sum(i % 3 == 0 for i in ids) == 1


def test_outer_members_of_a_family_are_linked(spark):
    # A and B are near copies, but the star of their family only pairs each with its centre.
    words = [f"w{i}" for i in range(100)]
    outer = words[:88] + [f"x{i}" for i in range(12)]
    texts = {1: words, 2: words[:80] + [f"y{i}" for i in range(20)], 3: outer, 4: outer[:-2] + ["z0", "z1"]}
    docs = spark.createDataFrame([(key, " ".join(text)) for key, text in texts.items()], "id long, text string")
    placed = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 4)], "id long, family long, component long")
    links = {(row.a, row.b) for row in near_duplicates._missed_links(placed, near_duplicates._sets(docs, placed, 1)).collect()}
    assert (3, 4) in links and (2, 3) not in links


def test_long_near_copies_among_many_shorter_variants_are_linked(spark):
    # Made-up sentences.  The variants have smaller ids, so they are the centres of most buckets.
    rng = random.Random(11)
    sentences = [[f"s{i}w{j}" for j in range(10)] for i in range(30)]
    join = lambda parts: " ".join(word for part in parts for word in part)
    for kept in (23, 13):
        texts = {i: join(sentences[j] for j in sorted(rng.sample(range(30), kept))) for i in range(150)}
        texts |= {1000 + i: join(sentences) + f" end{i}" for i in range(2)}
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicate_groups(docs).collect()}
        assert got == _components(texts, 2), kept


def test_repeated_strings_equal_brute_force(docs):
    texts = sorted((row.doc_id, (row.text or "").encode()) for row in docs.collect())
    got = {row.doc_id: row for row in suffix_index.without_repeats(docs).collect()}
    earlier: set[bytes] = set()
    for key, raw in texts:
        covered = np.zeros(len(raw), bool)
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        for i, string in enumerate(strings):
            if string in earlier:
                covered[i : i + 50] = True
        earlier.update(strings)
        assert bytes(got[key].kept_bytes) == bytes(b for b, gone in zip(raw, covered) if not gone), key
        assert sum(span.end - span.start for span in got[key].removed) == covered.sum()
    assert suffix_index.without_repeats(docs.where("doc_id < 0")).count() == 0


def test_levels_merge_and_keep_the_smallest_document():
    index = suffix_index.LevelIndex()
    for doc in range(40, 0, -1):
        index.add(np.array([doc % 7, 100 + doc], np.uint64), np.array([doc, doc]))
    assert len(index.levels) < 8
    assert index.smallest_doc(np.array([3, 105, 999], np.uint64)).tolist() == [3, 5, np.iinfo(np.int64).max]


def test_neighbours_are_found_again(spark, data_dir):
    vectors = spark.read.parquet(os.path.join(data_dir, "sf0.01", "embeddings.parquet"))
    odd = spark.createDataFrame(
        [(90001, None), (90002, [0.0] * 64), (90003, [float("nan")] * 64), (90004, [1.0, 2.0])], "vec_id long, embedding array<float>"
    )
    vectors = vectors.select("vec_id", "embedding").union(odd)
    found = defaultdict(dict)
    for row in curve_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found[row.query_id][row.vec_id] = row.score
    rows = [(row.vec_id, row.embedding) for row in vectors.where("vec_id < 90000").collect()]
    ids, x = np.array([key for key, _ in rows]), np.array([vector for _, vector in rows], np.float64)
    hits = 0
    for query in found:
        scores = x @ x[ids == query][0]
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits += len(set(best.tolist()) & set(found[query]))
        assert all(abs(scores[ids == key][0] - score) < 1e-9 for key, score in found[query].items())
    assert len(found) == sum(ids % 20 == 0) and hits >= 0.9 * 20 * len(found)


def _recall(spark, x: np.ndarray, every: int) -> float:
    vectors = spark.createDataFrame([(i, list(map(float, row))) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in curve_search.nearest_vectors(vectors, vectors.where(f"vec_id % {every} = 0")).collect():
        found[row.query_id].add(row.vec_id)
    wanted, hits = min(20, len(x) - 1), 0
    for query in range(0, len(x), every):
        scores = x @ x[query]
        scores[query] = -np.inf
        assert len(found[query]) == wanted
        hits += len(found[query] & set(np.argsort(-scores)[:wanted].tolist()))
    return hits / wanted / len(range(0, len(x), every))


def test_small_tables_are_searched_whole(spark):
    for size in (2, 8, 15, 21):
        assert _recall(spark, np.random.default_rng(size).normal(size=(size, 12)), 1) == 1


def test_neighbours_are_found_among_mixed_lengths_and_near_copies(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 24)) * np.exp(rng.normal(size=(3000, 1)))
    x[7] *= 50
    x[1000:2000] = x[1000] + rng.normal(size=(1000, 24)) * 1e-3
    assert _recall(spark, x, 50) >= 0.9


def test_equal_vectors_rank_by_key(spark):
    rows = [(key, [1.0, 1.0] if key % 2 else [0.0, 1.0]) for key in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = curve_search.nearest_vectors(vectors, vectors.where("vec_id = 1"), n=5).orderBy("rank").collect()
    assert [row.vec_id for row in got] == [3, 5, 7, 9, 11]
    assert curve_search.nearest_vectors(vectors.where("vec_id < 0"), vectors).count() == 0


def test_mix_follows_the_targets(spark):
    # One source holds most words, one is missing its name, one has no words at all.
    rows = [(i, "w " * (1 + i % 7), "big") for i in range(3000)] + [(5000 + i, "w w", "b") for i in range(300)]
    rows += [(7000 + i, "w w w", None) for i in range(200)] + [(9000, None, "empty"), (9001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.schedule_texts(docs)
    by_source = got.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum("size").alias("sum")
    )
    sources = {row.source: row for row in by_source.collect()}
    total = sum(row["sum"] for row in sources.values())
    assert sum(row.target for row in sources.values()) == pytest.approx(total)
    for row in sources.values():
        assert row["size"] == row["sum"] and row.target <= 3 * row["size"] + 1e-9 and abs(row.taken - row.target) <= 10
    assert got.where("taken > 3 * size").count() == 0
    assert sorted(map(str, got.collect())) == sorted(map(str, source_mixing.schedule_texts(docs).collect()))
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'b'").count() == sources["b"].taken / 2
    assert source_mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_pipeline_stages_pass_odd_rows_on(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None,) * 5], docs.schema))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = corpus_pipeline.stored(stage(spark, docs, ""), f"test-{name}")
        assert docs.count() > 0, name
    assert docs.columns == [*columns, "pieces"]
