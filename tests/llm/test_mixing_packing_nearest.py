"""Mixing, packing and nearest neighbours on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payspark.llm import mixing, nearest, packing

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_mixture_meets_weights_and_hands_shortages_to_siblings(spark):
    sizes = {("a", "en"): 50, ("a", "de"): 400, ("b", "en"): 600, ("b", None): 300}
    rows, number = [], 0
    for (kind, lang), count in sizes.items():
        for _ in range(count):
            rows.append((number, kind, lang, "w " * 10, 7))
            number += 1
    docs = spark.createDataFrame(rows, "doc_id long, kind string, lang string, text string, epoch int")
    docs = docs.withColumns({name: F.lit(1) for name in ("whole", "last", "rest", "tokens", "slice")})
    levels = {"kind": F.col("kind"), "lang": F.col("lang")}
    mixed = mixing.mix_sources(
        docs, levels, {("b",): 3.0}, mixing.word_count("text"), budget_share=0.8, most_epochs=2
    )
    got = {(r.kind, r.lang): r.n for r in mixed.groupBy("kind", "lang").agg(F.count("*").alias("n")).collect()}
    # 1080 documents' worth: a gets 270, of which its small leaf can use 100 and the other 170.
    want = {("a", "en"): 100, ("a", "de"): 170, ("b", "en"): 405, ("b", None): 405}
    assert all(abs(got[leaf] - count) <= 1 for leaf, count in want.items())
    copies = mixed.where("kind = 'b' and lang is null").groupBy("doc_id").count()
    assert copies.agg(F.min("count"), F.max("count")).first() == (1, 2)
    assert mixing.mix_sources(docs.limit(0), levels, {}, mixing.word_count("text")).count() == 0


def test_packing_keeps_every_id_in_place(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    rng = random.Random(1)
    texts = [None, "", "a  b\n\n c ", "é  x　 y", "<|endoftext|> a", "a  <|endoftext|>b <|endoftext|>", "x <|endoftext|> y", "it's  'll"]
    texts += [" ".join(rng.choices(["the", "ab,", "\n", "été", "x1"], k=rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(docs, RANKS, capacity=256, most_open=8).collect()
    pieces = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        before = pieces.setdefault(row.doc_id, [])
        assert row.start == len(before) and row.length <= 256
        before.extend(np.frombuffer(row.ids, "<u4").tolist())
    for place, text in enumerate(texts):
        assert pieces[place] == reference.encode(text or "", add_special_tokens=False).ids + [0]
    used = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= 256


def test_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (7, 6, 9, 4, 1)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 9)]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[300:400] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16), (680, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for row in nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for query, answers in found.items():
        scores = vectors @ vectors[query]
        order = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[i], 9), i))
        hits += len({a.vec_id for a in answers} & set(order[:20]))
        assert [a.rank for a in answers] == list(range(1, 21))
        assert all(abs(a.score - scores[a.vec_id]) < 1e-9 for a in answers)
    assert hits >= 0.9 * 20 * len(found)


def test_small_tables_give_every_candidate(spark):
    vectors = np.random.default_rng(5).normal(size=(12, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(12, [1.0, 0.0]), (13, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    answers = nearest.nearest_vectors(df, F.lit(True)).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in answers} == {**{i: 11 for i in range(12)}, 12: 1, 13: 1}
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_one_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 20
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for row in nearest.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect():
        scores = vectors @ vectors[row.query_id]
        scores[row.query_id] = -np.inf
        hits += scores[row.vec_id] >= np.sort(scores)[-20]
    assert hits >= 0.9 * 20 * 30
