"""Hard negatives, token files and source divergence against brute force. All rows are made up for the
tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payspark.llm import divergence, hard_negatives, token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 64), (40, 19, 21), (64, 128, 32), (50, 50, 0)])
def test_product_is_exact(shape):
    rows, columns, size = shape
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**25), 2**25, (rows, size))
    b = rng.integers(-(2**25), 2**25, (columns, size))
    assert np.array_equal(hard_negatives.multiply(a, b), a @ b.T)


def brute_force_negatives(rows, anchors):
    ints = {i: [int(np.floor(256 * x)) for x in vector] for i, vector, _ in rows}
    label = {i: name for i, _, name in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(ints[a], ints[b]))

    found = []
    for anchor in anchors:
        order = sorted((i for i in ints if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            best = score(anchor, positive)
            inside = [
                i for i in order
                if label[i] != label[anchor] and 30 * best <= 100 * score(anchor, i) <= 90 * best
            ][:10]
            found += [
                (anchor, positive, rank, i, best, score(anchor, i)) for rank, i in enumerate(inside, 1)
            ]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 14)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) / 3
    vectors[100:160] = vectors[100]  # ties, decided by the id
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    rows += [(400, vectors[0][:5].tolist(), 1), (401, vectors[1].tolist(), 77), (420, [], 1)]
    broken = [
        (440, None, 1), (460, [None] * 12, 1), (480, [float("nan")] * 12, 1), (500, [1.0] * 12, None),
        (520, [float("-inf")] * 12, 1), (540, [1e300] * 12, 1), (None, [1.0] * 12, 1),
    ]
    schema = "vec_id long, embedding array<double>, label int, id string, rank int"
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:50] + broken], schema)
    found = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    expected = brute_force_negatives(rows, range(0, 421, 20))
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_token_files_give_back_every_id(spark, scratch, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_files, "READ_IDS", 500)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 12)
    reference = tokenizers.Tokenizer.from_file(VOCABULARY)
    rng = random.Random(1)
    parts = ["The", "ab,", "the...", "It's!", "don't", "?!", "a.b,", "X1.", "it's", "été", "é", "ΟΔΟΣ", "\n", " x", "<|endoftext|>", "東京。"]
    texts = [None, "", " \n", "a<|startoftext|>b", "́ a ́", "x" * 3000]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(80)]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts), (7000, "same"), (7000, "same"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = f"{scratch}/tokens"
    token_files.write_token_files(docs, folder, VOCABULARY, end_id=2)
    found = token_files.read_token_files(spark, folder).collect()

    start = 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    for row, (doc_id, text) in zip(sorted(found, key=lambda r: r.start), rows, strict=True):
        expected = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)

    token_files.write_token_files(docs.limit(0), f"{scratch}/none", VOCABULARY, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_words_of_letters_are_encoded_together(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(VOCABULARY)
    encoder = token_files.WordEncoder(VOCABULARY)
    sent, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda texts: sent.extend(texts) or encode(texts))
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdEFGéßÉñЖй", k=8)) + rng.choice(["", ".", "###"]) for _ in range(2000)]
    texts = [" ".join(words), "İ. İ ſ, ǰ! J̌. क़. ΟΔΟΣ; . .. a . b", ""]
    ids, bounds = token_files.encode_texts(pa.array(texts), encoder, 2)
    for text, first, last in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[first:last].tolist() == reference.encode(text, add_special_tokens=False).ids + [2]
    assert len(sent) < 50


def brute_force_divergence(rows, most_terms):
    used, holds = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in terms]
        used[lang or "", source or ""].update(terms)
        holds[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in terms.items() if n >= 3] for lang, terms in holds.items()}

    def share(lang, counts, term):
        total = sum(counts[t] for t in kept[lang])
        return 1 + 10**9 * (counts[term] + 1) // (total + len(kept[lang]))

    found = []
    for (lang, source), counts in used.items():
        whole = sum((c for (name, _), c in used.items() if name == lang), Counter())
        pairs, terms = [], []
        for (name, other), others in used.items():
            if name == lang and other != source:
                both = [(share(lang, counts, t), share(lang, others, t)) for t in kept[lang]]
                pairs.append((-sum((p - q) ** 2 // q for p, q in both), other.encode(), other))
        for term in kept[lang]:
            p, q = share(lang, counts, term), share(lang, whole, term)
            if counts[term] and p > q:
                terms.append((-((p - q) ** 2 // q), term.encode(), term))
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
            found += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_divergence_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 40)
    monkeypatch.setattr(divergence, "SHARD_COUNTS", 30)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 16)
    rng = random.Random(4)
    vocabulary = ["The", "the", "É", "é", "x1y", "a-b", "日本", "ÅB", "q_r", "\x7f", "zz", "Ω", "rare"]
    rows = [(None, "en", "s1"), ("", None, None), ("...", "fr", "only"), ("one two", "xx", "a")]
    for number in range(120):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "ß", None])
        text = " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(0, 30)))
        rows.append((f"{text} w{number % 50}", lang, source))
    rows += [("hot hot", "en", "s2")] * 60
    schema = "text string, lang string, source string, term int, count int"
    docs = spark.createDataFrame([(*row, 1, 1) for row in rows], schema).repartition(4)
    found = divergence.source_divergence(docs, most_terms=4).collect()
    assert sorted(tuple(row) for row in found) == brute_force_divergence(rows, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 10**9, 9 * 10**14 - 1]), 9 * 10**14 - 3
    expected = [1 + 10**9 * (int(count) + 1) // (total + 3) for count in counts]
    assert divergence.share(counts, np.int64(total), 3).tolist() == expected
