"""Corpus operators against brute force on small rows. All texts are made up for the tests."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payspark.llm import class_lm, html_text, language, near_duplicates, repeats, toxicity
from payspark.llm.text_batches import flat_bytes

SCHEMA = "doc_id long, text string, lang string, source string, id string, spans int"


def words(count, seed, size=5):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=size)) for _ in range(count)]


def documents(spark, texts):
    """Documents with columns whose names clash with those that operators use inside."""
    rows = [(i, text, None, None, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    base = " ".join(words(120, 1))
    return [None, "", " \n\t ", "one", "one", base, base, base + " tail", "é" * 900, "ab " * 4000]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def brute_force_groups(texts):
    """The smallest place among the texts that each one is linked to."""
    bags = []
    for text in texts:
        parts = (text or "").split()
        pieces = [tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))] if parts else []
        bags.append(Counter(pieces))
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common = sum((bags[a] & bags[b]).values())
            total = sum((bags[a] | bags[b]).values())
            if total and common >= 0.8 * total:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def edited(original, edits, seed):
    """A text with so many of its words replaced by others."""
    changed = list(original)
    for place in random.Random(seed).sample(range(len(original)), edits):
        changed[place] = f"new{seed}"
    return " ".join(changed)


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    for seed in range(6):
        original = words(200, seed)
        texts.append(" ".join(original))
        texts += [edited(original, edits, edits) for edits in (1, 4, 30)]
    found = by_id(near_duplicates.group_near_duplicates(documents(spark, texts)))
    assert [found[i].class_id for i in range(len(texts))] == brute_force_groups(texts)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Copies whose similarities lie around the threshold form several groups in one bucket."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 3)
    monkeypatch.setattr(near_duplicates, "SIDE_TEXTS", 9)
    original = words(300, 3)
    texts = [edited(original, 3 + seed % 5, seed) for seed in range(60)]
    expected = brute_force_groups(texts)
    assert 1 < len(set(expected)) < len(texts)
    found = by_id(near_duplicates.group_near_duplicates(documents(spark, texts)))
    assert [found[i].class_id for i in range(len(texts))] == expected


def test_copies_without_an_id_stay_in_their_group(spark):
    original = words(200, 1)
    copy, near, alone = " ".join(original), edited(original, 2, 5), " ".join(words(200, 2))
    rows = [(7, copy), (None, copy), (9, copy), (8, near), (None, near), (None, alone), (5, None)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = Counter((row.doc_id, row.class_id) for row in found.collect())
    assert classes == {(7, 7): 1, (8, 7): 1, (9, 7): 1, (None, 7): 2, (None, None): 1, (5, 5): 1}


def test_one_row_of_each_group_stays(spark):
    original = words(200, 1)
    copy, near, alone = " ".join(original), edited(original, 2, 5), " ".join(words(200, 2))
    rows = [(7, copy), (7, copy), (None, copy), (8, near), (None, alone), (None, alone), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in near_duplicates.keep_one_of_each(docs).collect()]
    assert Counter(kept) == Counter([(7, copy), (None, alone), (5, "")])


def test_signatures_estimate_weighted_similarity():
    left, right = [], []
    for seed in range(150):
        text = words(60, seed) + words(20, seed) * 3
        other = text[: 140 - seed // 3] + words(seed // 3, seed + 999)
        left.append(" ".join(text))
        right.append(" ".join(other))
    left, right = (pa.array(side, pa.large_string()) for side in (left, right))
    same = near_duplicates.signatures(left) == near_duplicates.signatures(right)
    assert abs(np.mean(same.mean(axis=1) - near_duplicates.overlaps(left, right))) < 0.02


@pytest.mark.parametrize("most_sorted", [4096, 1])
def test_repeats_match_brute_force(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(repeats, "MOST_SORTED", most_sorted)
    shared, length = " ".join(words(20, 5)), 40
    texts = odd_texts() + [
        f"{' '.join(words(9, seed))} {shared[seed : 60 + seed * 5]} {' '.join(words(9, -seed))}"
        for seed in range(1, 9)
    ]
    data = [(text or "").encode() for text in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = by_id(repeats.remove_repeats(documents(spark, texts), length=length))
    for place, d in enumerate(data):
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~covered])
        assert bytes(found[place].kept) == kept
        assert sum(end - start for start, end in found[place].removed) == covered.sum()


def test_runs_do_not_depend_on_batches(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 1 << 10)
    texts = [" ".join(words(count, count)) for count in (50, 3, 120, 700, 90, 1, 400, 60)] + [""]

    def runs(size):
        found = []
        for start in range(0, len(texts), size):
            data, bounds = flat_bytes(pa.array(texts[start : start + size]))
            for core, whole, first, last in repeats.window_runs(data, bounds, 40):
                text = np.searchsorted(bounds, first, side="right") - 1
                found += zip(text + start, first - bounds[text], last - first, core, whole)
        return sorted(found)

    windows = sum(max(len(text) - 39, 0) for text in texts)
    assert sum(run[2] + 1 for run in runs(1)) == windows
    assert runs(1) == runs(2) == runs(3) == runs(len(texts))


def test_buckets_are_refined_to_the_whole_length():
    data = np.frombuffer(("abcd" * 30 + "x" + "abcd" * 30).encode(), np.uint8)
    buckets = repeats.refine_buckets(data, 50)
    texts = [bytes(data[i : i + 50]).ljust(50, b"\0") for i in range(len(data))]
    assert len(set(zip(buckets, texts))) == len(set(buckets)) == len(set(texts))


@pytest.mark.parametrize("held_share", [500_000, 50])
def test_class_model_scores(spark, monkeypatch, held_share):
    monkeypatch.setattr(class_lm, "HELD_SHARE", held_share)
    texts = odd_texts() + [" ".join(random.Random(s).choices(words(40, 3), k=90)) for s in range(40)]
    learns = F.col("doc_id") % 4 != 0
    found = by_id(class_lm.score_texts(documents(spark, texts), learns))
    tokens = [[w.lower() for w in (t or "").split()] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    room = np.log10(sum(counts.values()) + len(counts) + 1)
    for place, text in enumerate(tokens):
        base = sum(np.log10(counts[w] + 1) - room for w in text)
        assert found[place].base_score == pytest.approx(base)
        assert found[place].n_tokens == len(text)
        assert found[place].n_known == sum(counts[w] > 0 for w in text)
        assert found[place].score < 0
    nothing = class_lm.score_texts(documents(spark, texts[:4]), F.lit(False)).collect()
    assert all(row.train_tokens == 0 for row in nothing)


@pytest.mark.parametrize("held_share", [500_000, 50])
def test_class_model_shares_out_all_probability(spark, monkeypatch, held_share):
    monkeypatch.setattr(class_lm, "HELD_SHARE", held_share)
    texts = [" ".join(words(60, seed)) for seed in range(50)]
    docs = documents(spark, texts)
    vocabulary = class_lm.settle(class_lm.count_words(docs))
    total = vocabulary.agg(F.sum("n")).first()[0]
    model, found = class_lm.train_class_model(docs, vocabulary, total)
    counts = found.toPandas()
    assert counts["n"].sum() == total and len(counts) == vocabulary.count()
    share = np.zeros(class_lm.CLASSES)
    np.add.at(share, counts["class"], counts["n"] + 1)
    # After any class, all words and one unseen word of each class add up to certainty.
    assert (10**model.step @ (share + 1)) == pytest.approx(np.ones(class_lm.CLASSES))


def test_words_move_where_they_raise_the_likelihood_most():
    rng = np.random.default_rng(3)
    contexts = rng.poisson(1, (30, class_lm.CLASSES)) + np.eye(30, class_lm.CLASSES, dtype=int)
    own = rng.integers(0, class_lm.CLASSES, 30)

    def likelihood(classes):
        table = np.zeros((class_lm.CLASSES, class_lm.CLASSES))
        np.add.at(table.T, classes, contexts)
        return table, class_lm.weigh(table).sum() - class_lm.weigh(table.sum(axis=0)).sum()

    word, before = np.nonzero(contexts)
    bounds = np.append(0, np.cumsum(np.bincount(word)))
    table, now = likelihood(own)
    chosen = class_lm.best_classes(own, contexts.sum(axis=1), bounds, before, contexts[word, before], table)
    for place in range(30):
        moved = [likelihood(np.where(np.arange(30) == place, c, own))[1] for c in range(class_lm.CLASSES)]
        assert moved[chosen[place]] == pytest.approx(max(moved))


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    kinds = {"aa": "the and of ing tion er", "bb": "der und ung keit ein ch"}
    rows = []
    for label, parts in kinds.items():
        for _ in range(80):
            rows.append((" ".join("".join(rng.choices(parts.split(), k=2)) for _ in range(30)), label))
    model = language.fit_languages(sorted(rows[:60] + rows[80:140]))
    held_out = rows[60:80] + rows[140:]
    assert np.mean([model.predict(text)[0] == label for text, label in held_out]) > 0.95
    named = language.identify_language(documents(spark, [None, "", "123 !", "the"]), model, into=("lang", "id"))
    assert [r.lang for r in named.orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language.fit_languages([]).predict("text") == ("und", 0.0)


def test_toxic_words_and_their_misspellings(spark):
    rows = []
    for seed in range(300):
        text = words(60, seed)
        if seed % 3 == 0:
            text[seed % 60] = text[(seed * 7) % 60] = random.Random(seed).choice(["zzgrubby", "zzgrubbish"])
        rows.append((" ".join(text), int(seed % 3 == 0)))
    model = toxicity.fit_toxicity(rows)
    long_text = " ".join(words(3000, 8) + ["zzgrubbo", "zzgrubby"] + words(3000, 9))
    scores = by_id(toxicity.score_toxicity(documents(spark, [None, "", " ".join(words(50, 1234)), long_text]), model))
    assert scores[0].score == scores[1].score == 0
    assert scores[2].score < 0.5 < scores[3].score
    assert toxicity.fit_toxicity([]).score(pa.array(["a"], pa.large_string()))[0] < 0.01


def test_main_text_of_pages():
    prose = "It is the story of a man who was not at home when they came for him. " * 3
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p><b>{prose}<br><p>Short   one.</p>
    <div class="comments"><p>{prose}</p></div></article><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == f"A & B\n{prose.strip()}\nShort one."
    plain = f"<body><ul><li><a>x</a><li><a>y</a></ul><p>{prose}</p><p>Yes.</p><p>{prose}</p></body>"
    assert html_text.main_text(plain) == f"{prose.strip()}\nYes.\n{prose.strip()}"
    for odd in (None, "", "<", "<p", "<p class='a>", "<!-- open", "</p></div>"):
        assert isinstance(html_text.main_text(odd), str)


@pytest.mark.parametrize(
    "broken",
    ["<a " * 300_000, "<a " * 300_000 + '="> "', "<div>" * 100_000 + "</p>" * 100_000, "<!" * 300_000,
     "<a b='" * 100_000, "<p><b>" * 100_000, "</script " * 100_000],
)
def test_broken_pages_take_no_longer_than_others(broken):
    prose = "It is the story of a man who was not at home when they came for him. " * 3
    began = time.process_time()
    assert html_text.main_text(f"<p>{prose}</p>{broken}") == prose.strip()
    assert time.process_time() - began < 20


def test_quotes_outside_values_do_not_hide_text():
    prose = "It is the story of a man who was not at home when they came for him. " * 3
    page = f"""<p title="5" tall">{prose}</p><p class="a">{prose}</p><a href="/cut"""
    assert html_text.main_text(page) == f"{prose.strip()}\n{prose.strip()}"


def test_main_text_in_other_languages_and_places():
    czech = "Starosta oznámil, že most přes řeku zůstane zavřený až do konce příštího měsíce. " * 2
    menu = "<ul><li><a href='/'>Domů</a><li><a href='/m'>Mapa</a></ul>"
    assert html_text.main_text(f"<body>{menu}<p>{czech}</p>{menu}</body>") == czech.strip()
    short = [f"Řekl jsem mu to už {n}krát." for n in range(10, 20)]
    page = f"<body>{menu}{''.join(f'<p>{line}</p>' for line in short)}</body>"
    assert html_text.main_text(page) == "\n".join(short)
    story = "It is the story of a man who was not at home when they came for him. " * 3
    teasers = "<article><a href='/1'>Another story</a> today</article>" * 3
    assert html_text.main_text(f"<body><div>{story}</div>{teasers}</body>") == story.strip()


def test_document_frequencies_cover_all_texts(spark):
    texts = odd_texts()
    seen, count = language.document_frequencies(documents(spark, texts), "text")
    expected = np.zeros(len(seen))
    for text in texts:
        expected[language.ngram_counts(text)[0]] += 1
    assert count == len(texts) and (seen == expected).all()
