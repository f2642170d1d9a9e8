"""Histories of repeated submissions, and repaired labels."""

import datetime as dt
import random

from pyspark.sql import functions as F

from payspark.operators.domains import Domains
from payspark.operators.history import profile_history
from payspark.operators.repair import repair_labels
from payspark.plans import context, employments


def runs_of(rows):
    """(id, from, to, age) by looking at one programmer after the other."""
    found = []
    for who in {name.lower() for name, _, _ in rows}:
        ages = {}
        for name, at, age in rows:
            if name.lower() == who:
                ages[at] = max(ages.get(at, (False, 0)), (age is not None, age or 0))
        starts = []
        for at in sorted(ages):
            if not starts or ages[at] != starts[-1][1]:
                starts.append((at, ages[at]))
        ends = [at for at, _ in starts[1:]] + [None]
        found += [(who, at, end, age if known else None) for (at, (known, age)), end in zip(starts, ends)]
    return sorted(found, key=str)


def test_runs_over_many_days_match_brute_force(spark):
    draw = random.Random(5)
    names = [f"{n:08x}-0000-4000-8000-0000000000ab" for n in range(6)]
    start = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(600):
        name = draw.choice([names[0], *names])
        at = start + dt.timedelta(hours=6 * draw.randrange(60))
        rows.append((draw.choice([name, name.upper()]), at, draw.choice([None, 30, 30, 30, 31])))
    rows += rows[:50]
    table = spark.createDataFrame(rows, "id string, submitted_at timestamp, age int")
    odd = spark.createDataFrame([("not-a-uuid", start, 1), (None, start, 2)], table.schema)
    found = profile_history(table.union(odd).repartition(5), ["age"]).collect()
    assert sorted(map(tuple, found), key=str) == runs_of(rows)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def spelling(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text.strip(" "))


def repaired(text, labels):
    if text is None or text in labels:
        return text
    near = sorted((distance(spelling(text), spelling(label)), label) for label in labels)
    alone = len(near) == 1 or near[0][0] < near[1][0]
    return near[0][1] if alone and 4 * near[0][0] <= len(near[0][1]) else text


def test_labels_are_repaired_as_by_comparing_all(spark):
    labels = ["Poland", "Holland", "España", "UK", "Usa", "USA", "Full stack", "Full-stack"]
    texts = [None, "", " ", "Poland", " poland", "Polland", "Portugal", "Espana", "espaÑa", "usa", "U", "uk ",
             "Hpolland", "full_stack", "FULL STACK", "\tPoland", "x" * 5000]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "i int, country string, label string")
    found = repair_labels(rows, Domains({"country": labels, "sex": ["M"]}, set())).orderBy("i").collect()
    assert [row.country for row in found] == [repaired(text, labels) for text in texts]
    assert [row.repaired for row in found] == [
        ["country"] if repaired(text, labels) != text else [] for text in texts
    ]


def test_repair_of_the_employment_rows(spark, sf001):
    domains, raw = context.domains(spark, sf001), context.raw_employments(spark, sf001)
    once = repair_labels(raw, domains)
    assert repair_labels(once.drop("repaired"), domains).filter(F.size("repaired") > 0).count() == 0
    for column, labels in domains.labels.items():
        before = raw.select("src_file", "src_line", F.col(column).alias("before")).distinct()
        pairs = once.join(before, ["src_file", "src_line"]).select("before", column).distinct().collect()
        assert all(after == repaired(text, labels) for text, after in pairs)
    usable = employments.repair_labels(spark, sf001).filter("usable").count()
    assert usable > employments.select_training_rows(spark, sf001).count()
