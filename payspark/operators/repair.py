"""Repairing misspelt labels by the documented lists."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .domains import Domains


def _spelling(text: Column) -> Column:
    """Text as it is compared: without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def _two_nearest(text: Column, labels: list[str]) -> Column:
    """The two labels nearest to a text, as (distance, label). A label is left out if its length alone
    shows that it is farther away than any repair may be."""
    spelt, reach = _spelling(text), max(map(len, labels)) // 4
    near = F.filter(
        F.array(*map(F.lit, labels)),
        lambda label: F.abs(F.length(_spelling(label)) - F.length(spelt)) <= reach,
    )
    measured = F.transform(
        near,
        lambda label: F.struct(
            F.levenshtein(spelt, _spelling(label)).alias("distance"), label.alias("label")
        ),
    )
    return F.slice(F.sort_array(measured), 1, 2)


def repair_labels(rows: DataFrame, domains: Domains) -> DataFrame:
    """Replace misspelt labels and add `repaired`, the sorted names of the changed columns.

    A text that is not exactly a documented label becomes the nearest one, by characters to insert,
    delete or replace, if no other is as near and the distance is at most a quarter of the label's
    length. Outer spaces and the case of A-Z do not count. All else stays. The lists are short, so
    each row is compared with them where it stands: nothing is shuffled.
    """
    columns = sorted(c for c, labels in domains.labels.items() if labels and c in rows.columns)
    near = {c: f"nearest labels of {c}" for c in columns}
    doubtful = {
        near[c]: F.when(~domains.contains(c, F.col(c)), _two_nearest(F.col(c), domains.labels[c]))
        for c in columns
    }
    found = {}
    for c in columns:
        best, second = F.get(near[c], F.lit(0)), F.get(near[c], F.lit(1))
        alone = second.isNull() | (second["distance"] > best["distance"])
        close = best["distance"] * 4 <= F.length(best["label"])
        found[near[c]] = F.when(alone & close, best["label"])
    changed = [F.when(F.col(near[c]).isNotNull(), F.lit(c)) for c in columns]
    return (
        rows.withColumns(doubtful)
        .withColumns(found)
        .withColumns({
            "repaired": F.array_compact(F.array(*changed)).cast("array<string>"),
            **{c: F.coalesce(near[c], c) for c in columns},
        })
        .drop(*near.values())
    )
