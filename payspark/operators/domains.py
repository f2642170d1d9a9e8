"""The documented label lists (the label_domains table) as lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ..session import collect_bounded

# label_domains is a fixed documentation table; this bound guards against being handed a data
# table by mistake.
MAX_DOMAIN_LABELS = 10_000


class Domains:
    """Label lists per column, and which columns must use them."""

    def __init__(self, labels: dict[str, list[str]], enforced: set[str]):
        self.labels = labels
        self.enforced = enforced

    @classmethod
    def from_table(cls, label_domains: DataFrame) -> Domains:
        rows = collect_bounded(
            label_domains.select("column_name", "position", "label", "enforced").dropDuplicates(
                ["column_name", "position"]
            ),
            MAX_DOMAIN_LABELS,
            "label_domains",
        )
        labels: dict[str, list[tuple[int, str]]] = {}
        enforced = set()
        for r in rows:
            labels.setdefault(r["column_name"], []).append((r["position"], r["label"]))
            if r["enforced"]:
                enforced.add(r["column_name"])
        return cls({c: [lab for _, lab in sorted(v)] for c, v in labels.items()}, enforced)

    def enforced_columns(self) -> list[str]:
        return sorted(self.enforced)

    def contains(self, column: str, value: Column) -> Column:
        """True when the value is exactly one of the column's labels (case and space count)."""
        return value.isin(self.labels.get(column, []))
