"""Building the sorted, distinct lists of validation messages that rows carry.

Lists are concatenations of conditional one-element arrays, sorted with sort_array: every piece
has generated code, so a projection full of checks stays inside whole-stage code generation
(higher-order functions such as array_sort with a comparator or array_compact would not).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

def _empty() -> Column:
    return F.array().cast("array<string>")


def any_true(checks: Iterable[tuple[Column, str]]) -> Column:
    """Whether any condition is true, that is, whether `message_list` has something to say."""
    known = [F.coalesce(condition, F.lit(False)) for condition, _ in checks]
    return reduce(lambda a, b: a | b, known, F.lit(False))


def message_list(checks: Iterable[tuple[Column, str]]) -> Column:
    """Sorted (by code point), distinct messages whose condition is true; an empty array if none.

    Most rows pass every check, so a plain boolean OR of the conditions decides first and the
    list is only built for rows that have something to report.
    """
    checks = list(checks)
    if not checks:
        return _empty()
    parts = [F.when(cond, F.array(F.lit(text))).otherwise(_empty()) for cond, text in checks]
    return F.when(any_true(checks), F.sort_array(F.array_distinct(F.concat(*parts)))).otherwise(_empty())


def union_messages(*lists: Column) -> Column:
    """Sorted, distinct union of message lists."""
    empty = reduce(lambda a, b: a & b, [F.size(x) == 0 for x in lists])
    return F.when(empty, _empty()).otherwise(F.sort_array(F.array_distinct(F.concat(*lists))))


def prefixed(messages: Column, prefix: Column) -> Column:
    """Prefix every message of a list, e.g. 'age:missing' -> 'value[3].age:missing'."""
    return F.transform(messages, lambda m: F.concat(prefix, m))
