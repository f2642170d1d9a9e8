"""Lenient casts of CSV text, as the employment loader applies them.

A value that does not cast becomes NULL; nothing raises. The rules:

* integers: optional sign and digits, optionally a point and digits that are dropped
  ('3.7' gives 3); anything else, or a value outside 32 bits, is NULL;
* the rate: a decimal number (optionally with an exponent) or NaN / Infinity, as a 32-bit float;
  '20,3' and 'n/a' are NULL;
* booleans: case-insensitive t, true, y, yes, 1 / f, false, n, no, 0;
* dates: yyyy, yyyy-m or yyyy-m-d with a four-digit year and no sign; a full date may be followed by
  a space or 'T' and more.

White space around any value is ignored. Spark's own casts already trim it and implement the
boolean rule, so that is a plain try_cast; the others need one pattern test each where Spark's casts
differ ('3.7' to int is NULL in Spark, '1.5f' to float is 1.5, '-2018040' is a date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
_INT_PART = r"^\s*([+-]?[0-9]+)"
_FLOAT_TEXT = (
    r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:[+-]?(nan|inf|infinity)))\s*$"
)

_DATE_TEXT = r"(?s)^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*\z"


def lenient_int(col: Column) -> Column:
    return F.when(col.rlike(_INT_TEXT), F.regexp_extract(col, _INT_PART, 1).try_cast("int"))


def lenient_float(col: Column) -> Column:
    return F.when(col.rlike(_FLOAT_TEXT), col.try_cast("float"))


def lenient_boolean(col: Column) -> Column:
    return col.try_cast("boolean")


def lenient_date(col: Column) -> Column:
    return F.when(col.rlike(_DATE_TEXT), col.try_cast("date"))


_CASTS = {
    "int": lenient_int,
    "float": lenient_float,
    "boolean": lenient_boolean,
    "date": lenient_date,
}

#: Names of the types that text can be cast to.
CAST_TYPES = frozenset(_CASTS)


def lenient_cast(col: Column, type_name: str) -> Column:
    """Cast text leniently to one of 'int', 'float', 'boolean', 'date'."""
    return _CASTS[type_name](col)


def boolean_text(col: Column) -> Column:
    """A boolean, or boolean text, as lower-case 'true' / 'false'; anything else is NULL.

    Gives the education flag one spelling whether it comes from CSV text ('True', ' TRUE') or
    from a typed boolean.
    """
    return lenient_boolean(col.cast("string")).cast("string")
