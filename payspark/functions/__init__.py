"""Column expressions: lenient casts, boolean text, validation messages and salary arithmetic.

Everything here builds built-in Spark expressions, so it runs inside whole-stage code generation.
"""

from .casting import (
    boolean_text,
    lenient_boolean,
    lenient_cast,
    lenient_date,
    lenient_float,
    lenient_int,
)
from .messages import message_list, prefixed
from .salary import monthly_salary

__all__ = [
    "boolean_text",
    "lenient_boolean",
    "lenient_cast",
    "lenient_date",
    "lenient_float",
    "lenient_int",
    "message_list",
    "monthly_salary",
    "prefixed",
]
