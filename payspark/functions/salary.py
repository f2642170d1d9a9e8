"""Salary arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import HOURS_PER_MONTH


def monthly_salary(rate: Column, hours: int = HOURS_PER_MONTH) -> Column:
    """Monthly salary of `hours` hours at an hourly rate: unrounded, whatever the working time."""
    return rate.cast("double") * F.lit(float(hours))
