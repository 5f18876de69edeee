"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division rounding toward zero, without a detour through doubles."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding down, for a positive divisor ``b``."""
    return idiv(a - F.pmod(a, F.lit(b)), b)
