"""Rounding and number parsing with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the scaled value.

    ``rint(x * 10^d) / 10^d`` rounds the binary value the way NumPy does, which
    keeps chained recurrences (margin cost) reproducible.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def r2(col: Column) -> Column:
    return round_half_even(col, 2)


def r4(col: Column) -> Column:
    return round_half_even(col, 4)


def quotient_half_even(num: Column, den: Column) -> Column:
    """``num / den`` for integral ``num`` and positive integral ``den``, rounded to a whole number, ties to even.

    Exact integer arithmetic: no intermediate decimal scale can nudge a tie.
    """
    rem = F.pmod(num, den)
    # (num - rem) is a multiple of den, so the whole-number division is exact for negative values too.
    quo = F.call_function("div", num - rem, den)
    twice = rem * 2
    up = (twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1))
    return quo + F.when(up, 1).otherwise(0)


def parse_whole(col: Column) -> Column:
    """Text with thousands commas to a whole number; anything else gives NULL."""
    cleaned = F.regexp_replace(F.trim(col), ",", "")
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("long"))


def parse_decimal(col: Column, dtype: str = "decimal(12,2)") -> Column:
    """Text with thousands commas to a decimal; text that is not a number gives NULL."""
    cleaned = F.regexp_replace(F.trim(col), ",", "")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast(dtype))
