"""Strict parsing of numbers from text.

A plain cast is too permissive for data files: it accepts padding, ``Infinity`` and ``1d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# A decimal number with optional sign, fraction and exponent.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# An integer guaranteed to fit in 64 bits.
INTEGER = r"-?[0-9]{1,18}"


def is_decimal(text: Column) -> Column:
    """Return whether the entire string is a decimal number."""
    return text.rlike(rf"\A{DECIMAL}\z")


def is_integer(text: Column) -> Column:
    """Return whether the entire string is an integer of at most 18 digits."""
    return text.rlike(rf"\A{INTEGER}\z")


def is_finite(number: Column) -> Column:
    """Return whether the number is finite: false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def parse_finite_number(text: Column) -> Column:
    """Parse the text as a finite double, or return null if invalid."""
    number = text.try_cast("double")
    return when(is_decimal(text) & is_finite(number), number)
