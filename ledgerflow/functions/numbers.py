"""Exact reading of numbers given as text.

Amounts must keep every digit, so they are never routed through a double.  A
number's text is split into integer digits, fraction digits and exponent, which
tells exactly how many decimals the value needs and how many integer digits it
has, before it is cast to a fixed-scale decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Largest accepted amount scale and the first magnitude that is refused (10^22).
MAX_DECIMALS = 6
MAX_INTEGER_DIGITS = 22
# A number without an exponent that is within both, zeros at either end aside.
_PLAIN_AMOUNT = rf"^[+-]?0*+[0-9]{{0,{MAX_INTEGER_DIGITS}}}(\.[0-9]{{0,{MAX_DECIMALS}}}0*)?$"


def is_number_text(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def amount_fits(text: Column) -> Column:
    """True when the number in ``text`` needs at most 6 decimals and is below 10^22.

    ``text`` must already match :data:`NUMBER_PATTERN`.  Few numbers need their digits counted.  That
    part is a lambda, which keeps the code generated for a decode small enough to be compiled.
    """
    return text.rlike(_PLAIN_AMOUNT) | F.exists(F.array(text), _digits_fit)


def _digits_fit(text: Column) -> Column:
    """:func:`amount_fits` for any number, by its digits and exponent."""
    int_part = F.regexp_extract(text, _PARTS, 1)
    frac_part = F.regexp_extract(text, _PARTS, 2)
    exp_text = F.regexp_extract(text, _PARTS, 3)
    # An exponent too large for a long leaves ``exponent`` null: never fits.
    exponent = F.when(exp_text == "", F.lit(0).cast("bigint")).otherwise(
        exp_text.try_cast("bigint"))
    digits = F.concat(int_part, frac_part)
    significant = F.regexp_replace(digits, "^0+", "")
    core = F.regexp_replace(significant, "0+$", "")
    trailing_zeros = F.length(significant) - F.length(core)
    decimals_needed = F.length(frac_part) - exponent - trailing_zeros
    integer_digits = F.length(significant) - F.length(frac_part) + exponent
    return (core == "") | (
        exponent.isNotNull()
        & (decimals_needed <= MAX_DECIMALS)
        & (integer_digits <= MAX_INTEGER_DIGITS))


def to_amount(text: Column) -> Column:
    """Exact decimal(28,6) of a number text that :func:`amount_fits`."""
    return text.try_cast(AMOUNT)
