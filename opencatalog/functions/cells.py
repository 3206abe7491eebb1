"""Classifying delimited cells by the type their text denotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number literal: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent; nothing else, no blanks.
NUMBER_PATTERN = r"^([+-]?)(?:(\d+)(?:\.(\d*))?|\.(\d+))(?:[eE]([+-]?\d+))?\z"


def integer_value(text: Column) -> Column:
    """The bigint a number literal denotes when it is whole and fits 64 bits, else NULL.

    Decided from the digits and the exponent alone, so that no rounding makes
    a number whole: ``1.0``, ``1e3`` and ``0e50`` are, ``1e-19`` is not.
    """
    sign, whole, after_point, point_only, exponent = (F.regexp_extract(text, NUMBER_PATTERN, i) for i in range(1, 6))
    digits = F.concat(whole, after_point, point_only)
    significant = F.regexp_replace(digits, "0+\\z", "")
    # Zeros to append; negative where digits remain after the point.
    zeros = (
        F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
        - F.length(after_point) - F.length(point_only) + F.length(digits) - F.length(significant)
    )
    value = F.when(F.regexp_replace(significant, "^0+", "") == "", F.lit(0).cast("bigint")).when(
        zeros.between(0, 18), F.concat(sign, significant, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("bigint")
    )
    return F.when(text.rlike(NUMBER_PATTERN), value)


# What most numbers look like: whole and surely within 64 bits, or with a fraction that isn't zero.
PLAIN_INTEGER = r"^[+-]?\d{1,18}\z"
PLAIN_REAL = r"^[+-]?\d*\.\d*[1-9]\z"


def cell_type(text: Column) -> Column:
    """'null', 'integer', 'real' or 'text' for a cell's text; only unusual numbers are taken apart."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(PLAIN_INTEGER), F.lit("integer"))
        .when(~text.rlike(NUMBER_PATTERN), F.lit("text"))
        .when(text.rlike(PLAIN_REAL), F.lit("real"))
        .when(integer_value(text).isNotNull(), F.lit("integer"))
        .otherwise(F.lit("real"))
    )
