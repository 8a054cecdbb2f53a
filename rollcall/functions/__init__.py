"""Column expressions shared by the attendance jobs.

All are built from Spark's own functions so they stay inside whole-stage code generation; the
only Python helper is :func:`name_key`, because Spark has no Unicode normalisation function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(flag: str | Column = "is_present") -> Column:
    """Lenient presence rule: 0 is absent, every other value (null included) is present."""
    return F.coalesce(col_(flag) != 0, F.lit(True))


def is_absent(flag: str | Column = "is_present") -> Column:
    """True only for an explicit 0."""
    return F.coalesce(col_(flag) == 0, F.lit(False))


def filled_label(label: str | Column) -> Column:
    """A missing week or semester label becomes 0; fractions truncate toward zero.

    Any other value that is no number fails the job instead of passing for week 0.
    """
    c = col_(label)
    number = c.try_cast("double")
    unreadable = F.raise_error(F.concat(F.lit("not a week or semester number: "), c.cast("string"))).cast("long")
    return F.when(c.isNull() | F.isnan(number), F.lit(0).cast("long")).otherwise(
        F.coalesce(c.try_cast("long"), number.try_cast("long"), unreadable))


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``(100 * part) / whole`` as a double, in that order of operations."""
    return (col_(part) * F.lit(100)).cast("double") / col_(whole).cast("double")


def round_half_even(value: str | Column, places: int = 2) -> Column:
    """Round the way NumPy does: scale, round to the nearest even integer, scale back.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value, and both differ
    from NumPy on values such as 1/32 (3.125 -> 3.12) and 23/4000 (0.575 -> 0.57).
    """
    scale = float(10 ** places)
    return F.rint(col_(value) * F.lit(scale)) / F.lit(scale)


def rounded_percentage(part: str | Column, whole: str | Column) -> Column:
    return round_half_even(percentage(part, whole), 2)


def blank(text: str | Column) -> Column:
    """True for a non-null string that is empty or holds only white space."""
    return F.coalesce(col_(text).rlike(r"(?U)^\s*$"), F.lit(False))


def _normal_form(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).casefold().split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Normal form of a person's name: Unicode NFC, case folded, outer white space removed and
    inner runs of white space made one space. Vectorised over Arrow batches."""
    return names.map(_normal_form, na_action="ignore")
