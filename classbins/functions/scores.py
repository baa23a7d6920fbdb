"""Expressions over class-count arrays.

A bin, or one side of a candidate cut, is described by an array of class
counts. Its *term* is ``(largest count)^2 / (rows)``; the score of a binning
is the mean term of its bins. The number of slots is known on the driver, so
the expressions below are unrolled over the slots instead of using lambda
functions, which keeps them inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are ranked and compared after rounding to this many decimals.
SCORE_DECIMALS = 9


def slots(arr: Column, n: int) -> list[Column]:
    return [arr[i] for i in range(n)]


def slot_sum(arr: Column, n: int) -> Column:
    return reduce(lambda a, b: a + b, slots(arr, n))


def slot_max(arr: Column, n: int) -> Column:
    parts = slots(arr, n)
    return parts[0] if n == 1 else F.greatest(*parts)


def slot_diff(a: Column, b: Column, n: int) -> Column:
    """Element-wise ``a - b`` of two count arrays of ``n`` slots."""
    return F.array(*[a[i] - b[i] for i in range(n)])


def slot_add(a: Column, b: Column, n: int) -> Column:
    return F.array(*[a[i] + b[i] for i in range(n)])


def zeros(n: int) -> Column:
    return F.array(*[F.lit(0).cast("long") for _ in range(n)])


def term(arr: Column, n: int) -> Column:
    """``max^2 / sum`` as a double; NULL for an empty side."""
    top = slot_max(arr, n).cast("double")
    total = slot_sum(arr, n)
    return F.when(total > 0, top * top / total.cast("double"))


# Exact scores are whole numbers of this many parts of 1, as decimals: doubles
# cannot hold nine decimals of a large count.
PARTS = 10**15


def _floor_ratio(a: Column, b: Column) -> Column:
    """The whole part of ``a / b`` for whole decimals; the quotient of a multiple is exact."""
    return ((a - a % b) / b).cast("decimal(28,0)")


def exact_term(top: Column, total: Column) -> Column:
    """``top^2 / total`` in parts of 1, cut below the last part; counts up to 2^63."""
    top, total = top.cast("decimal(19,0)"), total.cast("decimal(19,0)")
    square = top * top
    whole, rest = _floor_ratio(square, total).cast("decimal(19,0)"), (square % total).cast("decimal(19,0)")
    return (whole * F.lit(PARTS).cast("decimal(16,0)") + _floor_ratio(rest * F.lit(PARTS).cast("decimal(16,0)"), total)).cast("decimal(38,0)")


def score_key(terms: Column, n_bins: Column) -> Column:
    """The mean of ``n_bins`` exact terms, given their sum, as a whole number of 10^-9 parts rounded half up.

    Candidates are ranked and accepted by this number, so mathematically equal
    scores tie whatever the size of the counts. Every term may lack up to one
    part, which adding ``n_bins`` parts makes good.
    """
    unit = (n_bins.cast("decimal(10,0)") * F.lit(PARTS // 10**SCORE_DECIMALS).cast("decimal(7,0)")).cast("decimal(18,0)")
    shifted = (terms + F.floor(unit / 2).cast("decimal(18,0)") + n_bins.cast("decimal(10,0)")).cast("decimal(38,0)")
    return _floor_ratio(shifted, unit)


def mean_term(terms: Column, n_bins: Column) -> Column:
    """The score itself, as a double."""
    return terms.cast("double") / F.lit(float(PARTS)) / n_bins


def n_present(arr: Column, n: int) -> Column:
    """Number of slots with a positive count: the classes present."""
    return reduce(lambda a, b: a + b, [F.when(arr[i] > 0, 1).otherwise(0) for i in range(n)])
