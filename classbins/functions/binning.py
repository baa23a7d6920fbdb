"""Expressions that map a value to its bin id under a list of boundaries.

Boundaries are numbered from 0 in ascending order. Bin ``i`` holds values
``v`` with ``boundary[i-1] < v <= boundary[i]``; a value below the minimum
goes to bin 1, so ids run from 1. Repeated boundaries are kept: with
``1, 1, 12, 50`` the value 1 is in bin 1 and 2..12 are in bin 2.

``out_of_range`` says what happens to a value above the largest boundary:
``"error"`` fails the job, ``"clamp"`` puts it in the last bin and ``"null"``
gives NULL. NULL and NaN always give NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OUT_OF_RANGE_MODES = ("error", "clamp", "null")


def _check_mode(out_of_range: str) -> None:
    if out_of_range not in OUT_OF_RANGE_MODES:
        raise ValueError(f"out_of_range must be one of {OUT_OF_RANGE_MODES}, got {out_of_range!r}")


def _above_range(value: Column, last_id: Column, out_of_range: str) -> Column:
    if out_of_range == "clamp":
        return last_id.cast("int")
    if out_of_range == "null":
        return F.lit(None).cast("int")
    message = F.concat(F.lit("value "), value.cast("string"), F.lit(" is above the largest boundary"))
    return F.raise_error(message).cast("int")


def bin_id(value: Column, boundaries: Sequence[float], out_of_range: str = "error") -> Column:
    """Bin id of ``value`` under boundaries known on the driver.

    The boundaries of one fitted feature number at most one more than its
    classes, so they are written into the plan as a chain of comparisons that
    code generation turns into straight-line code.
    """
    _check_mode(out_of_range)
    cuts = [float(b) for b in boundaries]
    if len(cuts) < 2:
        raise ValueError("a boundary set needs at least a minimum and a maximum")
    x = value.try_cast("double")
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts[1:], start=1):
        expr = expr.when(x <= F.lit(cut), F.lit(i))
    return expr.otherwise(_above_range(x, F.lit(len(cuts) - 1), out_of_range))


def bin_id_from_array(value: Column, boundaries: Column, out_of_range: str = "error") -> Column:
    """Bin id of ``value`` under a boundary array column sorted by id.

    Used when the boundaries arrive as data, one array per set or feature,
    joined to the rows they apply to.
    """
    _check_mode(out_of_range)
    x = value.try_cast("double")
    n = F.size(boundaries)
    upper = F.slice(boundaries, 2, n - 1)
    below = F.size(F.filter(upper, lambda c: c < x))
    candidate = below + 1
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int"))
        .when(candidate <= n - 1, candidate.cast("int"))
        .otherwise(_above_range(x, n - 1, out_of_range))
    )
