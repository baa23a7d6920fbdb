"""A direct, exact implementation of the greedy fit, used only to check the Spark one.

It tries every candidate of every bin with ``fractions.Fraction`` arithmetic,
so it has no rounding error and no shortcuts; it is quadratic and only fit for
tables of a few dozen rows.
"""

from __future__ import annotations

import math
from fractions import Fraction


def _round9(x: Fraction) -> Fraction:
    return Fraction(math.floor(x * 10**9 + Fraction(1, 2)), 10**9)


def _term(counts: dict) -> Fraction:
    total = sum(counts.values())
    return Fraction(max(counts.values()) ** 2, total) if total else Fraction(0)


def brute_fit(values, labels, *, allow_min_cut: bool = True, n_classes: int | None = None) -> list[float]:
    """Boundaries for parallel lists of values and labels; NULL/NaN rows are left out."""
    rows = [
        (float(v), y)
        for v, y in zip(values, labels)
        if v is not None and y is not None and not (isinstance(v, float) and math.isnan(v))
    ]
    if not rows:
        return []
    classes = sorted({y for _, y in rows})
    k = n_classes if n_classes is not None else len(classes)
    distinct = sorted({v for v, _ in rows})
    d = len(distinct)
    lo_all, hi_all = distinct[0], distinct[-1]

    def counts(lo, hi):
        c = {y: 0 for y in classes}
        for v, y in rows:
            if (lo is None or v > lo) and v <= hi:
                c[y] += 1
        return c

    bins = [(None, hi_all)]
    score = Fraction(0)
    cuts = 0
    while len(bins) < k and cuts < d - 2:
        best = None
        for i, (lo, hi) in enumerate(bins):
            others = sum((_term(counts(b_lo, b_hi)) for j, (b_lo, b_hi) in enumerate(bins) if j != i), Fraction(0))
            for v in distinct:
                if not ((lo is None or v > lo) and v < hi):
                    continue
                if not allow_min_cut and v == lo_all:
                    continue
                s = (others + _term(counts(lo, v)) + _term(counts(v, hi))) / (len(bins) + 1)
                key = (_round9(s), -v)
                if best is None or key > best[0]:
                    best = (key, v, s, i)
        if best is None:
            break
        _, v, s, i = best
        if _round9(s) <= _round9(score):
            break
        lo, hi = bins[i]
        bins[i : i + 1] = [(lo, v), (v, hi)]
        score = s
        cuts += 1
    return [lo_all] + [hi for _, hi in bins]
