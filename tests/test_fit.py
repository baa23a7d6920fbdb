"""The greedy fit on small hand-made tables, against expected boundaries and a brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from classbins import discretize, fit_cut_points
from classbins.operators.fit import greedy_fit
from classbins.operators.frequencies import class_counts, label_index
from tests.bruteforce import brute_fit


def frame(spark, xs, ys, label_type="int"):
    rows = [(None if x is None else float(x), y) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, f"x double, y {label_type}")


def cuts_of(fit):
    return [r.cut_point for r in fit.cut_points.orderBy("id").collect()]


GOLDEN = [
    ("one clean cut", list(range(1, 7)), [0, 0, 0, 1, 1, 1], [1, 3, 6]),
    ("two rounds", list(range(1, 10)), [0] * 4 + [1] * 3 + [2] * 2, [1, 4, 7, 9]),
    ("stop on no gain", list(range(1, 10)), [0] * 4 + [1] * 4 + [2], [1, 4, 9]),
    ("cut at the minimum", [1, 1, 1, 2, 3], [0, 0, 0, 1, 1], [1, 1, 3]),
    ("two values never split", [1, 1, 2, 2], [0, 0, 1, 1], [1, 2]),
    ("one class", [1, 2, 3], [7, 7, 7], [1, 3]),
    ("constant feature", [5, 5, 5], [0, 1, 0], [5, 5]),
    ("bin with one value is skipped", [1] * 5 + [2] * 3 + [3] * 2 + [4], [0] * 5 + [1] * 3 + [2] * 3, [1, 1, 2, 4]),
    ("tie goes to the smallest cut", list(range(1, 7)), [0, 0, 1, 1, 0, 0], [1, 2, 6]),
    ("equal scores compare after rounding", [4, 4, 6, 9, 11], [0, 0, 1, 2, 2], [4, 4, 11]),
    ("missing feature values", [None, None, 10, 11, 12, 13], [0, 0, 0, 0, 1, 1], [10, 11, 13]),
    ("NaN feature values", [float("nan")] * 2 + [10, 11, 12, 13], [0, 0, 0, 0, 1, 1], [10, 11, 13]),
    ("huge values", [x * 1e17 for x in range(1, 7)], [0, 0, 0, 1, 1, 1], [1e17, 3e17, 6e17]),
]


@pytest.mark.parametrize("name,xs,ys,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden(spark, name, xs, ys, expected):
    assert cuts_of(fit_cut_points(frame(spark, xs, ys), "x", "y")) == [float(e) for e in expected]


def test_minimum_may_be_barred_as_a_cut(spark):
    fit = fit_cut_points(frame(spark, [1, 1, 1, 2, 3], [0, 0, 0, 1, 1]), "x", "y", allow_min_cut=False)
    assert cuts_of(fit) == [1.0, 2.0, 3.0]


def test_round_trace(spark):
    fit = fit_cut_points(frame(spark, range(1, 10), [0] * 4 + [1] * 4 + [2]), "x", "y")
    rows = [(r.round, r.cut, round(r.score, 9), r.accepted) for r in fit.rounds.orderBy("round").collect()]
    assert rows[0] == (1, 4.0, round(18 / 5, 9), True)
    assert rows[-1][3] is False and len(rows) == 2


def test_nulls_as_zero(spark):
    df = frame(spark, [None, None, 10, 11, 12, 13], [0, 0, 0, 0, 1, 1])
    assert cuts_of(fit_cut_points(df, "x", "y", nulls="zero")) == [0.0, 11.0, 13.0]


def test_missing_label_left_out_but_binned(spark):
    df = frame(spark, list(range(1, 7)) + [2], [0, 0, 0, 1, 1, 1, None])
    table, cuts = discretize(df, "x", "y")
    assert [r.cut_point for r in cuts.orderBy("id").collect()] == [1.0, 3.0, 6.0]
    assert [r.x for r in table.where(F.col("y").isNull()).collect()] == [1]


def test_string_and_fractional_labels(spark):
    xs = list(range(1, 7))
    assert cuts_of(fit_cut_points(frame(spark, xs, ["a"] * 3 + ["b"] * 3, "string"), "x", "y")) == [1.0, 3.0, 6.0]
    fractional = frame(spark, xs, [1.2] * 3 + [1.9] * 3, "double")
    assert cuts_of(fit_cut_points(fractional, "x", "y")) == [1.0, 6.0]
    assert cuts_of(fit_cut_points(fractional, "x", "y", cast_label=False)) == [1.0, 3.0, 6.0]


def test_out_of_range_modes(spark):
    from classbins.operators.transform import apply_cut_points

    df = spark.createDataFrame([(0.0,), (3.0,), (3.5,), (6.0,), (7.0,), (None,), (float("nan"),)], "x double")
    clamp = [r.x for r in apply_cut_points(df, "x", [1, 3, 6], out_of_range="clamp").collect()]
    assert clamp == [1, 1, 2, 2, 2, None, None]
    to_null = [r.x for r in apply_cut_points(df, "x", [1, 3, 6], out_of_range="null").collect()]
    assert to_null == [1, 1, 2, 2, None, None, None]
    with pytest.raises(Exception, match="largest boundary"):
        apply_cut_points(df, "x", [1, 3, 6]).collect()


def test_empty_input_raises(spark):
    with pytest.raises(ValueError):
        discretize(frame(spark, [], []), "x", "y")


def test_discretize_keeps_columns_and_order(spark):
    df = spark.createDataFrame([(i, float(x), y) for i, (x, y) in enumerate(zip(range(1, 7), [0, 0, 0, 1, 1, 1]))], "id int, x double, y int")
    table, _ = discretize(df, "x", "y")
    assert table.columns == ["id", "x", "y"]
    assert table.schema["x"].dataType.simpleString() == "int"
    assert [r.x for r in table.orderBy("id").collect()] == [1, 1, 1, 2, 2, 2]


def _random_cases(seed: int, n_cases: int):
    rnd = random.Random(seed)
    cases = []
    for c in range(n_cases):
        n = rnd.randint(1, 30)
        n_values = rnd.randint(1, 8)
        n_labels = rnd.randint(1, 4)
        xs = [float(rnd.randint(0, n_values)) for _ in range(n)]
        ys = [rnd.randint(0, n_labels - 1) for _ in range(n)]
        if rnd.random() < 0.2:
            xs[0] = None
        cases.append((c, xs, ys))
    return cases


def test_matches_brute_force_on_random_tables(spark):
    """Many random tables fitted as groups of one keyed fit, each against the exact method."""
    cases = _random_cases(7, 120)
    rows = [(c, x, y) for c, xs, ys in cases for x, y in zip(xs, ys) if x is not None]
    df = spark.createDataFrame(rows, "case int, value double, label int")
    fit = greedy_fit(class_counts(df, ["case"]), ["case"])
    got: dict = {}
    for r in fit.cut_points.collect():
        got.setdefault(r.case, []).append((r.id, r.cut_point))
    for c, xs, ys in cases:
        # Within a group, a class is one that occurs in the group.
        expected = brute_fit(xs, ys)
        assert [v for _, v in sorted(got.get(c, []))] == expected, (c, xs, ys)


def test_groups_too_many_to_broadcast_fit_alike(spark, monkeypatch):
    """Bins, and what lies around each slice, then meet the counts in shuffles by group and slice."""
    cases = _random_cases(19, 60)
    df = spark.createDataFrame([(c, x, y) for c, xs, ys in cases for x, y in zip(xs, ys) if x is not None], "case int, value double, label int")
    monkeypatch.setattr("classbins.operators.fit.DEFAULT_MAX_BROADCAST_ROWS", 0)
    fit = greedy_fit(class_counts(df, ["case"]), ["case"], n_partitions=9)
    got: dict = {}
    for r in fit.cut_points.orderBy("id").collect():
        got.setdefault(r.case, []).append(r.cut_point)
    assert fit.counts.n_slices > fit.counts.n_groups
    assert got == {c: brute_fit(xs, ys) for c, xs, ys in cases if any(x is not None for x in xs)}


def test_result_does_not_depend_on_partitioning_or_label_names(spark):
    cases = _random_cases(11, 40)
    rows = [(c, x, y) for c, xs, ys in cases for x, y in zip(xs, ys) if x is not None]
    df = spark.createDataFrame(rows, "case int, value double, label int")

    def fit_rows(frame_, n_partitions):
        fit = greedy_fit(class_counts(frame_, ["case"]), ["case"], n_partitions=n_partitions)
        return sorted((r.case, r.id, r.cut_point) for r in fit.cut_points.collect())

    base = fit_rows(df, 1)
    assert fit_rows(df.repartition(5), 7) == base
    renamed = df.withColumn("label", F.concat(F.lit("class-"), (10 - F.col("label")).cast("string")))
    assert fit_rows(renamed, 3) == base


def test_bins_never_fall_as_values_rise(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        x = rnd.gauss(0, 1)
        rows.append((i, x, int(x > 0.3) + int(x > 1.1)))
    df = spark.createDataFrame(rows, "id int, x double, y int")
    table, cuts = discretize(df, "x", "y")
    got = {r.id: r.x for r in table.collect()}
    ids = [got[i] for _, i in sorted((x, i) for i, x, _ in rows)]
    assert ids == sorted(ids) and ids[0] == 1
    assert len(set(ids)) == cuts.count() - 1


def test_at_most_k_bins_and_none_empty(spark):
    cases = _random_cases(23, 60)
    rows = [(c, x, y) for c, xs, ys in cases for x, y in zip(xs, ys) if x is not None]
    df = spark.createDataFrame(rows, "case int, value double, label int")
    fit = greedy_fit(class_counts(df, ["case"]), ["case"])
    classes = {c: len(set(y for x, y in zip(xs, ys) if x is not None)) for c, xs, ys in cases}
    bins: dict = {}
    for r in fit.bins.collect():
        bins.setdefault(r.case, []).append(r.n_rows)
    for case, sizes in bins.items():
        assert len(sizes) <= max(classes[case], 1)
        assert all(n > 0 for n in sizes)


def test_many_features_fit_like_one_fit_each(spark):
    rnd = random.Random(17)
    rows = []
    for i in range(120):
        y = rnd.randint(0, 2)
        rows.append((i, y, float(rnd.randint(0, 9) + y * 3), float(rnd.randint(0, 5)), float(y)))
    df = spark.createDataFrame(rows, "id int, y int, a double, b double, c double")
    from classbins import fit_columns

    together = {}
    for r in fit_columns(df, ["a", "b", "c"], "y").cut_points.collect():
        together.setdefault(r.feature, []).append((r.id, r.cut_point))
    for column in ["a", "b", "c"]:
        alone = sorted((r.id, r.cut_point) for r in fit_cut_points(df, column, "y").cut_points.collect())
        assert sorted(together[column]) == alone


def test_large_counts_change_no_boundary(spark):
    """Scores are compared exactly, so multiplying all counts by one number changes nothing."""
    rnd = random.Random(31)
    tables = [[[1, 1, 3, 2], [3, 2, 3, 0], [0, 2, 0, 3], [1, 0, 3, 1]]]
    tables += [[[rnd.randint(0, 3) for _ in range(4)] for _ in range(rnd.randint(3, 7))] for _ in range(60)]
    rows = [(case, m, float(v), label, n * m) for case, table in enumerate(tables) for m in (1, 1_000_000_007) for v, counts in enumerate(table) for label, n in enumerate(counts) if n]
    fit = greedy_fit(spark.createDataFrame(rows, "case int, times bigint, value double, label int, n bigint"), ["case", "times"])
    found: dict = {}
    for r in fit.cut_points.orderBy("id").collect():
        found.setdefault(r.times, {}).setdefault(r.case, []).append(r.cut_point)
    assert found[1] == found[1_000_000_007]
    assert found[1][0] == [0.0, 1.0, 3.0]


def test_any_number_of_classes(spark):
    rnd = random.Random(8)
    rows = [(float(rnd.randint(0, 4)), f"class {i % 1200}") for i in range(2400)] + [(2.0, "class 7")] * 30 + [(4.0, "class 9")] * 20
    fit = fit_cut_points(spark.createDataFrame(rows, "x double, y string"), "x", "y")
    assert cuts_of(fit) == brute_fit(*zip(*rows))
    assert fit.summary.first().n_classes == 1200
    labels = label_index(spark.range(20_000).selectExpr("id % 5000 as label"))
    assert [tuple(r) for r in labels.orderBy("label").collect()] == [(i, i) for i in range(5000)]
