"""Operators on small tables built here: pairs, frequency tables, sparse vectors, bin lookup."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from classbins import fit_dense, fit_sparse
from classbins.functions.binning import bin_id, bin_id_from_array
from classbins.ml import SupervisedDiscretizer
from classbins.operators.frequencies import fill_implicit_zeros, merge_frequency_tables, sparse_frequency_table
from classbins.operators.pairs import training_pairs, unpivot_columns
from classbins.operators.transform import apply_boundary_sets, apply_group_cut_points

SPARSE_ROWS = [
    (0.0, 3, [1], [-2.0]),
    (0.0, 3, [0, 1], [0.0, -1.0]),
    (0.0, 3, [1], [-1.0]),
    (1.0, 3, [0], [2.0]),
    (1.0, 3, [0], [3.0]),
    (1.0, 3, [0, 1], [4.0, 5.0]),
]


def sparse_frame(spark):
    return spark.createDataFrame(SPARSE_ROWS, "label double, size int, indices array<int>, values array<double>")


def by_feature(cut_points):
    out: dict = {}
    for r in cut_points.collect():
        out.setdefault(r.feature, []).append((r.id, r.cut_point))
    return {k: [c for _, c in sorted(v)] for k, v in out.items()}


def test_sparse_fit_counts_unstored_entries_as_zeros(spark):
    fit = fit_sparse(sparse_frame(spark))
    assert by_feature(fit.cut_points) == {0: [0.0, 0.0, 4.0], 1: [-2.0, -1.0, 5.0], 2: [0.0, 0.0]}


def test_sparse_fit_equals_dense_fit_of_densified_vectors(spark):
    dense_rows = []
    for label, size, idx, vals in SPARSE_ROWS:
        vec = [0.0] * size
        for i, v in zip(idx, vals):
            vec[i] = v
        dense_rows.append((label, vec))
    dense = spark.createDataFrame(dense_rows, "label double, features array<double>")
    assert by_feature(fit_dense(dense).cut_points) == by_feature(fit_sparse(sparse_frame(spark)).cut_points)


def test_implicit_zeros_and_sparse_frequency_table(spark):
    zeros = {r.feature: list(r.counts) for r in fill_implicit_zeros(sparse_frame(spark), [0.0, 1.0]).collect()}
    assert zeros == {0: [2, 0], 1: [0, 2], 2: [3, 3]}
    table = {(r.feature, r.value): list(r.counts) for r in sparse_frequency_table(sparse_frame(spark), [0.0, 1.0]).collect()}
    assert table[(0, 0.0)] == [3, 0]
    assert table[(2, 0.0)] == [3, 3]
    for f in range(3):
        assert sum(sum(c) for (g, _), c in table.items() if g == f) == len(SPARSE_ROWS)


def test_text_features_parse_plain_decimals_only(spark):
    # Made-up raw readings as a loader might deliver them.
    raw = [" 51.23", "51,23", "5.1230e+01", "N/A", "", None, "-0.0", "+.5", "Infinity", "NaN", "1d", "12."]
    df = spark.createDataFrame([(i, s, 2.7) for i, s in enumerate(raw)], "id int, t string, g double")
    got = {r.id: (r.value, r.label) for r in training_pairs(df, "t", "g", keep=["id"]).collect()}
    assert [got[i][0] for i in range(len(raw))] == [51.23, None, 51.23, None, None, None, 0.0, 0.5, None, None, None, 12.0]
    assert {v[1] for v in got.values()} == {2}


def test_unpivot_columns_drops_missing_values_per_column(spark):
    df = spark.createDataFrame([(1, 1.0, None, 0), (2, float("nan"), 5, 1), (3, None, None, None)], "id int, a double, b int, y int")
    rows = sorted((r.id, r.feature, r.value, r.label) for r in unpivot_columns(df, ["a", "b"], "y", keep=["id"]).collect())
    assert rows == [(1, "a", 1.0, 0), (2, "b", 5.0, 1)]


def test_merge_keeps_each_features_array_length(spark):
    df = spark.createDataFrame(
        [("a", 1.0, [1, 2]), ("a", 1.0, [3, 4]), ("b", 1.0, [1, 0, 2]), ("b", 2.0, [0, 0, 0]), ("b", 1.0, [1, 0, 2])],
        "feature string, value double, counts array<bigint>",
    )
    got = {(r.feature, r.value): list(r.counts) for r in merge_frequency_tables(df).collect()}
    assert got == {("a", 1.0): [4, 6], ("b", 1.0): [2, 0, 4], ("b", 2.0): [0, 0, 0]}


def test_inline_and_array_bin_lookup_agree(spark):
    rnd = random.Random(5)
    sets = [[1.0, 1.0, 12.0, 50.0], [1.0, 50.0], [-3.0, 0.0, 0.5, 2.0, 9.0], [4.0, 4.0]]
    values = [None, float("nan"), -10.0, 1.0, 4.0, 12.0, 50.0] + [rnd.uniform(-5, 55) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for cuts in sets:
        arr = F.array(*[F.lit(c) for c in cuts])
        rows = df.select(bin_id(F.col("v"), cuts, "clamp").alias("a"), bin_id_from_array(F.col("v"), arr, "clamp").alias("b")).collect()
        assert all(r.a == r.b for r in rows)
    repeated_min = [1.0, 1.0, 12.0, 50.0]
    probe = spark.createDataFrame([(1.0,), (2.0,), (12.0,), (12.5,)], "v double")
    assert [r.i for r in probe.select(bin_id(F.col("v"), repeated_min).alias("i")).collect()] == [1, 2, 2, 3]


def test_boundary_sets_apply_to_their_feature_only(spark):
    rows = spark.createDataFrame([(1, "qty", 5.0), (2, "qty", 30.0), (3, "price", 7.0)], "obs int, feature string, value double")
    sets = spark.createDataFrame(
        [(10, "qty", 1.0, 0), (10, "qty", 12.0, 1), (10, "qty", 50.0, 2), (20, "price", 0.0, 0), (20, "price", 10.0, 1)],
        "set_id long, feature string, cut_point double, id int",
    )
    got = sorted((r.set_id, r.obs, r.bin_id) for r in apply_boundary_sets(rows, sets, keep=["obs"]).collect())
    assert got == [(10, 1, 1), (10, 2, 2), (20, 3, 1)]


def test_ml_estimator_fits_and_transforms(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in zip(range(1, 7), [0, 0, 0, 1, 1, 1])], "x double, label int")
    model = SupervisedDiscretizer(inputCol="x", labelCol="label", outputCol="bin").fit(df)
    assert model.boundaries == [1.0, 3.0, 6.0]
    assert [r.bin for r in model.transform(df).orderBy("x").collect()] == [1, 1, 1, 2, 2, 2]


def test_large_models_are_applied_through_a_join(spark):
    from classbins.plans.discretize import transform_dense, transform_sparse

    sparse = sparse_frame(spark).withColumn("row", F.monotonically_increasing_id())
    cuts = fit_sparse(sparse).cut_points
    inline = {r.row: list(r.bins) for r in transform_sparse(sparse, cuts).collect()}
    joined = {r.row: list(r.bins) for r in transform_sparse(sparse, cuts, max_inline_boundaries=0).collect()}
    assert inline == joined
    dense = spark.createDataFrame([(0.0, [1.0, -2.0]), (1.0, [3.0, float("nan")]), (1.0, [2.0, 5.0])], "label double, features array<double>")
    dense = dense.withColumn("row", F.monotonically_increasing_id())
    dcuts = fit_dense(dense).cut_points
    a = {r.row: list(r.bins) for r in transform_dense(dense, dcuts).collect()}
    b = {r.row: list(r.bins) for r in transform_dense(dense, dcuts, max_inline_boundaries=0).collect()}
    assert a == b


def test_vector_transforms_agree_on_shuffled_rows_of_any_length(spark):
    from classbins.plans.discretize import transform_dense

    vectors = F.transform(F.sequence(F.lit(0), (F.col("id") % 4).cast("int")), lambda j: (F.col("id") * 7 % 100 + j).cast("double"))
    rows = spark.range(4000).repartition(16).select("id", vectors.alias("features"))
    cuts = spark.createDataFrame([(f, float(c), i) for f in (0, 2) for i, c in enumerate((0, 30, 60, 110))], "feature int, cut_point double, id int")
    inline = {r.id: r.bins for r in transform_dense(rows, cuts).collect()}
    assert inline == {r.id: r.bins for r in transform_dense(rows, cuts, max_inline_boundaries=0).collect()}
    assert inline[0] == [1] and inline[7] == [2, None, 2, None]


def test_a_null_group_is_split_like_any_other(spark):
    from classbins import fit_cut_points

    values = [(float(v), label) for v, label in ((1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1))]
    rows = spark.createDataFrame([(g, *v) for g in ("a", None) for v in values], "g string, x double, y int")
    found: dict = {}
    for r in fit_cut_points(rows, "x", "y", by=["g"]).cut_points.orderBy("id").collect():
        found.setdefault(r.g, []).append(r.cut_point)
    assert found == {"a": [1.0, 3.0, 6.0], None: [1.0, 3.0, 6.0]}


def test_boundary_sets_give_the_same_bins_inline_broadcast_and_salted(spark):
    rows = spark.createDataFrame(
        [(i, "qty", float(i % 60)) for i in range(200)] + [(999, "qty", None)], "obs int, feature string, value double"
    )
    sets = spark.createDataFrame(
        [(10, "qty", 1.0, 0), (10, "qty", 12.0, 1), (10, "qty", 60.0, 2), (11, "qty", 0.0, 0), (11, "qty", 0.0, 1), (11, "qty", 59.0, 2)],
        "set_id long, feature string, cut_point double, id int",
    )

    def run(**limits):
        return sorted(tuple(r) for r in apply_boundary_sets(rows, sets, keep=["obs"], out_of_range="clamp", **limits).collect())

    inline = run()
    assert len(inline) == 2 * 201
    assert run(max_inline_boundaries=0) == inline
    assert run(max_inline_boundaries=0, max_broadcast_sets=0) == inline


def test_group_boundaries_give_the_same_bins_broadcast_and_salted(spark):
    # Group "a" holds most rows (a hot group), NULL is a group of its own,
    # "c" has no boundaries and one value lies above its group's range.
    rows = (
        [(i, "a", float(i % 30)) for i in range(300)]
        + [(1000 + i, "b", float(i)) for i in range(10)]
        + [(2000, None, 4.0), (2001, None, 9.0), (2002, "c", 1.0), (2003, "a", None), (2004, "b", 99.0)]
    )
    df = spark.createDataFrame(rows, "row int, grp string, value double")
    cuts = spark.createDataFrame(
        [("a", 0.0, 0), ("a", 10.0, 1), ("a", 29.0, 2), ("b", 0.0, 0), ("b", 4.0, 1), ("b", 4.0, 2), ("b", 9.0, 3),
         (None, 1.0, 0), (None, 5.0, 1), (None, 9.0, 2)],
        "grp string, cut_point double, id int",
    )

    def run(**limits):
        out = apply_group_cut_points(df, "value", cuts, ["grp"], out_of_range="clamp", **limits)
        assert out.columns == ["row", "grp", "value"]
        return sorted(tuple(r) for r in out.collect())

    broadcast = run()
    assert len(broadcast) == len(rows)
    got = {r[0]: r[2] for r in broadcast}
    assert got[0] == 1 and got[10] == 1 and got[11] == 2 and got[29] == 2
    assert got[1000] == 1 and got[1004] == 1 and got[1005] == 3 and got[2004] == 3
    assert got[2000] == 1 and got[2001] == 2
    assert got[2002] is None and got[2003] is None
    assert run(max_broadcast_groups=0) == broadcast
    assert run(max_broadcast_boundaries=5) == broadcast
    # The salt must stay part of the shuffle key, or a hot group meets one task.
    salted = apply_group_cut_points(df, "value", cuts, ["grp"], out_of_range="clamp", max_broadcast_groups=0)
    assert "hashpartitioning(_row_key" in salted._jdf.queryExecution().executedPlan().toString()


def test_bin_scores_and_best_cuts_equal_a_search_of_every_cut(spark):
    from fractions import Fraction

    from classbins.operators.fit import greedy_fit
    from classbins.operators.frequencies import class_counts
    from classbins.operators.scoring import best_cut_per_bin, bin_class_counts, bin_scores

    rnd = random.Random(12)
    rows = [(float(x := rnd.randint(0, 30)), min(x // 8, 3) if rnd.random() < 0.7 else rnd.randint(0, 3)) for _ in range(400)]
    counts = class_counts(spark.createDataFrame(rows, "value double, label int").withColumn("feature", F.lit("x")), ["feature"])

    def term(lo, hi):
        own = [y for x, y in rows if lo < x <= hi]
        return Fraction(max(own.count(y) for y in set(own)) ** 2, len(own))

    fit = greedy_fit(counts, ["feature"], max_rounds=1, n_partitions=3)
    low, cut, high = (r.cut_point for r in fit.cut_points.orderBy("id").collect())
    bins = [(low - 1, cut), (cut, high)]
    expected = {}
    for i, (lo, hi) in enumerate(bins):
        others = sum(term(*b) for b in bins if b != (lo, hi))
        best = max(((term(lo, v) + term(v, hi) + others) / 3, -v) for v in {x for x, _ in rows if lo < x < hi})
        expected[i + 1] = (-best[1], round(float(best[0]), 6))
    assert {r.bin_id: (r.cut, round(r.score, 6)) for r in best_cut_per_bin(fit).collect()} == expected

    scored = {r.bin_id: r for r in bin_scores(bin_class_counts(counts, [low, cut, cut, high])).collect()}
    assert {i: r.n_rows for i, r in scored.items()} == {1: sum(x <= cut for x, _ in rows), 2: 0, 3: sum(x > cut for x, _ in rows)}
    assert scored[2].term is None and abs(scored[1].term - term(*bins[0])) < 1e-9 and abs(scored[3].term - term(*bins[1])) < 1e-9
    assert all(abs(r.score - (term(*bins[0]) + term(*bins[1])) / 2) < 1e-9 for r in scored.values())


def test_vectors_fit_alike_in_either_form(spark):
    """Dense, sparse and mixed storage of the same vectors, some shorter than others, against plain arrays."""
    from pyspark.ml.linalg import Vectors

    from classbins import fit_vectors

    rnd = random.Random(21)
    rows = [([rnd.choice([0.0, -0.0, float(rnd.randint(-3, 3)), float("nan")]) for _ in range(rnd.choice([0, 2, 5]))], rnd.choice([0.0, 1.0, 2.0])) for _ in range(80)]

    def sparse(vector):
        kept = [(i, x) for i, x in enumerate(vector) if x != 0.0 or rnd.random() < 0.3]
        return Vectors.sparse(len(vector), kept)

    filled = spark.createDataFrame([(v + [0.0] * (5 - len(v)), y) for v, y in rows], "features array<double>, label double")
    expected = by_feature(fit_dense(filled).cut_points)
    forms = [lambda i: False, lambda i: True, lambda i: i % 2 == 0]
    for is_sparse in forms:
        table = spark.createDataFrame([(sparse(v) if is_sparse(i) else Vectors.dense(v), y) for i, (v, y) in enumerate(rows)] + [(None, 1.0), (Vectors.dense([9.0]), None)], ["features", "label"])
        assert by_feature(fit_vectors(table).cut_points) == expected
