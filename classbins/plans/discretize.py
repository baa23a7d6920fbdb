"""Fit-and-apply plans for one feature, several columns, or labelled vectors.

Each plan projects its input to (key, value, label) rows, builds one frequency
table and runs a single keyed greedy fit, so many features are fitted in the
same rounds. Applying the fitted boundaries is a projection with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small, materialize
from classbins.functions.binning import bin_id, bin_id_from_array
from classbins.operators.fit import GreedyFit, greedy_fit
from classbins.operators.frequencies import class_counts, stored_counts, with_implicit_zeros
from classbins.operators.pairs import feature_expr, training_pairs, unpivot_columns, unpivot_dense
from classbins.operators.transform import (
    MAX_INLINE_BOUNDARIES,
    apply_cut_points,
    apply_group_cut_points,
    boundary_list,
)

FEATURE_KEY = "feature"


def _fit(counts: DataFrame, keys: Sequence[str], what: str, allow_min_cut: bool) -> GreedyFit:
    fit = greedy_fit(counts, keys, allow_min_cut=allow_min_cut)
    if not fit.counts.n_slices:
        raise ValueError(f"{what}: no rows with both a value and a label to fit")
    return fit


def fit_cut_points(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    by: Sequence[str] = (),
    nulls: str = "skip",
    cast_label: bool = True,
    allow_min_cut: bool = True,
) -> GreedyFit:
    """Fit the boundaries of ``feature`` against ``label``.

    With ``by`` columns, every group of rows is fitted on its own, with its
    own classes and values (one set of bins per source, per month ...).
    Without, the fit is keyed by a constant ``feature`` column holding the
    column name.
    """
    mode = "zero" if nulls == "zero" else "skip"
    pairs = training_pairs(df, feature, label, keep=by, nulls=mode, cast_label=cast_label)
    keys = list(by)
    if not keys:
        pairs = pairs.withColumn(FEATURE_KEY, F.lit(feature))
        keys = [FEATURE_KEY]
    return _fit(class_counts(pairs, keys), keys, feature, allow_min_cut)


def discretize(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    nulls: str = "skip",
    cast_label: bool = True,
    allow_min_cut: bool = True,
    out_of_range: str = "error",
) -> tuple[DataFrame, DataFrame]:
    """Fit ``feature`` against ``label`` and replace it by its bin id.

    Returns the binned table (every input row, all columns in order) and the
    boundaries ``(cut_point, id)``. Raises ``ValueError`` when no row has both
    a value and a label.
    """
    fit = fit_cut_points(
        df, feature, label, nulls=nulls, cast_label=cast_label, allow_min_cut=allow_min_cut
    )
    cuts = fit.cut_points.select("cut_point", "id")
    values = boundary_list(cuts)
    if not values:
        raise ValueError(f"column {feature!r} has no rows with both a value and a label")
    source = df
    if nulls == "zero":
        source = df.withColumn(feature, F.coalesce(feature_expr(df, feature), F.lit(0.0)))
    return apply_cut_points(source, feature, values, out_of_range=out_of_range), cuts


def discretize_per_group(
    df: DataFrame,
    feature: str,
    label: str,
    by: Sequence[str],
    *,
    nulls: str = "skip",
    cast_label: bool = True,
    allow_min_cut: bool = True,
    out_of_range: str = "error",
) -> tuple[DataFrame, DataFrame]:
    """Fit ``feature`` within every group of ``by`` and replace it by the bin id of its own group.

    Returns the binned table (every input row, all columns in order) and the
    boundaries ``(by..., cut_point, id)``. Rows of a group with no fitted
    boundaries (no row with both a value and a label) get NULL.
    """
    fit = fit_cut_points(
        df, feature, label, by=by, nulls=nulls, cast_label=cast_label, allow_min_cut=allow_min_cut
    )
    cuts = fit.cut_points.select(*by, "cut_point", "id")
    source = df
    if nulls == "zero":
        source = df.withColumn(feature, F.coalesce(feature_expr(df, feature), F.lit(0.0)))
    return apply_group_cut_points(source, feature, cuts, by, out_of_range=out_of_range), cuts


def fit_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    *,
    by: Sequence[str] = (),
    cast_label: bool = True,
    allow_min_cut: bool = True,
) -> GreedyFit:
    """Fit several numeric columns against one label, each on its own rows.

    With ``by`` columns, every column is fitted within every group on its
    own: the fit is keyed by ``(by..., feature)``, so all groups and columns
    advance in the same rounds.
    """
    keep = list(by)
    long = unpivot_columns(df, columns, label, keep=keep, cast_label=cast_label).where(F.col("label").isNotNull())
    keys = [*keep, FEATURE_KEY]
    return _fit(class_counts(long, keys), keys, ", ".join(columns), allow_min_cut)


def boundaries_by_feature(cut_points: DataFrame, key: str = FEATURE_KEY) -> dict:
    """Collect fitted boundaries per feature; bounded by features times classes."""
    rows = cut_points.select(key, "cut_point", "id").limit(MAX_INLINE_BOUNDARIES + 1).collect()
    if len(rows) > MAX_INLINE_BOUNDARIES:
        raise ValueError("too many fitted boundaries to write into one plan")
    grouped: dict = defaultdict(list)
    for r in rows:
        grouped[r[key]].append((r.id, float(r.cut_point)))
    return {k: [c for _, c in sorted(v)] for k, v in grouped.items()}


def discretize_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    *,
    cast_label: bool = True,
    out_of_range: str = "error",
) -> tuple[DataFrame, DataFrame]:
    """Fit and apply several columns at once; returns the table and the boundaries."""
    fit = fit_columns(df, columns, label, cast_label=cast_label)
    cuts = fit.cut_points
    per_feature = boundaries_by_feature(cuts)
    exprs = []
    for c in df.columns:
        if c in columns and c in per_feature:
            exprs.append(bin_id(F.col(c), per_feature[c], out_of_range).alias(c))
        elif c in columns:
            exprs.append(F.lit(None).cast("int").alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs), cuts


def fit_dense(
    df: DataFrame,
    vector: str = "features",
    label: str = "label",
    *,
    allow_min_cut: bool = True,
) -> GreedyFit:
    """Fit every element of a dense vector column; element ``j`` is feature ``j``.

    NaN elements are left out of their feature only; every row counts.
    """
    long = unpivot_dense(df, vector, label, drop_nan=True).where(F.col("label").isNotNull())
    return _fit(class_counts(long, [FEATURE_KEY]), [FEATURE_KEY], vector, allow_min_cut)


def _inline_model(boundaries: DataFrame, limit: int) -> dict | None:
    """Per-feature boundary lists when the whole model fits into a plan, else None."""
    rows = boundaries.select(FEATURE_KEY, "cut_point", "id").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    grouped: dict = defaultdict(list)
    for r in rows:
        grouped[r[FEATURE_KEY]].append((r.id, float(r.cut_point)))
    return {k: [c for _, c in sorted(v)] for k, v in grouped.items()}


def _transform_by_join(
    df: DataFrame, boundaries: DataFrame, entries: Column, vector: str, output: str, out_of_range: str = "error"
) -> DataFrame:
    """Bin ids of vector entries through a join on the feature, for models too large to inline.

    ``entries`` is an array of ``(feature, value)`` structs per row. The
    entries are exploded with their position, joined to one boundary array
    per feature, binned, and gathered back in position order under a row id.
    """
    model = boundaries.groupBy(F.col(FEATURE_KEY).alias("_feature")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("id", "cut_point"))), lambda e: e["cut_point"]).alias("_cuts")
    )
    # the row ids are written once, as both sides of the regrouping read them
    with_id = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded = with_id.select("_row", F.posexplode(entries).alias("_pos", "_e")).select(
        "_row", "_pos", F.col("_e.feature").alias("_feature"), F.col("_e.value").alias("_value")
    )
    binned = exploded.join(broadcast_if_small(model), "_feature", "left").select(
        "_row", "_pos", F.when(F.col("_cuts").isNotNull(), bin_id_from_array(F.col("_value"), F.col("_cuts"), out_of_range)).alias("_bin")
    )
    gathered = binned.groupBy("_row").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_bin"))), lambda e: e["_bin"]).alias("_bins")
    )
    joined = with_id.join(gathered, "_row", "left")
    empty = F.array().cast("array<int>")
    bins = F.when(F.col(vector).isNotNull(), F.coalesce(F.col("_bins"), empty))
    return joined.withColumn(output, bins).drop("_row", "_bins")


def transform_dense(
    df: DataFrame,
    boundaries: DataFrame,
    vector: str = "features",
    output: str = "bins",
    *,
    out_of_range: str = "error",
    max_inline_boundaries: int = MAX_INLINE_BOUNDARIES,
) -> DataFrame:
    """Add ``output``: the bin id of every vector element under its feature's boundaries.

    A NULL vector gives NULL, and so does an element without boundaries;
    vectors may differ in length. A model of at most ``max_inline_boundaries``
    boundaries is written into the plan as comparison chains; a larger one is
    applied through a join.
    """
    per_feature = _inline_model(boundaries, max_inline_boundaries)
    if per_feature is None:
        entries = F.transform(F.col(vector), lambda x, i: F.struct(i.alias("feature"), x.cast("double").alias("value")))
        return _transform_by_join(df, boundaries, entries, vector, output, out_of_range)
    width = max(per_feature) + 1 if per_feature else 0
    elements = [
        bin_id(F.get(F.col(vector), F.lit(j)), per_feature[j], out_of_range) if j in per_feature else F.lit(None).cast("int")
        for j in range(width)
    ]
    size = F.size(F.col(vector))
    beyond = F.array_repeat(F.lit(None).cast("int"), F.greatest(size - width, F.lit(0)))
    bins = F.slice(F.concat(F.array(*elements).cast("array<int>"), beyond), F.lit(1), F.greatest(size, F.lit(0)))
    return df.withColumn(output, F.when(F.col(vector).isNotNull(), bins))


def fit_sparse(
    df: DataFrame,
    *,
    label: str = "label",
    indices: str = "indices",
    values: str = "values",
    size: str = "size",
    allow_min_cut: bool = True,
) -> GreedyFit:
    """Fit every feature ``0..size-1`` of sparse vectors, unstored entries counting as 0.0."""
    stored, sizes = stored_counts(df.select(F.col(label).alias("label"), indices, values, size), indices=indices, values=values, size=size)
    # A stored NaN still counts as stored, so it is dropped only after the zeros are counted.
    counts = with_implicit_zeros(stored, sizes).where(~F.isnan("value"))
    return _fit(counts, [FEATURE_KEY], indices, allow_min_cut)


def fit_vectors(df: DataFrame, vector: str = "features", label: str = "label", *, allow_min_cut: bool = True) -> GreedyFit:
    """Fit every feature of a ``pyspark.ml`` vector column in which some vectors are dense and others sparse.

    Features run to the end of the longest vector, and whatever a vector does
    not hold counts as 0.0, so storing a vector in the other form changes
    nothing. NaN elements are left out of their feature only. Sparse vectors
    are never made dense: their missing entries are counted, not written out.
    Rows without a vector or a label take no part.
    """
    parts = df.where(F.col(label).isNotNull() & F.col(vector).isNotNull()).select(F.col(label).alias("label"), F.unwrap_udt(vector).alias("v"))
    rows = parts.select(
        "label",
        F.coalesce("v.size", F.size("v.values")).alias("size"),
        # a dense vector has no indices; an empty one must not count down from 0
        F.coalesce("v.indices", F.slice(F.sequence(F.lit(0), F.size("v.values")), F.lit(1), F.size("v.values"))).alias("indices"),
        F.col("v.values").alias("values"),
    )
    stored, sizes = stored_counts(rows)
    sizes = materialize(sizes)
    longest = sizes.agg(F.max("size")).first()[0] or 0
    counts = with_implicit_zeros(stored, sizes.withColumn("size", F.lit(longest))).where(~F.isnan("value"))
    return _fit(counts, [FEATURE_KEY], vector, allow_min_cut)


def _cuts_literal(per_feature: dict) -> Column:
    """All features' boundaries as one ``array<array<double>>`` literal, indexed by feature.

    It is written as SQL text and parsed once, so a model with thousands of
    boundaries costs one call instead of one per value; the values are
    printed with Python's exact round-trip form.
    """
    width = max(per_feature) + 1 if per_feature else 0
    rows = []
    for j in range(width):
        values = ", ".join(f"CAST('{float(c)!r}' AS DOUBLE)" for c in per_feature.get(j, []))
        rows.append(f"CAST(array({values}) AS ARRAY<DOUBLE>)")
    return F.expr(f"array({', '.join(rows)})")


def transform_sparse(
    df: DataFrame,
    boundaries: DataFrame,
    *,
    indices: str = "indices",
    values: str = "values",
    output: str = "bins",
    max_inline_boundaries: int = MAX_INLINE_BOUNDARIES,
) -> DataFrame:
    """Add ``output``: bin ids aligned with ``indices`` for the stored entries.

    A model of at most ``max_inline_boundaries`` boundaries is one literal
    looked up by feature; a larger one is applied through a join.
    """
    per_feature = _inline_model(boundaries, max_inline_boundaries)
    entries = F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v"))
    if per_feature is None:
        pairs = F.transform(entries, lambda e: F.struct(e["i"].alias("feature"), e["v"].alias("value")))
        return _transform_by_join(df, boundaries, pairs, indices, output)
    cuts = _cuts_literal(per_feature)
    bins = F.transform(entries, lambda e: F.when(F.size(F.get(cuts, e["i"])) > 0, bin_id_from_array(e["v"], F.get(cuts, e["i"]))))
    return df.withColumn(output, bins)
