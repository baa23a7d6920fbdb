"""Projections from raw tables to (feature, value, label) rows.

These are the inputs of every fit: a numeric value and a class label per row,
optionally tagged with the feature it belongs to. All of them are narrow
projections or generators, so they stay in the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbins.functions.numeric import clean_double, is_fractional, parse_decimal_text, truncated_label

NULL_MODES = ("keep", "skip", "zero")


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def feature_expr(df: DataFrame, feature: str) -> Column:
    """The feature as a clean double: text is parsed, NaN is NULL, -0.0 is 0.0."""
    if isinstance(_field_type(df, feature), T.StringType):
        return parse_decimal_text(F.col(feature))
    return clean_double(F.col(feature))


def label_expr(df: DataFrame, label: str, cast_label: bool = True) -> Column:
    """The class label: fractional numbers truncate to int unless ``cast_label`` is off.

    Integers and strings are taken as they are; each distinct value is a class.
    """
    data_type = _field_type(df, label)
    if cast_label and is_fractional(data_type):
        return truncated_label(F.col(label))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return clean_double(F.col(label))
    return F.col(label)


def training_pairs(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    keep: Sequence[str] = (),
    nulls: str = "keep",
    cast_label: bool = True,
    value_name: str = "value",
    label_name: str = "label",
) -> DataFrame:
    """Project ``df`` to ``keep`` columns, the feature as ``value`` and the label.

    ``nulls`` says what happens to a missing feature (NULL or NaN) or label:
    ``"keep"`` keeps the row with NULLs, ``"skip"`` drops it, and ``"zero"``
    counts a missing feature as 0.0 and a missing label as class 0.
    """
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}, got {nulls!r}")
    x = feature_expr(df, feature)
    y = label_expr(df, label, cast_label)
    if nulls == "zero":
        x = F.coalesce(x, F.lit(0.0))
        y = F.coalesce(y, F.lit(0).cast(df.select(y).schema[0].dataType))
    out = df.select(*keep, x.alias(value_name), y.alias(label_name))
    if nulls == "skip":
        out = out.where(F.col(value_name).isNotNull() & F.col(label_name).isNotNull())
    return out


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    *,
    keep: Sequence[str] = (),
    cast_label: bool = True,
) -> DataFrame:
    """Long rows (keep..., feature, value, label) for several numeric columns.

    Each column is cast to double; rows whose value is NULL or NaN are dropped
    for that column only. The label may be NULL.
    """
    cleaned = df.select(
        *keep,
        *[feature_expr(df, c).alias(c) for c in columns],
        label_expr(df, label, cast_label).alias("label"),
    )
    long = cleaned.unpivot([*keep, "label"], list(columns), "feature", "value")
    return long.where(F.col("value").isNotNull()).select(*keep, "feature", "value", "label")


def unpivot_dense(
    df: DataFrame,
    vector: str = "features",
    label: str = "label",
    *,
    keep: Sequence[str] = (),
    drop_nan: bool = False,
) -> DataFrame:
    """One (keep..., feature, value, label) row per element of an array column.

    ``feature`` is the element position from 0. NaN elements are kept unless
    ``drop_nan`` is set, when they are left out of their feature only.
    """
    out = df.select(*keep, F.posexplode(vector).alias("feature", "value"), F.col(label).alias("label"))
    out = out.select(*keep, F.col("feature").cast("int"), F.col("value").cast("double"), "label")
    if drop_nan:
        out = out.where(~F.isnan("value") & F.col("value").isNotNull()).withColumn(
            "value", F.when(F.col("value") == 0.0, F.lit(0.0)).otherwise(F.col("value"))
        )
    return out


def unpivot_sparse(
    df: DataFrame,
    indices: str = "indices",
    values: str = "values",
    label: str = "label",
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One (keep..., feature, value, label) row per stored entry of a sparse vector.

    Stored zeros are emitted; entries that are not stored give no row.
    """
    entries = F.explode(F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v"))).alias("e")
    out = df.select(*keep, entries, F.col(label).alias("label"))
    return out.select(
        *keep,
        F.col("e.i").cast("int").alias("feature"),
        F.col("e.v").cast("double").alias("value"),
        "label",
    )
