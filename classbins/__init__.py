"""Supervised interval discretization on Spark.

Given a table with a numeric feature and a class label, ``classbins`` finds
the cut points that best separate the classes by a greedy class-separation
score and replaces each value with its bin id. It fits one column, many
columns, dense or sparse vectors, or one feature per group (source, month)
in a single distributed fit, and exposes the frequency tables, candidate
scores and fitted intervals as ordinary DataFrames.
"""

from classbins.operators.fit import GreedyFit, greedy_fit
from classbins.plans.discretize import (
    discretize,
    discretize_columns,
    discretize_per_group,
    fit_columns,
    fit_cut_points,
    fit_dense,
    fit_sparse,
    fit_vectors,
    transform_dense,
    transform_sparse,
)

__all__ = [
    "GreedyFit",
    "discretize",
    "discretize_columns",
    "discretize_per_group",
    "fit_columns",
    "fit_cut_points",
    "fit_dense",
    "fit_sparse",
    "fit_vectors",
    "greedy_fit",
    "transform_dense",
    "transform_sparse",
]
