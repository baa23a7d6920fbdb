"""Jobs over the project tables compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from classbins.jobs import counts, landing, observations, vectors

TABLES = ["observations", "dense_points", "sparse_points", "value_counts", "cut_sets", "landing_lines"]

CASES = [
    ("frequency_table", observations.frequency_table, observations.FREQUENCY_TABLE_SQL),
    ("value_range", observations.value_range, observations.VALUE_RANGE_SQL),
    ("label_index", observations.label_index, observations.LABEL_INDEX_SQL),
    ("training_pairs", observations.training_pairs, observations.TRAINING_PAIRS_SQL),
    ("unpivot_columns", observations.unpivot_columns, observations.UNPIVOT_COLUMNS_SQL),
    ("apply_cut_points", observations.apply_cut_points, observations.APPLY_CUT_POINTS_SQL),
    ("apply_cut_points_clamped", observations.apply_cut_points_clamped, observations.APPLY_CUT_POINTS_CLAMPED_SQL),
    ("apply_cut_points_to_null", observations.apply_cut_points_to_null, observations.APPLY_CUT_POINTS_TO_NULL_SQL),
    ("find_reading_episodes", observations.find_reading_episodes, observations.FIND_READING_EPISODES_SQL),
    ("find_suspect_labels", observations.find_suspect_labels, observations.FIND_SUSPECT_LABELS_SQL),
    ("class_distribution", vectors.class_distribution, vectors.CLASS_DISTRIBUTION_SQL),
    ("unpivot_dense", vectors.unpivot_dense, vectors.UNPIVOT_DENSE_SQL),
    ("unpivot_sparse", vectors.unpivot_sparse, vectors.UNPIVOT_SPARSE_SQL),
    ("fill_implicit_zeros", vectors.fill_implicit_zeros, vectors.FILL_IMPLICIT_ZEROS_SQL),
    ("multi_frequency_table", vectors.multi_frequency_table, vectors.MULTI_FREQUENCY_TABLE_SQL),
    ("merge_frequency_tables", counts.merge_frequency_tables, counts.MERGE_FREQUENCY_TABLES_SQL),
    ("cut_point_table", counts.cut_point_table, counts.CUT_POINT_TABLE_SQL),
    ("split_counts", observations.split_counts, observations.SPLIT_COUNTS_SQL),
    ("candidate_scores", observations.candidate_scores, observations.CANDIDATE_SCORES_SQL),
    ("values_in_bin", observations.values_in_bin, observations.VALUES_IN_BIN_SQL),
    ("bin_class_counts", observations.bin_class_counts, observations.BIN_CLASS_COUNTS_SQL),
    ("discretize", observations.discretize, observations.DISCRETIZE_SQL),
    ("validate_delimited", landing.validate_delimited, landing.VALIDATE_DELIMITED_SQL),
    ("upsert_frequency_table", counts.upsert_frequency_table, counts.MERGE_FREQUENCY_TABLES_SQL),
    ("best_cut", observations.best_cut, observations.BEST_CUT_SQL),
    ("split_bin", observations.split_bin, observations.SPLIT_BIN_SQL),
    ("discretize_columns", observations.discretize_columns, observations.DISCRETIZE_COLUMNS_SQL),
    ("write_delimited", observations.write_delimited, observations.WRITE_DELIMITED_SQL),
    ("write_cut_points", observations.write_cut_points, observations.WRITE_CUT_POINTS_SQL),
    ("bin_intervals", vectors.bin_intervals, vectors.BIN_INTERVALS_SQL),
    ("transform_many_dense", vectors.transform_many_dense, vectors.TRANSFORM_MANY_DENSE_SQL),
    ("score_cut", vectors.score_cut, vectors.SCORE_CUT_SQL),
    ("transform_many_sparse", vectors.transform_many_sparse, vectors.TRANSFORM_MANY_SPARSE_SQL),
]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "is_finite") and hasattr(value, "as_tuple"):
        return float(value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    got = job(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
