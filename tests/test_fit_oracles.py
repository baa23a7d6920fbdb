"""Fit jobs over the project tables compared with the greedy fit written in DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from classbins.jobs import counts, observations, vectors, warehouse
from tests.test_oracles import duck, rows_of

FIT_CASES = [
    ("fit_cut_points", observations.fit_cut_points, observations.FIT_CUT_POINTS_SQL),
    ("fit_cut_points_nulls_as_zero", observations.fit_cut_points_nulls_as_zero, observations.FIT_CUT_POINTS_NULLS_AS_ZERO_SQL),
    ("fit_cut_points_no_min_cut", observations.fit_cut_points_no_min_cut, observations.FIT_CUT_POINTS_NO_MIN_CUT_SQL),
    ("fit_cut_points_grade_label", observations.fit_cut_points_grade_label, observations.FIT_CUT_POINTS_GRADE_LABEL_SQL),
    ("fit_cut_points_uncast_label", observations.fit_cut_points_uncast_label, observations.FIT_CUT_POINTS_UNCAST_LABEL_SQL),
    ("fit_cut_points_text_label", observations.fit_cut_points_text_label, observations.FIT_CUT_POINTS_TEXT_LABEL_SQL),
    ("fit_cut_points_text_feature", observations.fit_cut_points_text_feature, observations.FIT_CUT_POINTS_TEXT_FEATURE_SQL),
    ("fit_per_source", observations.fit_per_source, observations.FIT_PER_SOURCE_SQL),
    ("discretize_per_source", observations.discretize_per_source, observations.DISCRETIZE_PER_SOURCE_SQL),
    ("fit_per_month", observations.fit_per_month, observations.FIT_PER_MONTH_SQL),
    ("bin_point_in_time", observations.bin_point_in_time, observations.BIN_POINT_IN_TIME_SQL),
    ("review_cut_sets", observations.review_cut_sets, observations.REVIEW_CUT_SETS_SQL),
    ("fit_each_column", observations.fit_each_column, observations.FIT_EACH_COLUMN_SQL),
    ("fit_many_columns_per_source", observations.fit_many_columns_per_source, observations.FIT_MANY_COLUMNS_PER_SOURCE_SQL),
    ("fit_many_dense", vectors.fit_many_dense, vectors.FIT_MANY_DENSE_SQL),
    ("fit_many_embeddings", vectors.fit_many_embeddings, vectors.FIT_MANY_EMBEDDINGS_SQL),
    ("transform_many_embeddings", vectors.transform_many_embeddings, vectors.TRANSFORM_MANY_EMBEDDINGS_SQL),
    ("fit_many_sparse", vectors.fit_many_sparse, vectors.FIT_MANY_SPARSE_SQL),
    ("fit_labelled_vectors", vectors.fit_labelled_vectors, vectors.FIT_LABELLED_VECTORS_SQL),
    ("fit_from_frequencies", counts.fit_from_frequencies, counts.FIT_FROM_FREQUENCIES_SQL),
    ("fit_event_value_by_type", warehouse.fit_event_value_by_type, warehouse.FIT_EVENT_VALUE_BY_TYPE_SQL),
    ("fit_account_balance_by_segment", warehouse.fit_account_balance_by_segment, warehouse.FIT_ACCOUNT_BALANCE_BY_SEGMENT_SQL),
    ("fit_doc_length_quality", warehouse.fit_doc_length_quality, warehouse.FIT_DOC_LENGTH_QUALITY_SQL),
    ("fit_extended_price_by_flag", warehouse.fit_extended_price_by_flag, warehouse.FIT_EXTENDED_PRICE_BY_FLAG_SQL),
    ("bin_class_summary", warehouse.bin_class_summary, warehouse.BIN_CLASS_SUMMARY_SQL),
    ("fit_summary", observations.fit_summary, observations.FIT_SUMMARY_SQL),
    ("rank_features_by_score", vectors.rank_features_by_score, vectors.RANK_FEATURES_BY_SCORE_SQL),
]

SHARED = ["events", "customer", "documents", "labels", "embeddings", "lineitem"]


@pytest.mark.parametrize("name,job,sql", FIT_CASES, ids=[c[0] for c in FIT_CASES])
def test_fit_matches_sql(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duck(folder)
    for t in SHARED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    assert rows_of(job(spark, folder).collect()) == rows_of(expected)


# Per-group and vector transforms on the tables with NULL groups, NULL
# vectors, unlabelled rows and repeated keys.
ODD_CASES = [
    ("bin_point_in_time", observations.bin_point_in_time, observations.BIN_POINT_IN_TIME_SQL),
    ("review_cut_sets", observations.review_cut_sets, observations.REVIEW_CUT_SETS_SQL),
    ("discretize_per_source", observations.discretize_per_source, observations.DISCRETIZE_PER_SOURCE_SQL),
    ("fit_many_columns_per_source", observations.fit_many_columns_per_source, observations.FIT_MANY_COLUMNS_PER_SOURCE_SQL),
    ("transform_many_embeddings", vectors.transform_many_embeddings, vectors.TRANSFORM_MANY_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_transform_matches_sql_on_odd_tables(spark, data_root, name, job, sql):
    folder = os.path.join(data_root, "odd")
    con = duck(folder)
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
    expected = con.execute(sql).fetchall()
    assert rows_of(job(spark, folder).collect()) == rows_of(expected)
