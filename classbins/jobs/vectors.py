"""Jobs over labelled vectors: ``dense_points``, ``sparse_points`` and ``embeddings``.

Every element of a vector is its own feature, fitted against the row label;
all features of a table are fitted in one keyed fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbins.functions.scores import SCORE_DECIMALS
from classbins.functions.time import utc_instant
from classbins.jobs.common import output_path, read_table
from classbins.jobs.fit_sql import fit_summary_sql, greedy_fit_sql, grouped_fit_sql
from classbins.ml import fit_bin_classifier
from classbins.operators import frequencies as freqs
from classbins.operators import pairs as prs
from classbins.operators import scoring, selection
from classbins.plans import discretize as plans


def dense_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dense_points")


def sparse_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sparse_points")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label of the dense vectors."""
    return freqs.class_distribution(dense_points(spark, root), "label")


def unpivot_dense(spark: SparkSession, root: str) -> DataFrame:
    """One (point_id, feature, value, label) row per dense vector element."""
    return prs.unpivot_dense(dense_points(spark, root), "features", "label", keep=["point_id"])


def unpivot_sparse(spark: SparkSession, root: str) -> DataFrame:
    """One (point_id, feature, value, label) row per stored sparse entry."""
    return prs.unpivot_sparse(sparse_points(spark, root), keep=["point_id"])


def fill_implicit_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each class that leave each sparse feature unstored."""
    sparse = sparse_points(spark, root)
    labels = freqs.class_labels(sparse, "label")
    return freqs.fill_implicit_zeros(sparse, labels)


def multi_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts per sparse feature, value and class, implicit zeros included, in value order."""
    sparse = sparse_points(spark, root)
    labels = freqs.class_labels(sparse, "label")
    return freqs.sparse_frequency_table(sparse, labels).orderBy("feature", "value")


def fit_many_dense(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of every dense feature against the label."""
    return plans.fit_dense(dense_points(spark, root)).cut_points.select("feature", "cut_point", "id")


def fit_many_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of every sparse feature, unstored entries counting as zeros."""
    return plans.fit_sparse(sparse_points(spark, root)).cut_points.select("feature", "cut_point", "id")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("features"), "label"
    )


def fit_many_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of every embedding element against the integer label."""
    emb = _embeddings(spark, root).select("features", "label")
    return plans.fit_dense(emb).cut_points.select("feature", "cut_point", "id")


def transform_many_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its elements replaced by their bin ids under the fitted element boundaries.

    Rows without a label take no part in the fit but are binned too; an
    element above its feature's range goes to the last bin.
    """
    emb = _embeddings(spark, root)
    cuts = plans.fit_dense(emb.select("features", "label")).cut_points
    return plans.transform_dense(emb, cuts, out_of_range="clamp").select("vec_id", "label", "bins")


def bin_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every fitted bin of every dense feature as an interval from lo to hi."""
    cuts = plans.fit_dense(dense_points(spark, root)).cut_points
    prev = F.lag("cut_point").over(Window.partitionBy("feature").orderBy("id"))
    return (
        cuts.select("feature", "id", prev.alias("lo"), F.col("cut_point").alias("hi"))
        .where(F.col("id") >= 1)
        .select("feature", F.col("id").alias("bin_id"), "lo", "hi")
    )


def labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The dense and the sparse points as one table (features, label) with a single ``pyspark.ml`` vector column.

    The vectors are written in the form in which Spark stores them and read
    back as vectors, so no row passes through Python.
    """
    none = F.lit(None)
    dense = dense_points(spark, root).select(
        F.struct(F.lit(1).cast("byte").alias("type"), none.cast("int").alias("size"), none.cast("array<int>").alias("indices"),
                 F.transform("features", lambda x: F.coalesce(x, F.lit(float("nan")))).alias("values")).alias("features"), "label")
    sparse = sparse_points(spark, root).select(F.struct(F.lit(0).cast("byte").alias("type"), "size", "indices", "values").alias("features"), "label")
    path = output_path(spark, "labelled-vectors")
    dense.unionByName(sparse).write.parquet(path)
    return spark.read.schema(T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType())])).parquet(path)


def fit_labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The bins of every feature of the dense and sparse points taken together."""
    return plans.fit_vectors(labelled_vectors(spark, root)).bins.select("feature", "bin_id", "lo", "hi")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten sparse features whose bins together tell most about the label while repeating each other least."""
    sparse = sparse_points(spark, root)
    cuts = plans.fit_sparse(sparse).cut_points
    return selection.select_features(plans.transform_sparse(sparse, cuts), cuts)


# Points captured before this moment train the classifier; later ones are predicted.
TRAINED_BEFORE = "2026-05-01 00:00:00"


def predict_from_bins(spark: SparkSession, root: str) -> DataFrame:
    """The class of newer dense points, predicted from their bins by a model that was fitted on older ones, stored and loaded."""
    dense = dense_points(spark, root)
    older = utc_instant(dense, "captured_at") < F.expr(f"timestamp'{TRAINED_BEFORE}Z'")
    path = output_path(spark, "bin-classifier")
    fit_bin_classifier(dense.where(older).select("features", "label")).write().save(path)
    held_out = dense.where(~older).select("point_id", "label", "features")
    return PipelineModel.load(path).transform(held_out).select("point_id", "label", "bins", F.col("predicted").cast("double").alias("predicted"))


def score_cut(spark: SparkSession, root: str) -> DataFrame:
    """Left and right terms of the cut 0.0 for every dense feature."""
    dense = dense_points(spark, root)
    long = prs.unpivot_dense(dense, "features", "label", drop_nan=True)
    freq, labels = freqs.frequency_table(long, ["feature"])
    return scoring.score_cut(freq, ["feature"], len(labels), 0.0)


def rank_features_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Dense features ranked by how well their fitted bins separate the classes."""
    summary = plans.fit_dense(dense_points(spark, root)).summary
    rounded = F.round("score", SCORE_DECIMALS)
    higher = F.rank().over(Window.orderBy(rounded.desc()))
    return summary.select("feature", "score", "n_bins", higher.cast("int").alias("rank"))


def transform_many_dense(spark: SparkSession, root: str) -> DataFrame:
    """Every dense vector with its elements replaced by their bin ids."""
    dense = dense_points(spark, root)
    cuts = plans.fit_dense(dense).cut_points
    return plans.transform_dense(dense, cuts).select("point_id", "label", "bins")


def transform_many_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Every sparse vector with its stored entries replaced by their bin ids."""
    sparse = sparse_points(spark, root)
    cuts = plans.fit_sparse(sparse).cut_points
    return plans.transform_sparse(sparse, cuts).select("point_id", "label", "indices", "bins")


# Reference SQL (DuckDB) stating what some of the jobs above return.

CLASS_DISTRIBUTION_SQL = "SELECT label, count(*) AS n FROM dense_points GROUP BY label"

UNPIVOT_DENSE_SQL = """
SELECT point_id, CAST(i - 1 AS INTEGER) AS feature, features[i] AS value, label
FROM dense_points, range(1, 17) AS t(i)
"""

UNPIVOT_SPARSE_SQL = """
SELECT point_id, CAST(unnest(indices) AS INTEGER) AS feature, unnest("values") AS value, label FROM sparse_points
"""

SPARSE_ZEROS_SQL = """
WITH labels AS (SELECT DISTINCT label FROM sparse_points),
feats AS (SELECT DISTINCT CAST(f AS INTEGER) AS feature FROM sparse_points, range(0, size) AS t(f)),
totals AS (SELECT label, count(*) AS n FROM sparse_points GROUP BY label),
stored AS (SELECT CAST(unnest(indices) AS INTEGER) AS feature, label FROM sparse_points),
stored_n AS (SELECT feature, label, count(*) AS n FROM stored GROUP BY feature, label),
z AS (
  SELECT feats.feature, labels.label, totals.n - coalesce(stored_n.n, 0) AS zeros
  FROM feats CROSS JOIN labels JOIN totals USING (label)
  LEFT JOIN stored_n ON stored_n.feature = feats.feature AND stored_n.label = labels.label
)
SELECT feature, list(zeros ORDER BY label) AS counts FROM z GROUP BY feature
"""

FILL_IMPLICIT_ZEROS_SQL = f"SELECT * FROM ({SPARSE_ZEROS_SQL}) WHERE list_sum(counts) > 0"

MULTI_FREQUENCY_TABLE_SQL = f"""
WITH labels AS (SELECT DISTINCT label FROM sparse_points),
e AS (SELECT CAST(unnest(indices) AS INTEGER) AS feature, unnest("values") AS value, label FROM sparse_points),
stored AS (SELECT feature, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, label, count(*) AS n FROM e GROUP BY ALL),
zeros AS (
  SELECT z.feature, 0.0 AS value, labels.label, z.counts[CAST(row_number() OVER (PARTITION BY z.feature ORDER BY labels.label) AS INTEGER)] AS n
  FROM ({SPARSE_ZEROS_SQL}) z CROSS JOIN labels
),
allrows AS (SELECT * FROM stored UNION ALL SELECT * FROM zeros),
keys AS (SELECT DISTINCT feature, value FROM allrows),
g AS (SELECT feature, value, label, CAST(sum(n) AS BIGINT) AS n FROM allrows GROUP BY ALL)
SELECT keys.feature, keys.value, list(coalesce(g.n, 0) ORDER BY labels.label) AS counts
FROM keys CROSS JOIN labels
LEFT JOIN g ON g.feature = keys.feature AND g.value = keys.value AND g.label = labels.label
GROUP BY keys.feature, keys.value
HAVING sum(coalesce(g.n, 0)) > 0
"""

# The fits below as reference SQL; rounds reach the largest class count minus one.

FIT_MANY_DENSE_SQL = grouped_fit_sql(
    "SELECT CAST(i - 1 AS INTEGER) AS g, features[i] + 0.0 AS v, label AS y "
    "FROM dense_points, range(1, 17) AS t(i) WHERE NOT isnan(features[i])",
    3,
    "feature",
)

FIT_MANY_EMBEDDINGS_SQL = grouped_fit_sql(
    "SELECT CAST(i - 1 AS INTEGER) AS g, CAST(embedding[i] AS DOUBLE) + 0.0 AS v, label AS y "
    "FROM embeddings, range(1, 65) AS t(i) WHERE embedding[i] IS NOT NULL AND NOT isnan(embedding[i]) AND label IS NOT NULL",
    9,
    "feature",
)

TRANSFORM_MANY_EMBEDDINGS_SQL = f"""
WITH cuts AS ({FIT_MANY_EMBEDDINGS_SQL}),
last AS (SELECT feature, max(id) AS last_id FROM cuts GROUP BY feature),
rows_ AS (SELECT row_number() OVER () AS rid, vec_id, label, embedding FROM embeddings),
e AS (SELECT rid, vec_id, label, i, CAST(embedding[i] AS DOUBLE) AS x FROM rows_, range(1, 65) AS t(i)
      WHERE embedding IS NOT NULL)
SELECT vec_id, label,
       list(CASE WHEN x IS NULL OR isnan(x) THEN NULL
                 ELSE CAST(least(last.last_id, 1 + (SELECT count(*) FROM cuts c
                      WHERE c.feature = e.i - 1 AND c.id >= 1 AND c.cut_point < e.x)) AS INTEGER) END ORDER BY i) AS bins
FROM e LEFT JOIN last ON last.feature = e.i - 1
GROUP BY rid, vec_id, label
UNION ALL
SELECT vec_id, label, CAST(NULL AS INTEGER[]) FROM embeddings WHERE embedding IS NULL
"""

FIT_MANY_SPARSE_SQL = f"""
SELECT g AS feature, cut_point, id FROM ({greedy_fit_sql(
    "SELECT feature AS g, value AS v, label AS y, n FROM ("
    'SELECT CAST(unnest(indices) AS INTEGER) AS feature, unnest("values") + 0.0 AS value, label, 1 AS n FROM sparse_points) '
    "UNION ALL SELECT z.feature AS g, 0.0 AS v, labels.label AS y, "
    "z.counts[CAST(row_number() OVER (PARTITION BY z.feature ORDER BY labels.label) AS INTEGER)] AS n "
    f"FROM ({SPARSE_ZEROS_SQL}) z CROSS JOIN (SELECT DISTINCT label FROM sparse_points) labels",
    2,
)})
"""

BIN_INTERVALS_SQL = f"""
SELECT feature, id AS bin_id, lo, cut_point AS hi FROM (
  SELECT feature, id, cut_point, lag(cut_point) OVER (PARTITION BY feature ORDER BY id) AS lo FROM ({FIT_MANY_DENSE_SQL})
) WHERE id >= 1
"""

TRANSFORM_MANY_DENSE_SQL = f"""
WITH cuts AS ({FIT_MANY_DENSE_SQL}),
rows_ AS (SELECT row_number() OVER () AS rid, point_id, label, features FROM dense_points),
e AS (SELECT rid, point_id, label, i, features[i] AS x FROM rows_, range(1, 17) AS t(i))
SELECT point_id, label,
       list(CASE WHEN isnan(x) THEN NULL ELSE CAST(1 + (SELECT count(*) FROM cuts c
            WHERE c.feature = e.i - 1 AND c.id >= 1 AND c.cut_point < e.x) AS INTEGER) END ORDER BY i) AS bins
FROM e GROUP BY rid, point_id, label
"""

SCORE_CUT_SQL = """
WITH e AS (SELECT CAST(i - 1 AS INTEGER) AS feature, features[i] AS x, label FROM dense_points, range(1, 17) AS t(i)
           WHERE NOT isnan(features[i])),
s AS (SELECT feature, label, count(*) FILTER (WHERE x <= 0.0) AS l, count(*) FILTER (WHERE x > 0.0) AS r FROM e GROUP BY feature, label)
SELECT feature,
       CASE WHEN sum(l) = 0 THEN NULL ELSE CAST(max(l) AS DOUBLE) * max(l) / sum(l) END AS left_term,
       CASE WHEN sum(r) = 0 THEN NULL ELSE CAST(max(r) AS DOUBLE) * max(r) / sum(r) END AS right_term
FROM s GROUP BY feature
"""

RANK_FEATURES_BY_SCORE_SQL = f"""
SELECT feature, score, n_bins, CAST(rank() OVER (ORDER BY round(score, 9) DESC) AS INTEGER) AS rank
FROM ({fit_summary_sql(
    "SELECT CAST(i - 1 AS INTEGER) AS g, features[i] + 0.0 AS v, label AS y "
    "FROM dense_points, range(1, 17) AS t(i) WHERE NOT isnan(features[i])",
    3,
    "feature",
)})
"""

TRANSFORM_MANY_SPARSE_SQL = f"""
WITH cuts AS ({FIT_MANY_SPARSE_SQL}),
rows_ AS (SELECT row_number() OVER () AS rid, point_id, label, indices, "values" FROM sparse_points),
e AS (SELECT rid, generate_subscripts(indices, 1) AS pos, unnest(indices) AS f, unnest("values") AS x FROM rows_),
agg AS (
  SELECT rid, list(CAST(1 + (SELECT count(*) FROM cuts c WHERE c.feature = e.f AND c.id >= 1 AND c.cut_point < e.x) AS INTEGER)
                   ORDER BY pos) AS bins
  FROM e GROUP BY rid
)
SELECT rows_.point_id, rows_.label, rows_.indices, coalesce(agg.bins, CAST([] AS INTEGER[])) AS bins
FROM rows_ LEFT JOIN agg USING (rid)
"""

FIT_LABELLED_VECTORS_SQL = f"""
SELECT g AS feature, id AS bin_id, lo, cut_point AS hi
FROM (SELECT *, lag(cut_point) OVER (PARTITION BY g ORDER BY id) AS lo FROM ({greedy_fit_sql(
    """
    WITH stored AS (
      SELECT CAST(unnest(range(len(features))) AS INTEGER) AS f, unnest(features) + 0.0 AS v, label AS y FROM dense_points
      UNION ALL SELECT CAST(unnest(indices) AS INTEGER), unnest("values") + 0.0, label FROM sparse_points
    ), totals AS (
      SELECT label AS y, count(*) AS n FROM (SELECT label FROM dense_points UNION ALL SELECT label FROM sparse_points) GROUP BY label
    ), features AS (
      SELECT CAST(unnest(range((SELECT greatest((SELECT max(len(features)) FROM dense_points), (SELECT max(size) FROM sparse_points))))) AS INTEGER) AS f
    ), held AS (SELECT f, y, count(*) AS n FROM stored GROUP BY f, y)
    SELECT f AS g, v, y, count(*) AS n FROM stored WHERE NOT isnan(v) GROUP BY f, v, y
    UNION ALL SELECT f, 0.0, y, t.n - coalesce(h.n, 0) FROM features CROSS JOIN totals t LEFT JOIN held h USING (f, y)
    """,
    3,
)})) WHERE id > 0
"""
