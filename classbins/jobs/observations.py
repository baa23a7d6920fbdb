"""Jobs over the ``observations`` table: labelled measurements as a loader delivers them.

The main feature is ``reading`` (NULL, NaN and infinite values occur) against
the class ``outcome`` (0..3, sometimes NULL). Other jobs bin the remaining
numeric columns, fit per source or per month, or use the label in its text
and fractional forms. Every function takes the session and the folder holding
the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.functions.binning import bin_id
from classbins.functions.time import utc_month
from classbins.jobs.common import output_path, read_table
from classbins.jobs.fit_sql import fit_summary_sql, greedy_fit_sql, grouped_fit_sql, single_fit_sql
from classbins.operators import frequencies as freqs
from classbins.operators import pairs as prs
from classbins.operators import scoring
from classbins.operators.fit import GreedyFit, greedy_fit
from classbins.operators.prefix import running_class_counts
from classbins.operators.rules import class_rules
from classbins.operators.transform import apply_boundary_sets, boundary_list
from classbins.plans import discretize as plans
from classbins.plans import history, monitoring
from classbins.sources import cut_points as text
from classbins.sources import delimited

TABLE = "observations"
FEATURE = "reading"
LABEL = "outcome"
# Numeric columns binned together; flag has two values and calib is constant.
NUMERIC_COLUMNS = ["reading", "qty", "duration_ms", "price", "volume"]
FIT_COLUMNS = [*NUMERIC_COLUMNS, "flag", "calib"]
KEY = "feature"


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _reading_pairs(spark: SparkSession, root: str) -> DataFrame:
    df = observations(spark, root)
    return prs.training_pairs(df, FEATURE, LABEL, nulls="skip").withColumn(KEY, F.lit(FEATURE))


def _reading_frequencies(spark: SparkSession, root: str) -> tuple[DataFrame, list]:
    return freqs.frequency_table(_reading_pairs(spark, root), [KEY])


def _reading_fit(spark: SparkSession, root: str, max_rounds: int | None = None) -> GreedyFit:
    return greedy_fit(freqs.class_counts(_reading_pairs(spark, root), [KEY]), [KEY], max_rounds=max_rounds)


def frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows per distinct reading and outcome, as one count array per reading."""
    freq, _ = _reading_frequencies(spark, root)
    return freq.select("value", "counts")


def value_range(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, distinct readings, classes and cut budget of reading."""
    freq, labels = _reading_frequencies(spark, root)
    return freqs.value_range(freq, len(labels))


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct outcome names exactly as stored, indexed from 0 in code-point order."""
    return freqs.label_index(observations(spark, root), "outcome_name")


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """reading_text parsed as a number and grade truncated to an integer class."""
    df = observations(spark, root)
    out = prs.training_pairs(df, "reading_text", "grade", keep=["obs_id"], nulls="keep")
    return out.select("obs_id", F.col("value").alias("x"), F.col("label").alias("y"))


def unpivot_columns(spark: SparkSession, root: str) -> DataFrame:
    """Long (obs_id, feature, value, label) rows for the numeric columns."""
    return prs.unpivot_columns(observations(spark, root), NUMERIC_COLUMNS, LABEL, keep=["obs_id"])


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per numeric column, from mergeable sketches."""
    long = prs.unpivot_columns(observations(spark, root), NUMERIC_COLUMNS, LABEL)
    return long.groupBy("feature").agg(F.approx_count_distinct("value", 0.01).cast("double").alias("n_distinct_est"))


def fit_cut_points(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of reading that best separate the outcomes."""
    fit = _reading_fit(spark, root)
    return fit.cut_points.select("cut_point", "id")


def fit_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Every round of the reading fit: chosen cut, score and whether it was accepted."""
    fit = _reading_fit(spark, root)
    return fit.rounds.select(F.col("round").cast("int"), "cut", "score", "accepted")


def discretize(spark: SparkSession, root: str) -> DataFrame:
    """The whole table with reading replaced by its bin id."""
    table, _ = plans.discretize(observations(spark, root), FEATURE, LABEL)
    return table


def values_in_bin(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct reading with its class counts and the fitted bin holding it."""
    fit = _reading_fit(spark, root)
    freq = freqs.count_arrays(fit.class_counts, [], freqs.class_labels(fit.class_counts))
    return scoring.values_in_bin(freq, boundary_list(fit.cut_points))


def bin_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each outcome in each fitted bin of reading (the quanta matrix)."""
    fit = _reading_fit(spark, root)
    return scoring.bin_class_counts(fit.class_counts, boundary_list(fit.cut_points))


def bin_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rows, largest class count and term of each fitted bin, with the mean term."""
    fit = _reading_fit(spark, root)
    quanta = scoring.bin_class_counts(fit.class_counts, boundary_list(fit.cut_points))
    return scoring.bin_scores(quanta)


def _first_round(spark: SparkSession, root: str):
    freq, labels = _reading_frequencies(spark, root)
    counts = running_class_counts(freq, [KEY], len(labels))
    return counts, scoring.first_round_candidates(counts)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class counts at or below and above every first-round candidate reading."""
    _, cands = _first_round(spark, root)
    return scoring.split_counts(cands)


def candidate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of the two-bin binning each first-round candidate would give."""
    _, cands = _first_round(spark, root)
    return scoring.candidate_scores(cands)


def best_cut(spark: SparkSession, root: str) -> DataFrame:
    """The best first-round cut of reading and whether it is accepted."""
    counts, cands = _first_round(spark, root)
    return scoring.best_cut(counts, [KEY], cands).select("cut", "score", "accepted")


def split_bin(spark: SparkSession, root: str) -> DataFrame:
    """The two bins the best first-round cut makes, rescored."""
    counts, cands = _first_round(spark, root)
    return scoring.split_bin(counts, [KEY], cands).select("bin_id", "lo", "hi", "n_rows", "term")


def best_cut_per_bin(spark: SparkSession, root: str) -> DataFrame:
    """Best candidate inside each bin after the first accepted cut."""
    fit = _reading_fit(spark, root, max_rounds=1)
    return scoring.best_cut_per_bin(fit).select("bin_id", "cut", "score")


def fit_each_column(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of every numeric column against outcome, each on its own rows."""
    fit = plans.fit_columns(observations(spark, root), FIT_COLUMNS, LABEL)
    return fit.cut_points.select("feature", "cut_point", "id")


def fit_many_columns_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of every numeric column against outcome within every source, in one keyed fit."""
    fit = plans.fit_columns(observations(spark, root), FIT_COLUMNS, LABEL, by=["source_id"])
    return fit.cut_points.select("source_id", "feature", "cut_point", "id")


def fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows used, distinct values, classes, bins and final score of each column's fit."""
    fit = plans.fit_columns(observations(spark, root), FIT_COLUMNS, LABEL)
    return fit.summary.select("feature", "n_rows", "n_values", "n_classes", "n_bins", "score")


def discretize_columns(spark: SparkSession, root: str) -> DataFrame:
    """The whole table with every numeric column replaced by its bin id."""
    table, _ = plans.discretize_columns(observations(spark, root), FIT_COLUMNS, LABEL)
    return table


def _single(fit: GreedyFit) -> DataFrame:
    return fit.cut_points.select("cut_point", "id")


def fit_cut_points_nulls_as_zero(spark: SparkSession, root: str) -> DataFrame:
    """Reading boundaries with missing readings as 0.0 and missing outcomes as class 0."""
    return _single(plans.fit_cut_points(observations(spark, root), FEATURE, LABEL, nulls="zero"))


def fit_cut_points_no_min_cut(spark: SparkSession, root: str) -> DataFrame:
    """qty boundaries where the minimum may never be a cut."""
    return _single(plans.fit_cut_points(observations(spark, root), "qty", LABEL, allow_min_cut=False))


def fit_cut_points_grade_label(spark: SparkSession, root: str) -> DataFrame:
    """Reading boundaries against grade truncated to an integer class."""
    return _single(plans.fit_cut_points(observations(spark, root), FEATURE, "grade"))


def fit_cut_points_uncast_label(spark: SparkSession, root: str) -> DataFrame:
    """Reading boundaries against every distinct grade as its own class."""
    return _single(plans.fit_cut_points(observations(spark, root), FEATURE, "grade", cast_label=False))


def fit_cut_points_text_label(spark: SparkSession, root: str) -> DataFrame:
    """Reading boundaries against outcome_name, each stored string a class."""
    return _single(plans.fit_cut_points(observations(spark, root), FEATURE, "outcome_name"))


def fit_cut_points_text_feature(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of reading_text parsed as numbers against outcome."""
    return _single(plans.fit_cut_points(observations(spark, root), "reading_text", LABEL))


def fit_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Separate reading boundaries for every source."""
    fit = plans.fit_cut_points(observations(spark, root), FEATURE, LABEL, by=["source_id"])
    return fit.cut_points.select("source_id", "cut_point", "id")


def discretize_per_source(spark: SparkSession, root: str) -> DataFrame:
    """The whole table with reading replaced by its bin id under its own source's boundaries.

    A reading above its source's largest boundary (possible when that row has
    no outcome and so took no part in the fit) goes to the source's last bin.
    """
    table, _ = plans.discretize_per_group(observations(spark, root), FEATURE, LABEL, ["source_id"], out_of_range="clamp")
    return table


def fit_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Separate reading boundaries for every UTC calendar month of observed_at."""
    df = observations(spark, root)
    df = df.withColumn("month", utc_month(df, "observed_at"))
    fit = plans.fit_cut_points(df, FEATURE, LABEL, by=["month"])
    return fit.cut_points.select("month", "cut_point", "id")


def _stored_sets(spark: SparkSession, root: str, features: list[str] | None = None) -> DataFrame:
    sets = read_table(spark, root, "cut_sets")
    if features is not None:
        sets = sets.where(F.col("feature").isin(features))
    return sets


def _apply_sets(spark: SparkSession, root: str, features: list[str] | None, out_of_range: str) -> DataFrame:
    sets = _stored_sets(spark, root, features)
    names = features or sorted(r.feature for r in sets.select("feature").distinct().collect())
    df = observations(spark, root)
    names = [c for c in names if c in df.columns]
    long = df.select(
        "obs_id", *[F.col(c).cast("double").alias(c) for c in names]
    ).unpivot(["obs_id"], names, "feature", "value")
    return apply_boundary_sets(long, sets, keep=["obs_id"], out_of_range=out_of_range).select("set_id", "obs_id", "bin_id")


def apply_cut_points(spark: SparkSession, root: str) -> DataFrame:
    """Every stored qty boundary set applied to every observation; values above the range fail."""
    return _apply_sets(spark, root, ["qty"], "error")


def apply_cut_points_clamped(spark: SparkSession, root: str) -> DataFrame:
    """Every stored set applied to its column; values above the range go to the last bin."""
    return _apply_sets(spark, root, None, "clamp")


def apply_cut_points_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every stored set applied to its column; values above the range give NULL."""
    return _apply_sets(spark, root, None, "null")


def bin_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each month's readings binned with boundaries fitted only on what was loaded before that month."""
    df = observations(spark, root)
    df = df.select("obs_id", FEATURE, LABEL, utc_month(df, "observed_at").alias("month"), utc_month(df, "loaded_at").alias("load_month"))
    return history.bin_as_known(df, FEATURE, LABEL, "month", "load_month").select("obs_id", "month", "bin_id")


def review_cut_sets(spark: SparkSession, root: str) -> DataFrame:
    """How well every stored boundary set still separates the outcomes, beside a fresh fit of its column."""
    return history.review_boundary_sets(observations(spark, root), _stored_sets(spark, root), LABEL)


# Columns written to delimited text, in this order.
def cross_validate_bins(spark: SparkSession, root: str) -> DataFrame:
    """How well each column's bins tell the classes apart on sources that took no part in the fit; five folds of sources."""
    df = observations(spark, root).withColumn("fold", F.pmod("source_id", F.lit(5)).cast("int"))
    return monitoring.cross_validate(df, FIT_COLUMNS, LABEL, "fold", 5)


def monitor_bin_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each column's spread over its bins has moved, month by month, from the rows observed before April 2026."""
    df = observations(spark, root)
    df = df.withColumn("month", utc_month(df, "observed_at"))
    return monitoring.bin_drift(df, FIT_COLUMNS, LABEL, F.col("month") < "2026-04", "month")


def find_suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose class contradicts nearly all others with the same bins in every column."""
    return monitoring.suspect_labels(observations(spark, root), FIT_COLUMNS, LABEL, "obs_id")


def find_reading_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each source's readings moved from one bin to another: one row for every stay in a bin."""
    df = observations(spark, root)
    rows = df.withColumn("bin_id", monitoring.clamped_bins(df, [FEATURE], LABEL)[FEATURE]).where("bin_id is not null").dropDuplicates(["obs_id"])
    found = monitoring.bin_episodes(rows, "source_id", "observed_at", "obs_id", "bin_id")
    return found.select("source_id", "episode", "bin_id", "started_at", "ended_at", "n_rows")


def mine_class_rules(spark: SparkSession, root: str) -> DataFrame:
    """Short combinations of value ranges that predict an outcome in at least four of five rows; 0 where a column is free."""
    df = observations(spark, root)
    # a column in one bin tells nothing
    cuts = {c: b for c, b in monitoring.fitted_boundaries(df, FIT_COLUMNS, LABEL).items() if len(b) > 2}
    binned = df.select(LABEL, *[bin_id(F.col(c), b, "clamp").alias(c) for c, b in cuts.items()])
    rules = class_rules(binned, list(cuts), LABEL)
    columns = [F.col(c) if c in cuts else F.lit(0).alias(c) for c in FIT_COLUMNS]
    return rules.select(*columns, LABEL, "n_rows", "n_hits", "confidence")


TEXT_COLUMNS = ["obs_id", "source_id", "observed_at", "outcome", "outcome_name", "reading", "qty", "price", "volume", "note"]


def write_cut_points(spark: SparkSession, root: str) -> DataFrame:
    """The reading boundaries written as a text file, read back as numbered lines."""
    fit = _reading_fit(spark, root)
    path = output_path(spark, "cut-points")
    text.write_cut_points(fit.cut_points, path)
    return text.read_cut_point_lines(spark, path)


def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    """The observations written as ';'-delimited files with a header, read back."""
    df = observations(spark, root).select(*TEXT_COLUMNS)
    path = output_path(spark, "observations-text")
    delimited.write_delimited(df, path, ";")
    return delimited.read_written(spark, path, ";", df.schema)


# Reference SQL (DuckDB) stating what some of the jobs above return, over the
# tables registered as views under their names.

KEPT_READINGS_SQL = """
SELECT CASE WHEN reading = 0 THEN 0.0 ELSE reading END AS v, outcome AS y
FROM observations
WHERE reading IS NOT NULL AND NOT isnan(reading) AND outcome IS NOT NULL
"""

FREQUENCY_TABLE_SQL = f"""
WITH p AS ({KEPT_READINGS_SQL}),
labels AS (SELECT DISTINCT y FROM p),
vals AS (SELECT DISTINCT v FROM p),
g AS (SELECT v, y, count(*) AS n FROM p GROUP BY v, y)
SELECT vals.v AS value, list(coalesce(g.n, 0) ORDER BY labels.y) AS counts
FROM vals CROSS JOIN labels LEFT JOIN g ON g.v = vals.v AND g.y = labels.y
GROUP BY vals.v
"""

VALUE_RANGE_SQL = f"""
WITH p AS ({KEPT_READINGS_SQL})
SELECT min(v) AS min_value, max(v) AS max_value, count(DISTINCT v) AS n_values,
       CAST(count(DISTINCT y) AS INTEGER) AS n_classes, greatest(count(DISTINCT v) - 2, 0) AS max_cuts
FROM p
"""

LABEL_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT outcome_name AS label FROM observations WHERE outcome_name IS NOT NULL)
"""

TRAINING_PAIRS_SQL = """
SELECT obs_id,
       CASE WHEN regexp_full_match(trim(reading_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(reading_text) AS DOUBLE) END + 0.0 AS x,
       CAST(trunc(grade) AS INTEGER) AS y
FROM observations
"""

UNPIVOT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT obs_id, '{c}' AS feature, CASE WHEN CAST({c} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS value,
       outcome AS label FROM observations WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"""
    for c in NUMERIC_COLUMNS
)


def _apply_sets_sql(features: list[str] | None, above: str) -> str:
    """Every stored set of a feature applied to that column of every row; ``above`` is the id past the range."""
    names = features or ["duration_ms", "grade", "price", "qty", "reading", "volume"]
    rows = " UNION ALL ".join(
        f"SELECT obs_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM observations" for c in names
    )
    return f"""
WITH r AS ({rows}),
s AS (SELECT set_id, feature, max(id) AS last_id, max(cut_point) AS top FROM cut_sets GROUP BY set_id, feature)
SELECT s.set_id, r.obs_id,
       CASE WHEN r.value IS NULL OR isnan(r.value) THEN NULL
            WHEN r.value > s.top THEN {above}
            ELSE CAST(1 + (SELECT count(*) FROM cut_sets c
                           WHERE c.set_id = s.set_id AND c.id >= 1 AND c.cut_point < r.value) AS INTEGER)
       END AS bin_id
FROM r JOIN s ON r.feature = s.feature
"""


APPLY_CUT_POINTS_SQL = _apply_sets_sql(["qty"], "NULL")
APPLY_CUT_POINTS_CLAMPED_SQL = _apply_sets_sql(None, "CAST(s.last_id AS INTEGER)")
APPLY_CUT_POINTS_TO_NULL_SQL = _apply_sets_sql(None, "CAST(NULL AS INTEGER)")

# The fits below as reference SQL; rounds reach the largest class count minus one.

_CLEAN_READING = "CASE WHEN isnan(reading) THEN NULL WHEN reading = 0 THEN 0.0 ELSE reading END"
_PARSED_TEXT = (
    "CASE WHEN regexp_full_match(trim(reading_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(reading_text) AS DOUBLE) + 0.0 END"
)

FIT_CUT_POINTS_SQL = single_fit_sql(KEPT_READINGS_SQL, 3)

FIT_CUT_POINTS_NULLS_AS_ZERO_SQL = single_fit_sql(
    f"SELECT coalesce({_CLEAN_READING}, 0.0) AS v, coalesce(outcome, 0) AS y FROM observations", 3
)

FIT_CUT_POINTS_NO_MIN_CUT_SQL = single_fit_sql(
    "SELECT CAST(qty AS DOUBLE) AS v, outcome AS y FROM observations WHERE qty IS NOT NULL AND outcome IS NOT NULL",
    3,
    allow_min_cut=False,
)

FIT_CUT_POINTS_GRADE_LABEL_SQL = single_fit_sql(
    f"SELECT {_CLEAN_READING} AS v, CAST(trunc(grade) AS INTEGER) AS y FROM observations "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND grade IS NOT NULL AND NOT isnan(grade)",
    6,
)

FIT_CUT_POINTS_UNCAST_LABEL_SQL = single_fit_sql(
    f"SELECT {_CLEAN_READING} AS v, grade + 0.0 AS y FROM observations "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND grade IS NOT NULL AND NOT isnan(grade)",
    60,
)

FIT_CUT_POINTS_TEXT_LABEL_SQL = single_fit_sql(
    f"SELECT {_CLEAN_READING} AS v, outcome_name AS y FROM observations "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND outcome_name IS NOT NULL",
    30,
)

FIT_CUT_POINTS_TEXT_FEATURE_SQL = single_fit_sql(
    f"SELECT {_PARSED_TEXT} AS v, outcome AS y FROM observations WHERE {_PARSED_TEXT} IS NOT NULL AND outcome IS NOT NULL",
    3,
)

FIT_PER_SOURCE_SQL = grouped_fit_sql(
    f"SELECT source_id AS g, {_CLEAN_READING} AS v, outcome AS y FROM observations "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND outcome IS NOT NULL",
    3,
    "source_id",
)

DISCRETIZE_PER_SOURCE_SQL = f"""
WITH cuts AS ({FIT_PER_SOURCE_SQL}),
last AS (SELECT source_id, max(id) AS last_id FROM cuts GROUP BY source_id)
SELECT obs_id, o.source_id, observed_at, loaded_at, outcome, outcome_name, grade,
       CASE WHEN reading IS NULL OR isnan(reading) OR last.last_id IS NULL THEN NULL
            ELSE CAST(least(last.last_id, 1 + (SELECT count(*) FROM cuts c
                 WHERE c.source_id IS NOT DISTINCT FROM o.source_id AND c.id >= 1 AND c.cut_point < o.reading)) AS INTEGER)
       END AS reading,
       reading_text, qty, duration_ms, price, volume, flag, calib, site, tags, note
FROM observations o LEFT JOIN last ON last.source_id IS NOT DISTINCT FROM o.source_id
"""

FIT_PER_MONTH_SQL = grouped_fit_sql(
    f"SELECT strftime(observed_at, '%Y-%m') AS g, {_CLEAN_READING} AS v, outcome AS y FROM observations "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND outcome IS NOT NULL",
    3,
    "month",
)

FIT_EACH_COLUMN_SQL = grouped_fit_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS g, CASE WHEN CAST({c} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS v, outcome AS y "
        f"FROM observations WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND outcome IS NOT NULL"
        for c in FIT_COLUMNS
    ),
    3,
    "feature",
)

# The fit SQL keys groups by one value, so (source, column) is joined into
# one text key and split again afterwards.
FIT_MANY_COLUMNS_PER_SOURCE_SQL = f"""
SELECT CAST(NULLIF(split_part(g, '|', 1), '') AS BIGINT) AS source_id, split_part(g, '|', 2) AS feature, cut_point, id
FROM ({greedy_fit_sql(
    "SELECT g, v, y, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT coalesce(CAST(source_id AS VARCHAR), '') || '|{c}' AS g, "
        f"CASE WHEN CAST({c} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS v, outcome AS y "
        f"FROM observations WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND outcome IS NOT NULL"
        for c in FIT_COLUMNS
    )
    + ") GROUP BY g, v, y",
    3,
)})
"""

_CLEAN_COLUMNS = {c: f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END" for c in FIT_COLUMNS}


def _clamped_sql(cuts: str, feature: str, value: str, where: str = "true") -> str:
    """The smallest id from 1 whose boundary reaches the value, or the last id."""
    kept = f"c.feature = {feature} AND {where}"
    return f"""CASE WHEN {value} IS NULL THEN NULL ELSE coalesce(
        (SELECT min(c.id) FROM {cuts} c WHERE {kept} AND c.id >= 1 AND c.cut_point >= {value}), (SELECT max(c.id) FROM {cuts} c WHERE {kept})) END"""


FIND_READING_EPISODES_SQL = f"""
WITH cuts AS (SELECT 'reading' AS feature, * FROM ({FIT_CUT_POINTS_SQL})),
r AS (SELECT DISTINCT source_id, obs_id, observed_at, {_CLEAN_COLUMNS["reading"]} AS v FROM observations),
b AS (SELECT source_id, obs_id, observed_at, {_clamped_sql("cuts", "'reading'", "r.v")} AS bin_id FROM r WHERE v IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(bin_id) OVER w = bin_id THEN 0 ELSE 1 END AS opens FROM b WINDOW w AS (PARTITION BY source_id ORDER BY observed_at, obs_id)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY source_id ORDER BY observed_at, obs_id) AS episode FROM m)
SELECT source_id, CAST(episode AS BIGINT), CAST(any_value(bin_id) AS INTEGER), min(observed_at), max(observed_at), count(*)
FROM e GROUP BY source_id, episode
"""

FIND_SUSPECT_LABELS_SQL = f"""
WITH cuts AS MATERIALIZED ({FIT_EACH_COLUMN_SQL}),
r AS (SELECT DISTINCT ON (obs_id) obs_id, outcome, {", ".join(f"{v} AS {c}" for c, v in _CLEAN_COLUMNS.items())} FROM observations WHERE outcome IS NOT NULL),
b AS (SELECT obs_id, outcome, concat_ws('|', {", ".join(f"coalesce({_clamped_sql('cuts', repr(c), f'r.{c}')}, 0)" for c in FIT_COLUMNS)}) AS cell FROM r),
n AS (SELECT cell, outcome, count(*) AS n_same FROM b GROUP BY cell, outcome),
t AS (SELECT *, CAST(sum(n_same) OVER (PARTITION BY cell) AS BIGINT) AS n_cell,
      first_value(outcome) OVER (PARTITION BY cell ORDER BY n_same DESC, outcome) AS expected FROM n)
SELECT obs_id, outcome, expected, n_cell, n_same FROM b JOIN t USING (cell, outcome) WHERE n_same * 20 < n_cell
"""

_FIRST_ROUND_SQL = f"""
WITH p AS ({KEPT_READINGS_SQL}),
labels AS (SELECT DISTINCT y FROM p),
vals AS (SELECT DISTINCT v FROM p),
g AS (SELECT v, y, count(*) AS n FROM p GROUP BY v, y),
cum AS (
  SELECT vals.v, labels.y, sum(coalesce(g.n, 0)) OVER (PARTITION BY labels.y ORDER BY vals.v) AS c
  FROM vals CROSS JOIN labels LEFT JOIN g ON g.v = vals.v AND g.y = labels.y
),
tot AS (SELECT y, count(*) AS n FROM p GROUP BY y),
sides AS (
  SELECT cum.v, cum.y, CAST(cum.c AS BIGINT) AS l, CAST(tot.n - cum.c AS BIGINT) AS r
  FROM cum JOIN tot USING (y) WHERE cum.v < (SELECT max(v) FROM p)
)
"""

SPLIT_COUNTS_SQL = _FIRST_ROUND_SQL + """
SELECT v AS value, list(l ORDER BY y) AS "left", list(r ORDER BY y) AS "right" FROM sides GROUP BY v
"""

CANDIDATE_SCORES_SQL = _FIRST_ROUND_SQL + """
SELECT v AS value,
       (CAST(max(l) AS DOUBLE) * max(l) / sum(l) + CAST(max(r) AS DOUBLE) * max(r) / sum(r)) / 2 AS score
FROM sides GROUP BY v
"""

VALUES_IN_BIN_SQL = f"""
WITH cuts AS ({FIT_CUT_POINTS_SQL}), f AS ({FREQUENCY_TABLE_SQL})
SELECT CAST(1 + (SELECT count(*) FROM cuts WHERE id >= 1 AND cut_point < f.value) AS INTEGER) AS bin_id, f.value, f.counts
FROM f
"""

BIN_CLASS_COUNTS_SQL = f"""
WITH cuts AS ({FIT_CUT_POINTS_SQL}),
p AS ({KEPT_READINGS_SQL}),
tagged AS (SELECT CAST(1 + (SELECT count(*) FROM cuts WHERE id >= 1 AND cut_point < p.v) AS INTEGER) AS bin_id, y FROM p),
bins AS (SELECT id AS bin_id FROM cuts WHERE id >= 1),
labels AS (SELECT DISTINCT y FROM p)
SELECT bins.bin_id, labels.y AS label, count(tagged.y) AS n
FROM bins CROSS JOIN labels LEFT JOIN tagged ON tagged.bin_id = bins.bin_id AND tagged.y = labels.y
GROUP BY bins.bin_id, labels.y
"""

DISCRETIZE_SQL = f"""
WITH cuts AS ({FIT_CUT_POINTS_SQL})
SELECT obs_id, source_id, observed_at, loaded_at, outcome, outcome_name, grade,
       CASE WHEN reading IS NULL OR isnan(reading) THEN NULL
            ELSE CAST(1 + (SELECT count(*) FROM cuts WHERE id >= 1 AND cut_point < reading) AS INTEGER) END AS reading,
       reading_text, qty, duration_ms, price, volume, flag, calib, site, tags, note
FROM observations
"""

STREAM_FREQUENCY_TABLE_SQL = f"SELECT v AS value, y AS label, count(*) AS n FROM ({KEPT_READINGS_SQL}) GROUP BY v, y"

BEST_CUT_SQL = f"""
WITH s AS ({CANDIDATE_SCORES_SQL}), r AS ({VALUE_RANGE_SQL})
SELECT value AS cut, score, (round(score, 9) > 0 AND r.n_classes >= 2 AND r.n_values > 2) AS accepted
FROM s CROSS JOIN r
ORDER BY round(score, 9) DESC, value ASC LIMIT 1
"""

SPLIT_BIN_SQL = _FIRST_ROUND_SQL + f"""
, scored AS (
  SELECT v, (CAST(max(l) AS DOUBLE) * max(l) / sum(l) + CAST(max(r) AS DOUBLE) * max(r) / sum(r)) / 2 AS score,
         CAST(sum(l) AS BIGINT) AS nl, CAST(sum(r) AS BIGINT) AS nr,
         CAST(max(l) AS DOUBLE) * max(l) / sum(l) AS tl, CAST(max(r) AS DOUBLE) * max(r) / sum(r) AS tr
  FROM sides GROUP BY v
),
top AS (SELECT * FROM scored ORDER BY round(score, 9) DESC, v ASC LIMIT 1),
rng AS (SELECT min(v) AS lo, max(v) AS hi FROM ({KEPT_READINGS_SQL}))
SELECT 1 AS bin_id, rng.lo, top.v AS hi, top.nl AS n_rows, top.tl AS term FROM top CROSS JOIN rng
UNION ALL
SELECT 2 AS bin_id, top.v AS lo, rng.hi, top.nr AS n_rows, top.tr AS term FROM top CROSS JOIN rng
"""

DISCRETIZE_COLUMNS_SQL = f"""
WITH cuts AS ({FIT_EACH_COLUMN_SQL})
SELECT obs_id, source_id, observed_at, loaded_at, outcome, outcome_name, grade,
""" + ",\n".join(
    f"""CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST(1 + (SELECT count(*) FROM cuts
         WHERE feature = '{c}' AND id >= 1 AND cut_point < CAST({c} AS DOUBLE)) AS INTEGER) END AS {c}"""
    if c == "reading"
    else "reading_text"
    if c == "reading_text"
    else f"""CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST(1 + (SELECT count(*) FROM cuts
         WHERE feature = '{c}' AND id >= 1 AND cut_point < CAST({c} AS DOUBLE)) AS INTEGER) END AS {c}"""
    for c in ["reading", "reading_text", "qty", "duration_ms", "price", "volume", "flag", "calib"]
) + """,
       site, tags, note
FROM observations
"""

WRITE_DELIMITED_SQL = f"SELECT {', '.join(TEXT_COLUMNS)} FROM observations"

# The boundary lines; the JVM prints infinities as Infinity, and the values
# of this fit print the same in both engines.
WRITE_CUT_POINTS_SQL = f"""
SELECT CAST(id + 1 AS INTEGER) AS line_no,
       'cutPoint ' || CASE WHEN cut_point = 'infinity'::DOUBLE THEN 'Infinity'
                           WHEN cut_point = '-infinity'::DOUBLE THEN '-Infinity'
                           ELSE CAST(cut_point AS VARCHAR) END || ', ID = ' || CAST(id AS VARCHAR) AS line
FROM ({FIT_CUT_POINTS_SQL})
"""

FIT_SUMMARY_SQL = fit_summary_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS g, CASE WHEN CAST({c} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS v, outcome AS y "
        f"FROM observations WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND outcome IS NOT NULL"
        for c in FIT_COLUMNS
    ),
    3,
    "feature",
)

# Every row that was loaded before a month, once for that month.
_KNOWN_FIT_SQL = grouped_fit_sql(
    f"SELECT m.month AS g, {_CLEAN_READING} AS v, outcome AS y FROM observations "
    "JOIN (SELECT DISTINCT strftime(observed_at, '%Y-%m') AS month FROM observations) m ON strftime(loaded_at, '%Y-%m') < m.month "
    f"WHERE {_CLEAN_READING} IS NOT NULL AND outcome IS NOT NULL",
    3,
    "month",
)

BIN_POINT_IN_TIME_SQL = f"""
WITH cuts AS MATERIALIZED ({_KNOWN_FIT_SQL}),
last AS (SELECT month, max(id) AS last_id FROM cuts GROUP BY month),
o AS (SELECT obs_id, strftime(observed_at, '%Y-%m') AS month, reading FROM observations)
SELECT obs_id, o.month, CASE WHEN reading IS NULL OR isnan(reading) OR last_id IS NULL THEN NULL
       ELSE CAST(least(last_id, 1 + (SELECT count(*) FROM cuts c WHERE c.month = o.month AND c.id >= 1 AND c.cut_point < o.reading)) AS INTEGER) END AS bin_id
FROM o LEFT JOIN last USING (month)
"""

# The columns that have stored boundary sets.
_REVIEWED_COLUMNS = [*NUMERIC_COLUMNS, "grade"]

REVIEW_CUT_SETS_SQL = f"""
WITH fresh AS MATERIALIZED ({fit_summary_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS g, CAST({c} AS DOUBLE) + 0.0 AS v, outcome AS y FROM observations "
        f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND outcome IS NOT NULL"
        for c in _REVIEWED_COLUMNS
    ),
    3,
    "feature",
)}),
long AS (UNPIVOT (SELECT outcome, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _REVIEWED_COLUMNS)} FROM observations) ON {", ".join(_REVIEWED_COLUMNS)} INTO NAME feature VALUE v),
bounds AS (SELECT set_id, feature, min(cut_point) AS low, max(cut_point) AS high, max(id) AS last_id FROM cut_sets GROUP BY ALL),
tagged AS (
  SELECT b.set_id, outcome, v < low OR v > high AS outside,
         least(last_id, 1 + (SELECT count(*) FROM cut_sets c WHERE c.set_id = b.set_id AND c.id >= 1 AND c.cut_point < long.v)) AS bin
  FROM long JOIN bounds b USING (feature) WHERE outcome IS NOT NULL AND NOT isnan(v)
),
per_class AS (SELECT set_id, bin, outcome, count(*) AS n, count(*) FILTER (outside) AS n_outside FROM tagged GROUP BY ALL),
per_bin AS (SELECT set_id, bin, sum(n) AS n, sum(n_outside) AS n_outside, CAST(max(n) AS DOUBLE) * max(n) / sum(n) AS term FROM per_class GROUP BY ALL),
per_set AS (SELECT set_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n_outside) AS BIGINT) AS n_outside, list_sum(list(term ORDER BY bin)) / count(*) AS score FROM per_bin GROUP BY set_id)
SELECT set_id, feature, p.n_rows, n_outside, p.score, fresh.score AS fresh_score, round(fresh.score, 9) > round(p.score, 9) AS replace
FROM bounds JOIN per_set p USING (set_id) JOIN fresh USING (feature)
"""
