"""The greedy fit written as DuckDB SQL, used as reference SQL for the fit jobs.

``greedy_fit_sql`` unrolls the rounds as materialized CTEs. Each round
rebuilds the bins from the cuts so far, scores every candidate from running
class counts, takes the best per group (rounded score, then smallest value)
and appends it only if the group is still running, its budget allows another
cut and the rounded score rises. Extra rounds change nothing, so ``rounds``
only has to reach the largest class count minus one.
"""

from __future__ import annotations


def greedy_fit_sql(freq_sql: str, rounds: int, *, allow_min_cut: bool = True, classes_sql: str | None = None) -> str:
    """SQL returning ``(g, cut_point, id)`` for the counts ``(g, v, y, n)`` of ``freq_sql``.

    ``classes_sql`` may give ``(g, k)``; otherwise ``k`` is the number of
    classes with rows in the group.
    """
    classes = classes_sql or "SELECT g, count(DISTINCT y) AS k FROM freq WHERE n > 0 GROUP BY g"
    min_rule = "" if allow_min_cut else "AND vals.v <> grp.vmin"
    parts = [
        f"freq AS MATERIALIZED (SELECT g, v, y, CAST(sum(n) AS BIGINT) AS n FROM ({freq_sql}) GROUP BY g, v, y)",
        "vals AS MATERIALIZED (SELECT g, v FROM freq GROUP BY g, v HAVING sum(n) > 0)",
        f"cls AS MATERIALIZED ({classes})",
        "grp AS MATERIALIZED (SELECT vals.g, count(*) AS d, min(v) AS vmin, max(v) AS vmax, any_value(cls.k) AS k "
        "FROM vals JOIN cls USING (g) GROUP BY vals.g)",
        "labels AS MATERIALIZED (SELECT DISTINCT g, y FROM freq)",
        "cum AS MATERIALIZED (SELECT vals.g, vals.v, labels.y, "
        "sum(coalesce(freq.n, 0)) OVER (PARTITION BY vals.g, labels.y ORDER BY vals.v) AS c "
        "FROM vals JOIN labels ON labels.g = vals.g "
        "LEFT JOIN freq ON freq.g = vals.g AND freq.v = vals.v AND freq.y = labels.y)",
        "cuts0 AS MATERIALIZED (SELECT g, vmin AS cut FROM grp WHERE false)",
        "state0 AS MATERIALIZED (SELECT g, CAST(0.0 AS DOUBLE) AS score, 0 AS ncuts, true AS alive FROM grp)",
    ]
    for r in range(1, rounds + 1):
        p = r - 1
        parts += [
            f"run{r} AS MATERIALIZED (SELECT s.g FROM state{p} s JOIN grp USING (g) "
            f"WHERE s.alive AND s.ncuts + 1 < grp.k AND s.ncuts < grp.d - 2)",
            f"bins{r} AS MATERIALIZED (SELECT g, hi, lag(hi) OVER (PARTITION BY g ORDER BY hi) AS lo FROM "
            f"(SELECT g, cut AS hi FROM cuts{p} UNION ALL SELECT g, vmax FROM grp) WHERE g IN (SELECT g FROM run{r}))",
            f"bt{r} AS MATERIALIZED (SELECT b.g, b.hi, CAST(max(ch.c - coalesce(cl.c, 0)) AS DOUBLE) * max(ch.c - coalesce(cl.c, 0)) "
            f"/ sum(ch.c - coalesce(cl.c, 0)) AS term FROM bins{r} b JOIN cum ch ON ch.g = b.g AND ch.v = b.hi "
            f"LEFT JOIN cum cl ON cl.g = b.g AND cl.v = b.lo AND cl.y = ch.y GROUP BY b.g, b.hi)",
            f"tot{r} AS MATERIALIZED (SELECT g, sum(term) AS s, count(*) AS nb FROM bt{r} GROUP BY g)",
            f"cand{r} AS MATERIALIZED (SELECT vals.g, vals.v, b.lo, b.hi FROM vals JOIN bins{r} b ON b.g = vals.g "
            f"AND (b.lo IS NULL OR vals.v > b.lo) AND vals.v < b.hi JOIN grp ON grp.g = vals.g WHERE true {min_rule})",
            f"cs{r} AS MATERIALIZED (SELECT c.g, c.v, c.hi, "
            f"CAST(max(cv.c - coalesce(cl.c, 0)) AS DOUBLE) * max(cv.c - coalesce(cl.c, 0)) / sum(cv.c - coalesce(cl.c, 0)) "
            f"+ CAST(max(ch.c - cv.c) AS DOUBLE) * max(ch.c - cv.c) / sum(ch.c - cv.c) AS lr "
            f"FROM cand{r} c JOIN cum cv ON cv.g = c.g AND cv.v = c.v "
            f"JOIN cum ch ON ch.g = c.g AND ch.v = c.hi AND ch.y = cv.y "
            f"LEFT JOIN cum cl ON cl.g = c.g AND cl.v = c.lo AND cl.y = cv.y GROUP BY c.g, c.v, c.hi)",
            f"best{r} AS MATERIALIZED (SELECT g, v, score FROM (SELECT cs.g, cs.v, (cs.lr + (t.s - bt.term)) / (t.nb + 1) AS score, "
            f"row_number() OVER (PARTITION BY cs.g ORDER BY round((cs.lr + (t.s - bt.term)) / (t.nb + 1), 9) DESC, cs.v ASC) AS rn "
            f"FROM cs{r} cs JOIN tot{r} t ON t.g = cs.g JOIN bt{r} bt ON bt.g = cs.g AND bt.hi = cs.hi) WHERE rn = 1)",
            f"acc{r} AS MATERIALIZED (SELECT s.g, b.v, b.score, "
            f"(b.v IS NOT NULL AND round(b.score, 9) > round(s.score, 9)) AS ok "
            f"FROM state{p} s JOIN run{r} USING (g) LEFT JOIN best{r} b ON b.g = s.g)",
            f"state{r} AS MATERIALIZED (SELECT s.g, CASE WHEN a.ok THEN a.score ELSE s.score END AS score, "
            f"s.ncuts + CASE WHEN a.ok THEN 1 ELSE 0 END AS ncuts, coalesce(a.ok, false) AS alive "
            f"FROM state{p} s LEFT JOIN acc{r} a ON a.g = s.g)",
            f"cuts{r} AS MATERIALIZED (SELECT g, cut FROM cuts{p} UNION ALL SELECT g, v FROM acc{r} WHERE ok)",
        ]
    final = (
        f"SELECT g, cut_point, CAST(row_number() OVER (PARTITION BY g ORDER BY cut_point) - 1 AS INTEGER) AS id "
        f"FROM (SELECT g, vmin AS cut_point FROM grp UNION ALL SELECT g, vmax FROM grp "
        f"UNION ALL SELECT g, cut FROM cuts{rounds})"
    )
    return "WITH " + ",\n".join(parts) + "\n" + final


def single_fit_sql(pairs_sql: str, rounds: int, **options) -> str:
    """``(cut_point, id)`` for one feature given cleaned ``(v, y)`` rows."""
    freq = f"SELECT 0 AS g, v, y, count(*) AS n FROM ({pairs_sql}) GROUP BY v, y"
    return f"SELECT cut_point, id FROM ({greedy_fit_sql(freq, rounds, **options)})"


def grouped_fit_sql(rows_sql: str, rounds: int, key: str, **options) -> str:
    """``(key, cut_point, id)`` for cleaned ``(g, v, y)`` rows fitted per group."""
    freq = f"SELECT g, v, y, count(*) AS n FROM ({rows_sql}) GROUP BY g, v, y"
    return f"SELECT g AS {key}, cut_point, id FROM ({greedy_fit_sql(freq, rounds, **options)})"


def fit_summary_sql(rows_sql: str, rounds: int, key: str) -> str:
    """Per group of cleaned ``(g, v, y)`` rows: rows, values, classes, bins and the final mean term."""
    cuts = f"SELECT g, cut_point, id FROM ({greedy_fit_sql(f'SELECT g, v, y, count(*) AS n FROM ({rows_sql}) GROUP BY g, v, y', rounds)})"
    return f"""
WITH r AS ({rows_sql}),
cuts AS ({cuts}),
bins AS (SELECT g, id AS bin_id, lag(cut_point) OVER (PARTITION BY g ORDER BY id) AS lo, cut_point AS hi FROM cuts),
tagged AS (
  SELECT r.g, r.y, (SELECT min(b.bin_id) FROM bins b WHERE b.g = r.g AND b.bin_id >= 1 AND r.v <= b.hi) AS bin_id FROM r
),
per_class AS (SELECT g, bin_id, y, count(*) AS n FROM tagged GROUP BY g, bin_id, y),
per_bin AS (SELECT g, bin_id, CAST(max(n) AS DOUBLE) * max(n) / sum(n) AS term FROM per_class GROUP BY g, bin_id),
fitted AS (SELECT g, count(*) AS n_bins, list_sum(list(term ORDER BY bin_id)) AS terms FROM per_bin GROUP BY g),
info AS (SELECT g, count(*) AS n_rows, count(DISTINCT v) AS n_values, CAST(count(DISTINCT y) AS INTEGER) AS n_classes FROM r GROUP BY g),
nb AS (SELECT g, CAST(count(*) AS INTEGER) AS n_bins FROM bins WHERE bin_id >= 1 GROUP BY g)
SELECT info.g AS {key}, info.n_rows, info.n_values, info.n_classes, nb.n_bins,
       CASE WHEN nb.n_bins = 1 THEN 0.0 ELSE fitted.terms / nb.n_bins END AS score
FROM info JOIN nb USING (g) JOIN fitted USING (g)
"""
