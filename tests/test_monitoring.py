"""Bins at work, compared with plain Python over small tables made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations, product

from pyspark.sql import functions as F

from classbins.jobs.customers import segment_customers
from classbins.operators import fit
from classbins.operators.rules import class_rules
from classbins.plans import monitoring
from classbins.plans.monitoring import bin_drift, bin_episodes, cross_validate, suspect_labels
from tests.bruteforce import brute_fit

COLUMNS = ["x", "z"]


def binned(value, cuts):
    if value is None or math.isnan(value) or not cuts:
        return None
    return next((i for i, c in enumerate(cuts) if i and c >= value), len(cuts) - 1)


def made_up(seed, n=160):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = rng.choice([0, 1, 1, 2, None])
        x = rng.choice([None, math.nan, float(rng.randrange(9) + 3 * (y or 0))] + [float(rng.randrange(6) + 4 * (y or 0))] * 6)
        rows.append((i, rng.randrange(3), x, float(rng.randrange(4)), y))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, part int, x double, z double, y int")


def commonest(labels):
    return min((-n, y) for y, n in Counter(labels).items())[1]


def test_cross_validation_matches_brute_force(spark):
    rows, expected = made_up(1), []
    for fold, (at, column) in product(range(3), enumerate(COLUMNS, 2)):
        used = [(r[1], r[at], r[4]) for r in rows if r[4] is not None and r[at] is not None and not math.isnan(r[at])]
        train, test = [u for u in used if u[0] != fold], [u for u in used if u[0] == fold]
        cuts = brute_fit([u[1] for u in train], [u[2] for u in train])
        guess = {b: commonest([u[2] for u in train if binned(u[1], cuts) == b]) for b in {binned(u[1], cuts) for u in train}}
        top = commonest([u[2] for u in train])
        hits = sum(guess.get(binned(u[1], cuts)) == u[2] for u in test)
        expected.append((fold, column, len(train), len(test), hits / len(test), sum(u[2] == top for u in test) / len(test)))
    got = cross_validate(table(spark, rows), COLUMNS, "y", "part", 3).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_more_rows_make_more_slices_not_larger_ones(spark, monkeypatch):
    df = table(spark, made_up(3))
    usual = sorted(map(tuple, cross_validate(df, COLUMNS, "y", "part", 3).collect()))
    given = []
    monkeypatch.setattr(fit, "SLICE_ROWS", 10)
    monkeypatch.setattr(monitoring, "greedy_fit", lambda *args, n_partitions: given.append(n_partitions) or fit.greedy_fit(*args, n_partitions=n_partitions))
    assert sorted(map(tuple, cross_validate(df, COLUMNS, "y", "part", 3).collect())) == usual
    assert given[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_drift_matches_its_formula(spark):
    rows, expected = made_up(2), {}
    base = [r for r in rows if r[1] == 0]
    for at, column in enumerate(COLUMNS, 2):
        cuts = brute_fit([r[at] for r in base], [r[4] for r in base])
        for part in (1, 2):
            now = [r for r in rows if r[1] == part]
            p, q = (Counter(binned(r[at], cuts) for r in some) for some in (now, base))
            shares = [(max(p[b] / len(now), 1e-4), max(q[b] / len(base), 1e-4)) for b in p | q]
            expected[column, part] = (len(now), sum((a - b) * math.log(a / b) for a, b in shares))
    got = {(r.feature, r.part): (r.n_rows, r.drift) for r in bin_drift(table(spark, rows), COLUMNS, "y", F.col("part") == 0, "part").collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and math.isclose(got[k][1], expected[k][1], abs_tol=1e-12) for k in got)
    nothing = bin_drift(table(spark, [r for r in rows if r[1]]), COLUMNS, "y", F.col("part") == 0, "part").collect()
    assert len(nothing) == 4 and all(r.drift is None for r in nothing)


def test_suspect_labels_stand_alone_among_equals(spark):
    rows = [(i, 0, 1.0 + i % 3, 0.0, 0) for i in range(30)] + [(100 + i, 0, 8.0 + i % 3, 0.0, 1) for i in range(30)] + [(200, 0, 2.0, 0.0, 1)] * 2
    assert [tuple(r) for r in suspect_labels(table(spark, rows), COLUMNS, "y", "id").collect()] == [(200, 1, 0, 31, 1)]


def test_episodes_do_not_depend_on_how_rows_are_dealt(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 else rng.randrange(4), i // 2, i, rng.choice([1, 1, 1, 2])) for i in range(400)]
    expected = []
    for group in range(4):
        for _, at, _, b in sorted(r for r in rows if r[0] == group):
            if expected and expected[-1][0] == group and expected[-1][2] == b:
                expected[-1][4:] = [at, expected[-1][5] + 1]
            else:
                number = expected[-1][1] + 1 if expected and expected[-1][0] == group else 1
                expected.append([group, number, b, at, at, 1])
    rng.shuffle(rows)
    found = bin_episodes(spark.createDataFrame(rows, "g int, t long, id long, b int").repartition(5), "g", "t", "id", "b")
    assert sorted(map(list, found.collect())) == expected


def test_rules_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(600):
        a, b, c = rng.choice([1, 2, 3, None]), rng.choice([1, 2]), rng.choice([1, 2, 3])
        rows.append((a, b, c, int(a == 1 or (b == 2 and c == 3)) if rng.random() < 0.93 else rng.choice([0, 1, None])))
    used = [r for r in rows if r[3] is not None]

    def counted(rule, label):
        met = [r for r in used if all(w in (0, v) for w, v in zip(rule, r))]
        return len(met), sum(r[3] == label for r in met)

    expected = []
    for rule, label in product(product(range(4), range(3), range(4)), (0, 1)):
        n, hits = counted(rule, label)
        held = [i for i in range(3) if rule[i]]
        if not held or n * 100 < len(used) or hits * 5 < n * 4:
            continue
        parts = [counted([rule[i] if i in some else 0 for i in range(3)], label) for k in range(1, len(held)) for some in combinations(held, k)]
        if all(h * n < hits * m for m, h in parts):
            expected.append((*rule, label, n, hits, hits / n))
    got = class_rules(spark.createDataFrame(rows, "a int, b int, c int, y int"), ["a", "b", "c"], "y").collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)
    assert class_rules(spark.createDataFrame([], "a int, y int"), ["a"], "y").collect() == []


def test_customer_segments_match_brute_force(spark, scratch):
    rng = random.Random(5)
    orders = [(i, rng.choice([None, *range(25)]), rng.choice([None, math.nan, 10.25, 99.5]), datetime(1998 + rng.randrange(4), rng.randrange(1, 13), 3)) for i in range(300)]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp").write.parquet(f"{scratch}/orders.parquet")
    customers = []
    for key in range(25):
        own = [o for o in orders if o[1] == key]
        past = [o for o in own if o[3].year < 2000]
        if past:
            spend = sum(o[2] for o in past if o[2] is not None and not math.isnan(o[2]))
            customers.append((key, (datetime(2000, 1, 1) - max(o[3] for o in past)).days, len(past), spend, len(own) - len(past)))
    cuts = [brute_fit([c[i] for c in customers], [c[4] for c in customers]) for i in (1, 2, 3)]
    expected = [(*c, *[binned(float(c[i]), cuts[i - 1]) for i in (1, 2, 3)]) for c in customers]
    assert sorted(map(tuple, segment_customers(spark, scratch).collect())) == expected
