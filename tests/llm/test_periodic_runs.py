"""Periodic runs against a search of every stretch and period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from classbins.llm.periodic_runs import collapse_repetitions, run_digests, runs_of


def every_run(words: list, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(shortest, repeats * period):
                    runs.setdefault((start, i + period - start), period)  # periods rise, so the smallest stays
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive(rnd: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rnd.randint(1, 5)):
        phrase = [rnd.randint(0, 2) for _ in range(rnd.randint(1, 20))]
        words += phrase * rnd.randint(1, 9) + phrase[: rnd.randint(0, len(phrase))]
    return words


def test_runs_equal_a_search_of_every_period():
    rnd = random.Random(5)
    for case in range(400):
        words = repetitive(rnd)
        for shortest, repeats in ((24, 3), (7, 3), (2, 4)):
            found = [tuple(r) for r in runs_of(np.array(words, np.int64), shortest, repeats).tolist()]
            assert found == every_run(words, shortest, repeats), (case, words, shortest, repeats)


def test_texts_collapse_and_digests_follow(spark):
    rnd = random.Random(9)
    texts = ["\t".join(f"w{w}é" for w in repetitive(rnd)) + rnd.choice(["", "\n", "  "]) for _ in range(60)]
    texts += [None, "", " \n", "one", "so " * 30, "a b c\n" * 12, " ".join(f"x{i}" for i in range(9000)) + " tail" * 5000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, n_words int")
    found = collapse_repetitions(docs)
    plain = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found.collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 9000 else [(9000, 5000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert plain == sorted(expected)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    for doc_id, _, runs, text in expected:
        row = digests[doc_id]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_rows(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
