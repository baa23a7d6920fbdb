"""Removal of repeated strings and passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from classbins.llm.phrase_dedup import remove_repeated_passages
from classbins.llm.suffix_dedup import remove_repeated_strings
from corpus_pipeline import without_repeated_passages
from tests.llm.rows import documents, random_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_bytes(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[a : a + window] for _, t in texts for a in range(len(t) - window + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - window + 1):
            if counts[t[a : a + window]] > 1:
                gone[a : a + window] = b"\1" * window
        out.append((i, len(t), bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return sorted(out)


def kept_words(rows, window):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    first: dict[tuple[str, ...], int] = {}
    for i, t in texts:
        for a in range(len(t) - window + 1):
            key = tuple(t[a : a + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for a in range(len(t) - window + 1):
            if first[tuple(t[a : a + window])] < i:
                gone[a : a + window] = [True] * window
        out.append((i, len(t), " ".join(w for w, g in zip(t, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_match_brute_force(spark, seed):
    rows = random_docs(seed, 40)
    got = remove_repeated_strings(documents(spark, rows)).select("doc_id", "n_bytes", "kept").collect()
    assert sorted((r[0], r[1], bytes(r[2])) for r in got) == kept_bytes(rows, 200)


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages_match_brute_force(spark, seed):
    rows = random_docs(seed, 40)
    got = remove_repeated_passages(documents(spark, rows)).select("doc_id", "n_words", "kept").collect()
    assert sorted(map(tuple, got)) == kept_words(rows, 50)


def test_empty_tables_give_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_text_around_a_removed_passage_keeps_its_layout(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage, f"Élan:\n\n  first  line\n\n{passage}\n\n\tlast\nline\n", f"\n{passage} ", "two\n lines"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_passages(spark, docs, "").collect()}
    left = texts[1].replace(passage, "")
    assert got == {0: (passage, len(passage)), 1: (left, len(left)), 3: (texts[3], len(texts[3]))}


def test_texts_are_cut_into_segments_once(spark):
    found = remove_repeated_strings(documents(spark, random_docs(3, 5)), window=60)
    assert "gram" not in found._jdf.queryExecution().executedPlan().toString()
