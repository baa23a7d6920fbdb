"""Benchmark passages in documents against brute force."""

from __future__ import annotations

import re

from classbins.llm.decontamination import decontaminate, find_passages
from tests.llm.rows import documents, random_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for a in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[a : a + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        found, held = words(text), set()
        hit = [False] * len(found)
        for size in range(1, 11):
            for a in range(len(found) - size + 1):
                if key := windows.get(tuple(found[a : a + size])):
                    held |= key
                    hit[a : a + size] = [True] * size
        out.append((doc, len(found), sum(hit), sorted(held)))
    return sorted(out)


def test_passages_match_brute_force(spark):
    docs = random_docs(7, 60, 12)
    texts = [t for _, t in docs if t]
    items = [(1, texts[0][:200]), (2, texts[1][20:150]), (11, texts[2][:90] + " zz " + texts[0][50:160]), (3, "w1 W2 w3"), (4, None), (5, ""), (6, "w1 w1"), (7, "w4 w4 w4 w4"), (8, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (2 << 20, 150):
        got = find_passages(documents(spark, docs), table, block_bytes=block).select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(map(tuple, got)) == expected(docs, items)


def test_passages_are_cut_out_and_clean_documents_stay(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    clean = " ".join(f"c{i}" for i in range(30))
    docs = [(1, f"{clean} {passage}, {clean}"), (2, clean), (3, passage), (4, None), (5, "")]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    table = documents(spark, docs)
    got = decontaminate(table, items)
    assert got.columns == table.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{clean} , {clean}", 2: clean, 4: None, 5: ""}
