"""Groups of near duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re

from classbins.llm import near_dedup
from classbins.llm.components import components
from classbins.llm.near_dedup import group_near_duplicates
from tests.llm.rows import documents, random_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_groups_match_brute_force(spark):
    rng = random.Random(8)
    docs = random_docs(8, 20, 400)
    for copy in range(60):  # chains of edited copies
        words = (docs[rng.randrange(5)][1] or "").split() if copy < 30 else (docs[-1][1] or "").split()
        if words:
            words[rng.randrange(len(words))] = f"edit{copy}"
        docs.append((10_000 + copy, " ".join(words).upper() if copy % 7 == 0 else " ".join(words)))
    sets = {i: shingles(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    got = group_near_duplicates(documents(spark, docs)).drop("doc_key").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), low[i], low[i] == i) for i, s in sets.items())


def test_rows_without_id_stay_and_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (3, text), (3, text), (5, text + " more"), (3, "other words"), (9, "other words"), (12, None)]
    got = group_near_duplicates(documents(spark, rows)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, None, True), *[(3, 3, True)] * 3, (5, 3, False), (9, 3, False), (12, 12, True)], key=str)


def test_a_passage_in_all_texts_does_not_pair_them_all(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(60))
    rows = [(i, passage + " " + " ".join(f"own{i}x{j}" for j in range(30))) for i in range(80)]
    rows += [(100 + i, text + " edited") for i, text in rows[:3]]
    compared, pairs_of = near_dedup._compared, []

    def counted(pairs, contents, percent, exact):
        if not exact:
            pairs_of.append(pairs.count())
        return compared(pairs, contents, percent, exact)

    monkeypatch.setattr(near_dedup, "_compared", counted)
    got = group_near_duplicates(documents(spark, rows)).where("not kept").select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(100, 0), (101, 1), (102, 2)]
    assert pairs_of[-1] <= len(rows)  # of 3,403 pairs in all


def test_rare_shingles_bring_all_similar_sets_together(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(70):  # copies of one text, each with its own edits
        words = base[: rng.randrange(45, 61)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    near = {(a, b) for a in sets for b in sets if a < b and a % 9 != b % 9 and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    nodes = spark.createDataFrame([(i, i % 9) for i in texts], "node long, component long")
    contents = spark.createDataFrame([(i, t.encode()) for i, t in texts.items()], "node long, content binary")
    got = {tuple(r) for r in near_dedup._by_rare_shingles(nodes, contents, 75).collect()}
    assert near and near <= got


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {got.get(i, i) for i in range(1, 61)} == {1}
    assert got[101] == 100
