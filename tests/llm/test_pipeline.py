"""The stages of the corpus pipeline on odd rows; every text is made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_stages_keep_texts_that_share_an_id_and_columns_of_any_name(spark, scratch):
    passage, own = words("p", 60), "own words stay " + words("d", 60)
    rows = [(1, words("a", 30)), (1, words("b", 30)), (1, words("b", 30)), (2, words("a", 30) + " more"), (3, passage + "\n\n" + words("c", 60)), (4, "own words\nstay " + passage + " " + words("d", 60)), (5, None), (6, ""), (None, "no id")]
    docs = documents(spark, rows).selectExpr("*", "length(text) as n_chars", "concat('k', doc_id) as doc_key", "1 as emptied")
    single = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert single.columns == docs.columns
    expected = [rows[0], rows[1], *rows[4:]]
    assert sorted([(r.doc_id, r.text) for r in single.collect()], key=str) == sorted(expected, key=str)
    assert all(r.doc_key == (None if r.doc_id is None else f"k{r.doc_id}") for r in single.collect())
    cut = corpus_pipeline.without_repeated_passages(spark, single, scratch)
    assert cut.columns == docs.columns
    texts = {(r.doc_id, r.text and " ".join(r.text.split())): r for r in cut.collect()}
    assert len(texts) == len(expected) and (4, own) in texts
    row = texts[4, own]
    assert row.text.startswith("own words\nstay") and row.n_chars == len(row.text) and row.doc_key == "k4"
