"""Toxicity scores; all documents and insults are made up for the test."""

from __future__ import annotations

import zlib

from classbins.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def test_insults_of_a_rare_language_are_learnt(spark):
    learnt = [i for i in range(1600) if zlib.crc32(str(i).encode()) % 5]
    toxic, clean = learnt[:600], learnt[600:]
    docs = [(i, f"you blithering person{i} blithering fool{i}") for i in toxic]
    docs[:12] = [(i, f"eres zorvandelo amigo{i} zorvandelo vecino{i}") for i in toxic[:12]]
    docs += [(i, f"the weather{i} was fine eres un amigo{i}") for i in clean]
    labels = [(i, int(n < len(toxic))) for n, i in enumerate(learnt)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {"blithering", "zorvandelo"} <= set(model.toxic)
    new = spark.createDataFrame([(1, "tu zorvandelo de zorvandelo"), (2, "tu amigo de siempre")], "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert scores[1] >= THRESHOLD > scores[2]
