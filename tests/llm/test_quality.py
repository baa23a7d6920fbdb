"""Quality scores stay beside their rows, and only texts are sent to be scored."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from classbins.llm.quality import BITS, QualityModel, score_quality
from tests.llm.rows import documents, random_docs


def test_only_texts_are_sent_to_be_scored(spark):
    model = QualityModel(np.random.default_rng(1).normal(size=1 << BITS).astype(np.float32), 0.25)
    rows = random_docs(11, 40)
    docs = documents(spark, rows)
    scored = score_quality(docs, model)
    expected = dict(zip([i for i, _ in rows], model.scores(pa.array([t for _, t in rows])).tolist(), strict=True))
    got = scored.collect()
    assert scored.schema["row"].dataType == docs.schema
    assert {r.row.doc_id: r.score for r in got} == expected and len(got) == len(rows)
    assert {r.row.doc_id: r.row.text for r in got} == dict(rows)
    plan = scored.where("score >= 0.5").select("row.*")._jdf.queryExecution().optimizedPlan().toString()
    sent = [line for line in plan.splitlines() if "InArrow" in line or "ArrowEvalPython" in line]
    assert len(sent) == 1 and "(text#" in sent[0]
