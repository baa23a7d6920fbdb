"""Small document tables for the tests; every text is made up for them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, row string, length int, spans string"


def random_docs(seed: int, n: int, vocabulary: int = 40) -> list[tuple[int, str | None]]:
    """Texts that share passages, with odd rows: NULL, empty, blank, repeated and very long texts."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(vocabulary)] + ["É", "naïve", "x\x0by", "Ab"]

    def passage(size: int) -> str:
        return " ".join(rng.choice(words) for _ in range(size))

    shared = [passage(rng.choice([12, 60, 75, 130])) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(n):
        texts.append("\n".join(rng.choice([passage(rng.randrange(1, 90)), rng.choice(shared)]) for _ in range(rng.randrange(1, 5))))
    texts += [None, "", " \t ", texts[0], texts[0], passage(9000) + " " + shared[1], "one", "a b c d e", shared[2]]
    ids = rng.sample(range(1, 10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3) -> DataFrame:
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 1, None) for i, t in rows], DOCS).repartition(partitions)
