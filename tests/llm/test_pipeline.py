"""The corpus pipeline keeps distinct clean documents and lets every stage take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import SCHEMA


def test_stages_take_effect(spark, scratch):
    rng = random.Random(5)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    clean, passage, leaked = words(90), words(60), words(15)
    made = [
        (1, clean), (2, clean), (3, "too short"), (4, f"{words(80)} {passage}"), (5, f"{words(80)} {passage} é"), (6, f"{words(70)} {leaked} {words(70)}"), (7, None),
    ]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in made], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, scratch).orderBy("piece").collect():
        found[r.doc_id] = found.get(r.doc_id, "") + bytes(r.content).decode()
    texts = dict(made)
    assert found.keys() == {1, 4, 5, 6}
    assert found[1] == clean
    assert found[4] == texts[4]
    assert found[5] == texts[5].replace(f" {passage}", "")
    assert found[6] == texts[6].replace(leaked, "")
