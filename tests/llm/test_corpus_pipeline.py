"""The whole corpus pipeline on a small corpus made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.llm import language_id

SYLLABLES = ["ba", "lo", "mi", "ke", "tru", "san", "vel", "do"]


def text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(3)) for _ in range(n))


@pytest.mark.parametrize("lang", ["aa", None])
def test_pipeline_keeps_one_of_each_text_and_packs_its_ids(spark, scratch, lang):
    rng = random.Random(4)
    texts = [text(rng, rng.randrange(30, 300)) for _ in range(80)]
    near = texts[0] + " vello"
    rows = [(i, t, lang, "ab"[i % 2], len(t or "")) for i, t in enumerate([*texts, texts[1], near, "... !", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # Without labels nothing is known to be foreign; the two texts without letters go either way.
    assert {r.doc_id for r in packed} <= {*range(81)} - {1} and len({r.doc_id for r in packed}) > 70
    sequences: dict[int, list] = {}
    for r in packed:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        assert sum(p.length for p in pieces) <= corpus_pipeline.SEQUENCE_TOKENS
        assert len({(p.doc_id, p.start) for p in pieces}) == len(pieces)  # no copy beside its like


def test_texts_without_labels_are_not_rejected(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "...", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.keep_known_languages(docs).select(F.col("doc_id")).collect()] == [1]
