"""The quality classifier on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import quality

WORDS = "river stone lantern quiet harbour copper window garden letter morning signal thunder velvet orchard".split()


def made(rng: random.Random) -> tuple[str, int]:
    """A text of label 1, or one of label 0 that repeats words or shouts."""
    words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 80))]
    kind = rng.randrange(4)
    if kind == 0:
        return " ".join(w for w in words for _ in range(4)), 0
    return (" ".join(words).upper() + "###", 0) if kind == 1 else (" ".join(words) + ".", 1)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, *made(rng), "x") for i in range(900)] + [(900, None, None, "x"), (901, "", 1, "x"), (902, "no label", None, "x"), (903, "漢字 " * 50_000, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score string").repartition(4)
    model = quality.fit_quality(docs.where("doc_id % 3 > 0"))
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [(r.score > 0.5) == r.label for r in found if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert np.mean(held) > 0.97
    again = quality.fit_quality(docs.where("doc_id % 3 > 0").repartition(2))
    assert np.array_equal(model.vectors, again.vectors)


def test_pair_sums_equal_adding_all_pairs():
    rng = np.random.default_rng(2)
    size = quality.PLACES + len(quality.STATISTICS)
    model = quality.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, quality.RANK)), np.zeros(len(quality.STATISTICS)), np.ones(len(quality.STATISTICS)))
    x = quality.features(["river stone river", "", "Quiet!\n12 harbour"])
    odds, _ = model.sums(x)
    for k in range(3):
        own = x.rows(np.array([k]))
        want = 0.3 + sum(model.weights[p] * v for p, v in zip(own.place, own.value))
        pairs = list(zip(own.place, own.value))
        want += sum(model.vectors[p] @ model.vectors[q] * v * w for i, (p, v) in enumerate(pairs) for q, w in pairs[:i])
        assert odds[k] == pytest.approx(want)


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a text", 1), (2, None, 1)], "doc_id long, text string, label int")
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs)).collect()] == pytest.approx([0.75, 0.75])
    empty = docs.where(F.lit(False))
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(empty)).collect()] == pytest.approx([0.5, 0.5])
    assert quality.score_quality(empty, quality.fit_quality(empty)).count() == 0
