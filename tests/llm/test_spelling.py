"""Spelling groups against comparing all pairs, on words made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a == b[:i] + b[i + 1:] if len(a) < len(b) else a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("part", [2000, 7])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, part):
    """The second case has blocks of several parts."""
    monkeypatch.setattr(spelling, "PART", part)
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 9))): rng.choice([5, 6, 30, 31, 200, 5000]) for _ in range(400)}
    words |= {"aaaaaa": 9, "aaaaaaa": 9, "x" * 300: 5, "x" * 299 + "y": 50, "alone" * 2: 7}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 5 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_tiles_find_every_pair_of_a_run_once(monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 5)
    rng = random.Random(4)
    words = ["a" + "".join(rng.choice("ab") for _ in range(6)) for _ in range(60)]
    run = np.repeat([0, 1, 2], [30, 3, 27])
    a, b = spelling.near_pairs(words, run, np.arange(60), np.full(60, 7), np.zeros(60, int))
    assert sorted(zip(a, b)) == [(i, j) for i in range(60) for j in range(i + 1, 60) if run[i] == run[j] and sum(x != y for x, y in zip(words[i], words[j])) <= 1]


def test_words_are_longest_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ärger ÄRGERlich2lantern's LANTERN-lantern 漢字lantern"), (2, None), (3, "short one"), (4, "Lantern, Äpfelbaum")], "doc_id long, text string")
    found = spelling.count_words(spelling.letter_runs(docs), times=1)
    # Only A to Z change case.
    assert {tuple(r) for r in found.collect()} == {("Ärgerlich", 1), ("lantern", 5), ("Äpfelbaum", 1)}


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
