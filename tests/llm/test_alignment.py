"""Token alignment against a plain version, on texts made up here."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
WORDS = "river stone Übermaß l'été naïve co-op 12,50 漢字漢 é ① x1y2 thunderstruck unbelievably <s> <|endoftext|> a\tb".split(" ")


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES)


@functools.cache
def libraries(a_path: str, b_path: str):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=b_path)


def plain(text: str | None, paths) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, token by token."""
    if not text:
        return []
    a, b = libraries(*paths)
    found = a.encode(" " + text, add_special_tokens=False)
    from tokenizers.decoders import ByteLevel

    widths = [len(t) for t in found.tokens]
    assert ByteLevel().decode(found.tokens) == " " + text
    ids = b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if b"".join(pieces) != (" " + text).encode():
        return []
    groups, left, right, own, other = [], list(zip(found.ids, widths)), list(zip(ids, map(len, pieces))), [], []
    at = to = 0
    while left or right:
        if at <= to:
            i, n = left.pop(0)
            own, at = [*own, i], at + n
        else:
            i, n = right.pop(0)
            other, to = [*other, i], to + n
        if at == to:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_links_match_the_plain_version(spark, paths, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " ", "  two  blanks ", "\n", "one", "a" * 700, *["river stone"] * 3]
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [" ".join(rng.choice(WORDS) for _ in range(900)), "　漢字" * 900, " ".join(["stone  "] * 700)]
    # Short limits, so that long texts are cut and joined, and rare pairs meet their counts in a join.
    for name, value in {"CHUNK": 300, "FAN": 2, "FREQUENT": 40, "CHARS": 2000}.items():
        monkeypatch.setattr(alignment, name, value)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    groups = {i: plain(t, paths) for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for own, other in g for a in own for b in other) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r for r in alignment.link_tokens(docs, *paths).collect()}
    assert len(found) == len(texts)
    for i, g in groups.items():
        written = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in g)
        assert tuple(found[i])[1:] == (
            sum(len(own) for own, _ in g), sum(len(other) for _, other in g), len(g), links[i].total(),
            sum(n for (a, b), n in links[i].items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_fragments_of_any_byte_ranges_join_in_any_order(paths):
    pair, rng = alignment.TokenPair(*paths), random.Random(2)
    text = " ".join(rng.choice(WORDS) for _ in range(80))
    a, b, *_ = pair.encode([text])
    end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    whole = pair.fragment(a, b, end_a, end_b)

    def same(x, y):
        return (x.groups, x.n_groups, x.links.tolist(), *[p.tolist() for p in (*x.head, *x.tail)]) == (
            y.groups, y.n_groups, y.links.tolist(), *[p.tolist() for p in (*y.head, *y.tail)])

    for _ in range(30):
        cuts = [0, *sorted(rng.sample(range(1, int(end_a[-1])), 6)), int(end_a[-1])]
        parts = [pair.fragment(a[(end_a > i) & (end_a <= j)], b[(end_b > i) & (end_b <= j)], end_a[(end_a > i) & (end_a <= j)], end_b[(end_b > i) & (end_b <= j)])
                 for i, j in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [pair.join(parts[k], parts[k + 1])]
        assert same(parts[0], whole)


def test_no_documents(spark, paths):
    assert alignment.link_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
