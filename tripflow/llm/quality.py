"""A text quality classifier: a factorisation machine over hashed words and statistics of a text's structure.

The machine adds up a weight for each feature and, for each pair of features, the product
of their short vectors. The sum over all pairs is half of the squared sum of the vectors
less the sum of their squares, so a text costs time in proportion to its features. It
learns from at most about FIT_DOCS labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.shingles import word_hashes
from tripflow.llm.tokens import gather, in_portions

#: Places that words are hashed to, as a power of two; length of a feature's vector; most texts to learn from, on average.
PLACE_BITS, RANK, FIT_DOCS = 15, 8, 10_000
PLACES = 1 << PLACE_BITS
#: Characters turned into features at a time.
CHARS = 500_000
#: Passes over the training texts, texts a step, step length, and how much words and vectors are held back.
PASSES, STEP_DOCS, RATE, HOLD = 12, 128, 0.02, 1e-4
STATISTICS = ["log bytes", "log words", "bytes a word", "words met again", "words like the one before", "capitals", "digits", "stops", "symbols", "line ends", "bytes beyond ASCII"]
_STOPS = np.isin(np.arange(256), list(b".,;:'\"-()"))
_SYMBOLS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)]) & ~_STOPS


@dataclass
class Features:
    """Rows of sparse features: the places and values of all rows joined, and each row's number of them."""

    place: np.ndarray
    value: np.ndarray
    count: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        starts = np.cumsum(self.count) - self.count
        return Features(gather(self.place, starts[chosen], self.count[chosen]), gather(self.value, starts[chosen], self.count[chosen]), self.count[chosen])


def statistics(texts: list[str], words: np.ndarray, counts: np.ndarray, different: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text; shares are 0 for an empty one."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    size = np.array([len(d) for d in data])
    code, n = np.frombuffer(b"".join(data), "uint8"), len(texts)
    text = np.repeat(np.arange(n), size)
    own = np.repeat(np.arange(n), counts)
    again = np.append(False, (words[1:] == words[:-1]) & (own[1:] == own[:-1]))[:len(words)]

    def share(found: np.ndarray, of: np.ndarray = text, total: np.ndarray = size) -> np.ndarray:
        return np.bincount(of, found, n) / np.maximum(total, 1)

    letters = share((code >= 97) & (code <= 122))
    capitals = share((code >= 65) & (code <= 90))
    return np.stack([
        np.log1p(size), np.log1p(counts), size / np.maximum(counts, 1), 1 - different / np.maximum(counts, 1), share(again, own, counts),
        capitals / np.maximum(letters + capitals, 1e-9), share((code >= 48) & (code <= 57)), share(_STOPS[code]), share(_SYMBOLS[code]), share(code == 10), share(code >= 128)], axis=1)


def features(texts: list[str]) -> Features:
    """Hashed words, weighted by the logarithm of their number and scaled to length one, then STATISTICS, unscaled."""
    words, counts = word_hashes(texts)
    n = len(texts)
    found, times = np.unique((np.repeat(np.arange(n), counts) << PLACE_BITS) | (words >> np.uint64(64 - PLACE_BITS)).astype("int64"), return_counts=True)
    row, value = found >> PLACE_BITS, np.log1p(times)
    different = np.bincount(row, minlength=n)
    value = value / np.sqrt(np.bincount(row, value * value, n))[row]
    more = statistics(texts, words, counts, different)
    count, width = different + more.shape[1], more.shape[1]
    last = (np.cumsum(count)[:, None] - width + np.arange(width)).ravel()
    place, values = np.empty(count.sum(), "int32"), np.empty(count.sum(), "float32")
    inner = np.ones(len(place), bool)
    inner[last] = False
    place[inner], values[inner] = found & (PLACES - 1), value
    place[last], values[last] = np.tile(PLACES + np.arange(width), n), more.ravel()
    return Features(place, values, count)


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features, the mean and spread of the statistics, and what a text without features gets."""

    base: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, x: Features) -> Features:
        """Statistics by their distance from the mean, at most four spreads."""
        value, own = x.value.copy(), x.place >= PLACES
        kind = x.place[own] - PLACES
        value[own] = np.clip((value[own] - self.mean[kind]) / self.spread[kind], -4, 4) / 2
        return Features(x.place, value, x.count)

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each row's log odds, and the sum of its features' vectors; ``x`` is scaled."""
        starts = np.cumsum(x.count) - x.count
        parts = self.vectors[x.place] * x.value[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = (total ** 2 - np.add.reduceat(parts ** 2, starts)).sum(axis=1) / 2
        return self.base + np.add.reduceat(self.weights[x.place] * x.value, starts) + pairs, total

    def score(self, x: Features) -> np.ndarray:
        """Each row's probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.sums(self.scaled(x))[0].astype("float64"), -30, 30)))


def fit(x: Features, label: np.ndarray, seed: int = 3) -> FactorisationMachine:
    """A machine that tells rows of label 1 from those of label 0, by gradient steps of adaptive length.

    With no row, or one label only, the scores say just how common label 1 is.
    """
    own = x.place >= PLACES
    known = x.value[own].reshape(len(label), -1) if len(label) else np.zeros((1, len(STATISTICS)))
    rng, size = np.random.default_rng(seed), PLACES + len(STATISTICS)
    odds = (label.sum() + 1) / (len(label) - label.sum() + 1)
    model = FactorisationMachine(float(np.log(odds)), np.zeros(size, "float32"), rng.normal(0, 0.01, (size, RANK)).astype("float32"), known.mean(axis=0), known.std(axis=0) + 1e-6)
    if len(np.unique(label)) < 2:
        model.vectors[:] = 0
        return model
    x, seen_w, seen_v = model.scaled(x), np.full(size, 1e-4, "float32"), np.full((size, RANK), 1e-4, "float32")
    for _ in range(PASSES):
        order = rng.permutation(len(label))
        for first in range(0, len(order), STEP_DOCS):
            chosen = order[first:first + STEP_DOCS]
            part = x.rows(chosen)
            odds, total = model.sums(part)
            wrong = np.repeat((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[chosen]) / len(chosen), part.count).astype("float32")
            rows = np.repeat(np.arange(len(chosen)), part.count)
            places, at = np.unique(part.place, return_inverse=True)
            slope = wrong * part.value
            by_vector = slope[:, None] * (total[rows] - model.vectors[part.place] * part.value[:, None])
            step_w = np.bincount(at, slope, len(places)) + HOLD * model.weights[places]
            step_v = np.stack([np.bincount(at, by_vector[:, k], len(places)) for k in range(RANK)], axis=1) + HOLD * model.vectors[places]
            seen_w[places] += step_w ** 2
            seen_v[places] += step_v ** 2
            model.weights[places] -= RATE * 5 * step_w / np.sqrt(seen_w[places])
            model.vectors[places] -= RATE * step_v / np.sqrt(seen_v[places])
            model.base -= RATE * float((wrong[np.cumsum(part.count) - 1]).sum())
    return model


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label") -> FactorisationMachine:
    """A machine learnt from texts with label 0 or 1; rows without a label are left out, null texts are empty.

    Of more than FIT_DOCS rows, a sample drawn by a hash of the text is used.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    share = FIT_DOCS / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_portions(texts, CHARS):
                x = features(texts[part])
                ends = np.cumsum(x.count)[:-1]
                yield pd.DataFrame({"label": batch["label"].iloc[part].to_numpy(), "place": [p.tobytes() for p in np.split(x.place, ends)], "value": [v.tobytes() for v in np.split(x.value, ends)]})

    found = rows.mapInPandas(measure, "label int, place binary, value binary").toPandas().sort_values(["place", "value", "label"])
    x = Features(np.frombuffer(b"".join(found["place"]), "int32"), np.frombuffer(b"".join(found["value"]), "float32"), np.array([len(p) // 4 for p in found["place"]], "int64"))
    return fit(x, found["label"].to_numpy("float64"))


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, replacing a column of that name. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        found = [shared.value.score(features(texts[part])) for part in in_portions(texts, CHARS)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.withColumn("score", judge(F.coalesce(F.col(text), F.lit(""))))
