"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter trigrams, hashed to a fixed number of places,
weighted by how few documents hold them and scaled to length one. Each
language's training vectors are clustered, as one language has several kinds of
text. The closest centroid by cosine names the language; a text far from all
centroids is rejected. How far depends on how many different trigrams it has, and is learnt from
beginnings of training texts: what cosine they have, and what they would have
if their trigrams were unknown ones, which meet the centroids' by chance.

Document frequencies, clusters and least cosines come from all training
documents. Their vectors are stored once, and each round of clustering adds them
up where they lie; only the sums of each cluster reach the driver.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokens import in_portions
from tripflow.session import materialize

PLACES = 4096
#: Characters and texts turned into trigram counts at a time; a text takes about 50 bytes a place, and as many a character.
CHARS, TEXTS = 500_000, 250
#: How often each language's clusters are split in two, and rounds of clustering after each split.
SPLITS, ROUNDS = 2, 5
#: Stored weights are whole numbers up to this, so that those of TEXTS texts add up exactly in single precision.
WHOLE = 60_000
#: Numbers of different trigrams, as powers of two up to PLACES, at which the least cosine of a known language is learnt.
LENGTHS = 13
#: Share of training texts that may lie below what counts as their usual cosine, and of unknown ones above theirs.
ODD = 0.01
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], "uint32")


def trigram_counts(texts: list[str]) -> np.ndarray:
    """A row for each text: how often its letter trigrams fall on each place. Runs of other characters count as one space."""
    joined = " \0 ".join(["", *texts, ""])  # a space on both sides of each text
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter(map(len, texts), "int64", len(texts)) + 3  # a space, the text, a space and the NUL
    starts = np.cumsum(lengths) - lengths
    text_of = np.repeat(np.arange(len(texts)), lengths)
    low = _letters()[code[2:2 + len(text_of)]]
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 32) | (low[:-1] != 32)
    keep[starts] = True
    low, text_of = low[keep], text_of[keep]
    a, b, c = low[:-2], low[1:-1], low[2:]
    whole = (text_of[:-2] == text_of[2:]) & (b != 32)
    mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    place = (mixed >> np.uint32(20)).astype("int64") + text_of[:-2] * PLACES
    return np.bincount(place[whole], minlength=len(texts) * PLACES).reshape(len(texts), PLACES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters stays zero."""
    vectors = np.log1p(counts).astype("float32") * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids with their languages, the weight of each trigram place, and the least cosine of texts with 1, 2, 4, ... different trigrams."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's language, cosine, whether it has any letter, and whether it is too far from all centroids."""
        counts = trigram_counts(texts)
        if not len(self.languages):
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), counts.any(axis=1), np.zeros(len(texts), bool)
        cosine = weighted(counts, self.idf) @ self.centroids.T
        closest = cosine.argmax(axis=1)
        cosine = np.clip(cosine[np.arange(len(texts)), closest].astype("float64"), 0, 1)
        least = np.interp(np.log2(np.maximum((counts > 0).sum(axis=1), 1)), np.arange(len(self.least)), self.least)
        return self.languages[closest], cosine, counts.any(axis=1), cosine < least


def split(centroids: np.ndarray) -> np.ndarray:
    """Each centroid as two that lie a little to either side of it."""
    aside = centroids * np.random.default_rng(1).choice([-1.0, 1.0], PLACES)
    aside -= (aside * centroids).sum(axis=1, keepdims=True) * centroids
    return np.repeat(centroids, 2, axis=0) + np.repeat(aside, 2, axis=0) * np.tile([[0.1], [-0.1]], (len(centroids), 1))


def cluster_sums(vectors: DataFrame, languages: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages and summed vectors of the clusters that the closest centroids of each text's own language make; empty ones fall away."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(centroids.shape)
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                rows = batch.iloc[first:first + TEXTS]
                whole = np.zeros((len(rows), PLACES), "float32")
                row = np.repeat(np.arange(len(rows)), rows["places"].map(len) // 2)
                whole[row, np.frombuffer(b"".join(rows["places"]), "<u2")] = np.frombuffer(b"".join(rows["weights"]), "<u2")
                cosine = np.where(rows["lang"].to_numpy()[:, None] == languages, whole @ centroids.T.astype("float32"), -np.inf)
                sums += (cosine.argmax(axis=1) == np.arange(len(centroids))[:, None]).astype("float32") @ whole
        used = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"cluster": used, "sums": [sums[i].tobytes() for i in used]})

    def total(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in tables:
            for i, table in zip(batch["cluster"], batch["sums"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(table)
        yield pd.DataFrame({"cluster": list(sums), "sums": [t.tobytes() for t in sums.values()]})

    schema = "cluster int, sums binary"
    found = sorted(vectors.mapInPandas(add, schema).repartition("cluster").mapInPandas(total, schema).collect())
    return languages[[i for i, _ in found]], np.array([np.frombuffer(t) for _, t in found]).reshape(-1, PLACES) / WHOLE


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def beginnings(texts: list[str], languages: np.ndarray, sums: np.ndarray, own: np.ndarray, idf: np.ndarray) -> pd.DataFrame:
    """``text`` (its number), ``length`` (power of two), ``own`` and ``chance`` for beginnings of training texts in the languages ``own``.

    ``own`` is the cosine to the closest of the clusters, whose ``sums`` are given,
    as if the text weren't in its own; ``chance`` that of as many unknown trigrams.
    """
    parts = [[*[text[:1 << k] for k in range(len(text).bit_length())], text] for text in texts]
    text_of = np.repeat(np.arange(len(texts)), list(map(len, parts)))
    whole = np.cumsum(list(map(len, parts)))[text_of] - 1  # the row of the whole text
    counts = trigram_counts([part for some in parts for part in some])
    row, place = np.nonzero(counts)
    logs = np.log1p(counts[row, place])

    def vectors(place: np.ndarray) -> np.ndarray:
        weights = logs * idf[place]
        found = np.zeros(counts.shape, "float32")
        found[row, place] = weights / np.sqrt(np.bincount(row, weights ** 2, len(counts)))[row]
        return found

    norms, known = np.linalg.norm(sums, axis=1), vectors(place)
    dots = (known @ sums.T.astype("float32")).astype("float64")
    home = np.where(own[text_of][:, None] == languages, dots[whole] / norms, -np.inf).argmax(axis=1)
    each = np.arange(len(counts))
    left = norms[home] ** 2 - 2 * dots[whole, home] + 1
    dots[each, home] -= np.bincount(row, known[row, place] * known[whole[row], place], len(counts))
    cosine = dots / norms
    # Without the text, its cluster is empty or holds a vector of length one at least.
    cosine[each, home] = np.where(left > 0.5, dots[each, home] / np.sqrt(np.maximum(left, 0.5)), -np.inf)
    cosine = cosine.max(axis=1)
    # Another order of the places for each text.
    luck = np.array([zlib.crc32(text.encode("utf-8", "surrogatepass")) for text in texts], "int64")[text_of[row]]
    chance = (vectors((place * (luck | 1) + (luck >> 12)) % PLACES) @ scaled(sums).T.astype("float32")).max(axis=1)
    size = np.bincount(row, minlength=len(counts))
    return pd.DataFrame({
        "text": text_of, "length": np.round(np.log2(np.maximum(size, 1))).astype("int64"),
        "own": np.where(np.isfinite(cosine), cosine, np.nan), "chance": chance})[size > 0]


def least_cosines(found: pd.DataFrame) -> np.ndarray:
    """For each length the cosine halfway between unknown and known texts, or the usual one of known texts if that is lower.

    ``found`` has ``own`` and ``chance`` for each language and length; languages count alike.
    """
    mean = found.groupby("length")[["own", "chance"]].mean()
    least = np.fmin(mean["own"], (mean["own"].fillna(mean["chance"]) + mean["chance"]) / 2)
    return np.interp(np.arange(LENGTHS), least.index, least) if len(least) else np.zeros(LENGTHS)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model from ``text`` and ``lang``; rows with a null text or language are left out.

    Without any usable row the model knows no language and answers ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros(PLACES, "int64"), {}
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_portions(texts, CHARS, TEXTS):
                seen += (trigram_counts(texts[part]) > 0).sum(axis=0)
            for lang, n in batch["lang"].value_counts().items():
                docs[lang] = docs.get(lang, 0) + n
        yield pd.DataFrame({"lang": None, "place": np.arange(PLACES), "n": seen})
        if docs:
            yield pd.DataFrame({"lang": list(docs), "place": -1, "n": list(docs.values())})

    totals = labelled.select("text", "lang").mapInPandas(document_counts, "lang string, place int, n long") \
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).collect()
    docs = {r.lang: r.n for r in totals if r.place < 0}
    if not docs:
        return LanguageModel(np.array([], object), np.zeros((0, PLACES), "float32"), np.ones(PLACES, "float32"), np.zeros(LENGTHS))
    seen = np.zeros(PLACES)
    for r in totals:
        if r.place >= 0:
            seen[r.place] = r.n
    idf = (np.log((1 + sum(docs.values())) / (1 + seen)) + 0.1).astype("float32")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_portions(texts, CHARS, TEXTS):
                whole = np.rint(weighted(trigram_counts(texts[part]), idf) * WHOLE).astype("<u2")
                places = [np.flatnonzero(v) for v in whole]
                yield pd.DataFrame({
                    "lang": batch["lang"].iloc[part].to_numpy(), "places": [p.astype("<u2").tobytes() for p in places],
                    "weights": [v[p].tobytes() for v, p in zip(whole, places)]})

    stored = materialize(labelled.select("text", "lang").mapInPandas(vectors, "lang string, places binary, weights binary").where("length(places) > 0"))
    languages, sums = cluster_sums(stored, np.array(sorted(docs), object), np.zeros((len(docs), PLACES)))
    if not len(languages):
        return LanguageModel(np.array([], object), np.zeros((0, PLACES), "float32"), idf, np.zeros(LENGTHS))
    for _ in range(SPLITS):
        languages, centroids = np.repeat(languages, 2), split(scaled(sums))
        for _ in range(ROUNDS):
            languages, sums = cluster_sums(stored, languages, centroids)
            centroids = scaled(sums)
    shared = labelled.sparkSession.sparkContext.broadcast((languages, sums))

    def cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, own = batch["text"].tolist(), batch["lang"].to_numpy()
            for part in in_portions(texts, CHARS // 2, TEXTS // LENGTHS):
                found = beginnings(texts[part], *shared.value, own[part], idf)
                yield found.drop(columns="text").assign(lang=own[part][found["text"]])

    # Of values with four places there are few, so their counts stay small.
    usual = labelled.select("text", "lang").mapInPandas(cosines, "lang string, length int, own double, chance double").groupBy("lang", "length").agg(
        F.percentile(F.round("own", 4), ODD).alias("own"), F.percentile(F.round("chance", 4), 1 - ODD).alias("chance"))
    return LanguageModel(languages, scaled(sums).astype("float32"), idf, least_cosines(usual.toPandas()))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected,
    as is a text too far from every centroid for as many trigrams; the latter still gets the nearest language. A model that
    knows no language answers ``und`` and rejects no text with letters. Columns named like the new ones are replaced. An empty table stays empty.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts, found = texts.tolist(), []
        for part in in_portions(texts, CHARS, TEXTS):
            lang, cosine, letters, far = shared.value.nearest(texts[part])
            found.append(pd.DataFrame({
                "lang_pred": np.where(letters, lang, UNKNOWN).tolist(), "score": np.where(letters, cosine, 0.0),
                "rejected": ~letters | far}))
        if not found:
            return pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})
        return pd.DataFrame({c: np.concatenate([f[c].to_numpy() for f in found]) for c in found[0]}).astype({"lang_pred": object})

    return docs.withColumn("_found", judge(F.coalesce(F.col(text), F.lit("")))).select(*docs.columns, "_found.*")


def keep_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that a model learnt from their labels rejects; all columns stay.

    Without any label, every text that has letters stays.
    """
    model = fit_languages(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")))
    judged = identify(docs.withColumn("_text", F.col(text)), model, "_text")
    return judged.where("not rejected").select(*docs.columns)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id, as text, falls in this fold by its checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
