"""Which tokens of two tokenizers stand for each other, corpus-wide.

Both tokenizers cut a text into runs of bytes. Where both end a token, a group ends;
the tokens of a group are linked. What a stretch of a text gives is a fragment: an
open prefix up to the first common end, closed groups, and an open suffix. Fragments
join associatively, as a left suffix and a right prefix make one group. So a very
long text is cut into chunks that several tasks tokenize, and a tree of joins puts
its fragments together. It is cut only at single spaces between other characters,
where neither tokenizer looks across.

A pair's count is the number of documents that link it. Counts of frequent pairs are
sent to the tasks, whose number is bounded; links of rare ones meet theirs in a join.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tokens import encoder, gather, in_portions
from tripflow.session import materialize, work_dir

#: Characters aligned at a time, and from which a text is cut into chunks of as many.
CHARS, CHUNK = 500_000, 250_000
#: Fragments joined at a time, and most pairs whose counts every task holds.
FAN, FREQUENT = 8, 500_000
SPACE = "▁"
PART = "n_a long, n_b long, n_groups long, whole boolean, closed boolean, head_a array<int>, head_b array<int>, groups string, links array<long>, tail_a array<int>, tail_b array<int>"
DONE = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


class TokenPair:
    """A byte-level tokenizer A of the ``tokenizers`` library and a ``sentencepiece`` model B, by their files."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(a_path), SentencePieceProcessor(model_file=b_path)
        self.size_b = self.b.get_piece_size()
        size_a = self.a.tokenizer.get_vocab_size()
        if size_a * self.size_b > 1 << 32:
            raise ValueError("pairs of these vocabularies don't fit 32 bits")
        # In a byte-level vocabulary each character stands for one byte.
        self.length_a = np.array([len(self.a.tokenizer.id_to_token(i) or "") for i in range(size_a)])
        held = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i in range(self.size_b) for p in [self.b.id_to_piece(i)]]
        self.length_b = np.array([len(x) for x in held])
        self.bytes_b, self.start_b = np.frombuffer(b"".join(held), "uint8"), np.cumsum(self.length_b) - self.length_b
        self.labels = [f"{i}{mark}" for i in range(max(size_a, self.size_b)) for mark in ",|;"]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B for a space and each text, how many each text has, and whether both spell it; no ids where not."""
        spaced = [" " + t for t in texts]
        a, ends = self.a.encode(spaced, 0)
        a, n_a = np.delete(a, ends - 1).astype("int64"), np.diff(ends, prepend=0) - 1
        found = self.b.encode(list(texts), num_threads=1)
        n_b = np.fromiter(map(len, found), "int64", len(found))
        b = np.fromiter(chain.from_iterable(found), "int64", n_b.sum())
        data = [t.encode("utf-8", "surrogatepass") for t in spaced]
        size = np.array([len(d) for d in data])
        spelt = gather(self.bytes_b, self.start_b[b], self.length_b[b]).tobytes()
        own_b, own_a = np.repeat(np.arange(len(texts)), n_b), np.repeat(np.arange(len(texts)), n_a)
        size_b = np.bincount(own_b, self.length_b[b], len(texts)).astype("int64")
        place = np.cumsum(size_b) - size_b
        whole = np.array([bool(t) and n == len(d) and spelt[p:p + n] == d for t, d, p, n in zip(texts, data, place.tolist(), size_b.tolist())], bool)
        whole &= np.bincount(own_a, self.length_a[a], len(texts)) == size
        return a[whole[own_a]], b[whole[own_b]], n_a * whole, n_b * whole, whole

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token of two streams over the same bytes."""
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        common = np.zeros((end_a[-1] if len(end_a) else 0) + 1, bool)
        common[end_a] = True
        both = end_b[common[end_b]]
        return np.searchsorted(both, end_a), np.searchsorted(both, end_b)

    def summary(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, texts: np.ndarray, n: int) -> tuple[list[str], list[np.ndarray]]:
        """For each of ``n`` texts its groups in writing, and its linked pairs.

        ``in_a`` and ``in_b`` give each token's group, ``texts`` each group's text. A pair is
        A's id times B's size plus B's id, with the number of its links above 32 bits.
        """
        have_a, have_b = np.bincount(in_a, minlength=len(texts)), np.bincount(in_b, minlength=len(texts))
        first_b, last_a = np.cumsum(have_b) - have_b, np.cumsum(have_a)
        partners = have_b[in_a]
        pair = np.repeat(a, partners) * self.size_b + gather(b, first_b[in_a], partners)
        found, count = np.unique((np.repeat(texts[in_a], partners) << 32) | pair, return_counts=True)
        links = np.split((found & 0xFFFFFFFF) | (count << 32), np.searchsorted(found >> 32, np.arange(1, n)))
        marks = np.empty(len(a) + len(b), "int64")
        marks[np.arange(len(a)) + first_b[in_a]] = a * 3 + np.append(in_a[1:] != in_a[:-1], True)[:len(a)]
        marks[np.arange(len(b)) + last_a[in_b]] = b * 3 + 2 * np.append(in_b[1:] != in_b[:-1], True)[:len(b)]
        written = list(map(self.labels.__getitem__, marks.tolist()))
        ends = np.cumsum(np.bincount(texts, have_a + have_b, n)).astype("int64").tolist()
        return ["".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)], links

    def align(self, texts: Sequence[str]) -> pd.DataFrame:
        """Columns DONE of whole texts."""
        a, b, n_a, n_b, whole = self.encode(texts)
        in_a, in_b = self.groups(a, b)
        owner = np.zeros(int(in_a[-1]) + 1 if len(in_a) else 0, "int64")
        owner[in_a] = np.repeat(np.arange(len(texts)), n_a)
        written, links = self.summary(a, b, in_a, in_b, owner, len(texts))
        return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(texts)), "groups_sha256": [digest(w) for w in written], "links": links})

    def fragment(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> Fragment:
        """What the tokens that end in one range of bytes give; the ends count from anywhere."""
        both = np.intersect1d(end_a, end_b)
        if not len(both):
            return Fragment((a, b), None, 0, None, (a[:0], b[:0]))
        in_a, in_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        inner_a, inner_b = (in_a > 0) & (in_a < len(both)), (in_b > 0) & (in_b < len(both))
        written, links = self.summary(a[inner_a], b[inner_b], in_a[inner_a] - 1, in_b[inner_b] - 1, np.zeros(len(both) - 1, "int64"), 1)
        return Fragment((a[in_a == 0], b[in_b == 0]), written[0], len(both) - 1, links[0], (a[in_a == len(both)], b[in_b == len(both)]))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.groups is None:
            return Fragment(_follow(left.head, right.head), right.groups, right.n_groups, right.links, right.tail)
        middle = _follow(left.tail, right.head)
        if right.groups is None:
            return Fragment(left.head, left.groups, left.n_groups, left.links, middle)
        written, links = self.closed(middle)
        return Fragment(left.head, ";".join(filter(None, [left.groups, written, right.groups])), left.n_groups + 1 + right.n_groups, add_links(left.links, links, right.links), right.tail)

    def closed(self, group: tuple[np.ndarray, np.ndarray]) -> tuple[str, np.ndarray]:
        """One group in writing, and its pairs."""
        a, b = group
        written, links = self.summary(a, b, np.zeros(len(a), "int64"), np.zeros(len(b), "int64"), np.zeros(1, "int64"), 1)
        return written[0], links[0]


@dataclass
class Fragment:
    """Tokens before the first common end, closed groups with their pairs, and tokens after the last; without a common end all are in ``head``."""

    head: tuple[np.ndarray, np.ndarray]
    groups: str | None
    n_groups: int
    links: np.ndarray | None
    tail: tuple[np.ndarray, np.ndarray]


def _follow(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])


def add_links(*parts: np.ndarray) -> np.ndarray:
    """Pairs of several stretches with their links added up."""
    every = np.concatenate(parts).astype("int64")
    pairs, place = np.unique(every & 0xFFFFFFFF, return_inverse=True)
    return pairs | (np.bincount(place, every >> 32, len(pairs)).astype("int64") << 32)


def digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


@functools.lru_cache(maxsize=1)
def token_pair(a_path: str, b_path: str) -> TokenPair:
    """The worker's tokenizers, kept from task to task."""
    return TokenPair(a_path, b_path)


def _long_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id`` and DONE of texts that several tasks share, by a tree of joins."""
    # A chunk ends before a single space; the next one leaves that space out, as each is encoded with one before it.
    cut = F.regexp_extract_all("text", F.lit(rf"(?sU)\G ?(.{{{CHUNK}}}.*?[^\s\x{{180E}}](?= [^\s\x{{180E}}])|.+)"), F.lit(1))
    keyed = materialize(texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.posexplode(cut).alias("no", "text")))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, no int, {PART}"

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = token_pair(a_path, b_path)
        for batch in batches:
            for i, text in enumerate(batch["text"].tolist()):
                a, b, n_a, n_b, whole = pair.encode([text])
                found = pair.fragment(a, b, np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b]))
                yield batch.iloc[[i]][["row", "doc_id", "no"]].reset_index(drop=True).join(_columns(found, n_a[0], n_b[0], whole[0]))

    def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pair, rows = token_pair(a_path, b_path), rows.sort_values("no", ignore_index=True)
        found = functools.reduce(pair.join, map(_fragment, rows.itertuples()))
        first = rows.iloc[[0]][["row", "doc_id"]].assign(no=int(key[1]))
        return first.join(_columns(found, rows["n_a"].sum(), rows["n_b"].sum(), rows["whole"].all()))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = token_pair(a_path, b_path)
        for batch in batches:
            for r in batch.itertuples():
                empty = Fragment((np.zeros(0, "int64"),) * 2, "", -1, np.zeros(0, "int64"), (np.zeros(0, "int64"),) * 2)
                found = pair.join(empty, _fragment(r)) if r.whole else empty  # the text's start closes the prefix
                yield pd.DataFrame({"doc_id": [r.doc_id], "n_a": r.n_a * r.whole, "n_b": r.n_b * r.whole, "n_groups": (found.n_groups + 1) * r.whole,
                                    "groups_sha256": digest(found.groups), "links": [found.links]})

    parts = materialize(keyed.repartition("row", "no").mapInPandas(start, schema))
    while parts.where("no > 0").limit(1).count():
        parts = materialize(parts.groupBy("row", F.floor(F.col("no") / FAN)).applyInPandas(combine, schema))
    return parts.mapInPandas(finish, f"doc_id {id_type}, {DONE}")


def _columns(f: Fragment, n_a: int, n_b: int, whole: bool) -> pd.DataFrame:
    return pd.DataFrame({
        "n_a": [n_a], "n_b": [n_b], "n_groups": [f.n_groups], "whole": [whole], "closed": [f.groups is not None], "head_a": [f.head[0]], "head_b": [f.head[1]],
        "groups": [f.groups or ""], "links": [f.links if f.links is not None else []], "tail_a": [f.tail[0]], "tail_b": [f.tail[1]]})


def _fragment(r: tuple) -> Fragment:
    ids = [np.array(x, "int64") for x in (r.head_a, r.head_b, r.tail_a, r.tail_b)]
    return Fragment((ids[0], ids[1]), r.groups if r.closed else None, r.n_groups, np.array(r.links, "int64") if r.closed else None, (ids[2], ids[3]))


def align_texts(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links`` (see :meth:`TokenPair.summary`) of each row.

    Null and empty texts have no tokens, and neither have texts that a tokenizer doesn't spell
    byte for byte. Rows that share an id are separate documents. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = token_pair(a_path, b_path)
        for batch in batches:
            own = batch["text"].tolist()
            for part in in_portions(own, CHARS):
                found = pair.align(own[part])
                found.insert(0, "doc_id", batch["doc_id"].iloc[part].to_numpy())
                yield found

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {DONE}"
    short = texts.where(F.length("text") <= 2 * CHUNK).mapInPandas(align, schema)
    return short.union(_long_texts(texts.where(F.length("text") > 2 * CHUNK), a_path, b_path))


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``best`` (whether no other pair of its A token has more)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy(F.expr("link & 4294967295").alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    return counts.withColumn("best", F.col("n") == most)


def link_tokens(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's alignment, and how usual its links are in the corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the commonest of its A token, ties included), ``count_sum`` (the pairs' counts over all links)
    and ``groups_sha256``. An empty table stays empty.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "alignment")
    align_texts(docs, a_path, b_path, doc_id, text).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = materialize(pair_counts(aligned, token_pair(a_path, b_path).size_b))
    # The least count of frequent pairs, by quarter powers of two.
    step, held, least = F.floor(F.log2("n") * 4), 0, float("inf")
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += r["count"]
        if held > FREQUENT:
            break
        least = r.step
    frequent = F.broadcast(counts.where(step >= least))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", F.expr("link & 4294967295").alias("pair"), F.shiftright("link", 32).alias("links"))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))

    known = sums(links.join(frequent, "pair"))
    rare = sums(links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(step < least), "pair"))
    names = ["n_links", "n_best", "count_sum"]
    totals = known.union(rare).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    return aligned.drop("links").join(totals, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in names], "groups_sha256")
