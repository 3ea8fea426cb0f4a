"""Near-duplicate groups by SuperMinHash, banding, verification and components.

Documents with the same set of shingles are one class and go on as one. Bands of
a class's signature put it in buckets. In every bucket each class is compared
with the one of the smallest id, on full sets, which takes as many comparisons
as the bucket has classes. What those links leave apart is compared directly:
classes outside the component of their bucket's first, with one another, and with
those inside it unless the distances to it rule a link out (Jaccard distance obeys
the triangle inequality). So no link within a bucket is lost, and a large group
of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.components import connected_components
from tripflow.llm.exact_dedup import one_row_each, text_digest, with_digests
from tripflow.llm.shingles import mix, shingle_sets, super_minhash
from tripflow.llm.tokens import in_portions
from tripflow.session import materialize

#: 40 bands of 6 values: two sets of similarity 0.8 share no bucket in 5 of a million cases.
BANDS, BAND_VALUES = 40, 6
#: Partners of one class compared in one go, and classes held at a time while others stream past.
PARTNERS, ASKING = 500, 100
#: Characters turned into shingles at a time: a short text's signature takes about 500 bytes a word on the way.
CHARS = 500_000


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``a`` and ``b`` (a digest of the set), and ``bands``, empty for an empty set."""
    schema = T.StructType([texts.schema["doc_id"]]).add("n_shingles", "long").add("a", "long").add("b", "long").add("bands", T.ArrayType(T.LongType()))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["text"].tolist()
            for part in in_portions(own, CHARS):
                sets = shingle_sets(own[part], words)
                found = super_minhash(sets, BANDS * BAND_VALUES).reshape(len(sets), BANDS, BAND_VALUES)
                keys = np.tile(np.arange(BANDS, dtype="uint64"), (len(sets), 1))
                for k in range(BAND_VALUES):
                    keys = mix(keys * np.uint64(31) + found[:, :, k])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "a": [int(s.sum().view("int64")) for s in sets], "b": [int(mix(s + np.uint64(1)).sum().view("int64")) for s in sets],
                    "bands": [k if len(s) else [] for s, k in zip(sets, keys.view("int64"))]})

    return texts.mapInPandas(sign, schema)


def compare(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``a``, ``b``, ``common`` and ``either``: sizes of intersection and union of the full sets of each pair.

    The texts of a class's partners pass by its own in one stream, so a task
    holds one set at a time; many partners are spread over several tasks.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("chunks"))
    dealt = pairs.join(counts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("chunks")).alias("chunk"))
    partners = dealt.join(texts, dealt.b == texts.doc_id).select("a", "chunk", "b", "text")
    firsts = dealt.select("a", "chunk").distinct().join(texts, F.col("a") == texts.doc_id).select("a", "chunk", F.lit(None).cast(partners.schema["b"].dataType).alias("b"), "text")
    id_type = partners.schema["b"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]).add("common", "long").add("either", "long")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, first = None, np.zeros(0, "uint64")
        for batch in batches:
            texts_here, found = batch["text"].tolist(), []
            keys, others, is_first = batch["a"].tolist(), batch["b"].tolist(), batch["b"].isna().tolist()
            for part in in_portions(texts_here, CHARS):
                for a, b, starts, shingles in zip(keys[part], others[part], is_first[part], shingle_sets(texts_here[part], words)):
                    if starts:
                        own, first = a, shingles
                    elif own == a:
                        common = len(np.intersect1d(first, shingles, assume_unique=True))
                        found.append((a, b, common, len(first) + len(shingles) - common))
            yield pd.DataFrame(found, columns=["a", "b", "common", "either"]).astype({"common": "int64", "either": "int64"})

    return partners.union(firsts).repartition("a", "chunk").sortWithinPartitions("a", "chunk", F.col("b").asc_nulls_first()).mapInPandas(measure, schema)


def compare_apart(apart: DataFrame, reached: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) of classes that their bucket's first ``a`` doesn't reach, with others of its buckets.

    Both tables have ``a``, ``b``, ``own`` (the component of ``b``) and ``near``
    (similarity of ``a`` and ``b``). Classes apart meet one another in blocks, and
    those reached whose similarity to ``a`` allows a link with one of them. A task holds one
    block's sets and streams the others past them. Of the links from a class to a
    component one is returned.
    """
    reach = 1 - percent / 100 + 1e-9
    asked = apart.groupBy("a").agg(F.count("*").alias("asking"), F.min("near").alias("farthest"), F.max("near").alias("nearest"))
    close = reached.join(asked, "a").where(F.col("near").between(F.col("farthest") - reach, F.col("nearest") + reach))
    others = materialize(apart.union(close.select("a", "b", "own", "near")))
    blocks = asked.join(others.groupBy("a").agg(F.count("*").alias("asked")), "a").where("asked > 1").select(
        "a", F.ceil(F.col("asking") / ASKING).alias("rows"), F.ceil(F.col("asked") / PARTNERS).alias("columns"))

    def dealt(frame: DataFrame, own: str, other: str, side: int) -> DataFrame:
        place = F.pmod(F.xxhash64("b"), F.col(own)).alias(own)
        return frame.join(blocks, "a").select("a", "b", "own", "near", F.lit(side).alias("side"), place, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)) \
            .select("a", "rows", "columns", "side", "b", "own", "near")

    rows = dealt(apart, "rows", "columns", 0).union(dealt(others, "columns", "rows", 1))
    rows = rows.join(texts, rows.b == texts.doc_id).drop("doc_id")
    schema = T.StructType([T.StructField("a", apart.schema["b"].dataType), T.StructField("b", apart.schema["b"].dataType)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, asking, told = None, [], set()
        for batch in batches:
            found, own_texts = [], batch["text"].tolist()
            for part in in_portions(own_texts, CHARS):
                sets, run = shingle_sets(own_texts[part], words), batch.iloc[part].reset_index(drop=True)
                block = run[["a", "rows", "columns", "side"]]
                for _, here in run.groupby(block.ne(block.shift()).any(axis=1).cumsum()):
                    key = tuple(here[["a", "rows", "columns"]].iloc[0])
                    if key != cell:
                        cell, asking, told = key, [], set()
                    members = list(zip(here["b"], here["own"], here["near"], (sets[i] for i in here.index)))
                    if here["side"].iloc[0] == 0:
                        asking += members
                    else:
                        found += _links(asking, members, reach, percent, told)
            yield pd.DataFrame(found, columns=["a", "b"])

    return rows.repartition("a", "rows", "columns").sortWithinPartitions("a", "rows", "columns", "side").mapInPandas(search, schema)


def _links(asking: list[tuple], others: list[tuple], reach: float, percent: int, told: set) -> Iterator[tuple]:
    """Pairs of ids that are similar enough, one for each asking class and other component."""
    ids, groups, near, sets = map(list, zip(*others))
    sizes = np.array([len(s) for s in sets])
    groups, near, starts = np.array(groups), np.array(near), np.cumsum(sizes) - sizes
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    for b, own, own_near, shingles in asking:
        held = np.zeros(len(values), bool)
        at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        held[at[values[at] == shingles]] = True
        common = np.add.reduceat(held[place].astype("int64"), starts)
        linked = (groups != own) & (np.abs(near - own_near) <= reach) & (common * 100 >= percent * (sizes + len(shingles) - common))
        for i in np.flatnonzero(linked).tolist():
            if (b, groups[i]) not in told:
                told.add((b, groups[i]))
                yield b, ids[i]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``words``-word shingles have
    100 * intersection >= ``percent`` * union. ``component_id`` is the smallest
    id reachable over links, and that document is kept. A text without words, or
    a null one, is linked with nothing. Rows that share an id are one document
    with the links of all. Rows with a null id stand alone, with a null component,
    and are kept. An empty table gives an empty result.
    """
    texts = _texts(docs, doc_id, text)
    signed = materialize(signatures(texts, words))
    if not signed.where("n_shingles > 0").groupBy("doc_id").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("doc_id is not null and least < most").isEmpty():
        return _joined_by_id(texts, words, percent)
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("a", "b").agg(F.min("doc_id").alias("class"))
    members = signed.join(classes, ["a", "b"]).select("doc_id", "class", "bands")
    buckets = materialize(members.where("doc_id = class").select(F.explode("bands").alias("bucket"), F.col("class").alias("b")))
    firsts = buckets.groupBy("bucket").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = materialize(buckets.join(firsts, "bucket").where("a < b").select("a", "b").distinct())
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("wanted")
    near = materialize(texts.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi"))
    compared = materialize(compare(pairs, near, words))
    linked = F.col("common") * 100 >= F.col("either") * percent
    links = compared.where(linked).select("a", "b")
    grouped = connected_components(links)

    # Classes that their bucket's first doesn't reach, and those it reaches, be it through others.
    placed = materialize(
        compared.select("a", "b", (F.col("common") / F.col("either")).alias("near"))
        .join(grouped.toDF("a", "group_a"), "a", "left").join(grouped.toDF("b", "group_b"), "b", "left")
        .select("a", "b", F.coalesce("group_b", "b").alias("own"), "near", (F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).alias("apart")))
    apart, reached = placed.where("apart").drop("apart"), placed.where("not apart").drop("apart")
    more = materialize(compare_apart(apart, reached, near, words, percent))
    if not more.isEmpty():
        grouped = connected_components(links.union(more))
    groups = signed.join(classes, ["a", "b"], "left").join(grouped.toDF("class", "component"), "class", "left")
    component = F.coalesce("component", "class", "doc_id")
    return groups.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _joined_by_id(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` where an id has several texts: texts stand for themselves, and ids then join their components."""
    rows = texts.select("doc_id", "text", text_digest(F.col("text")).alias("digest"))
    found = materialize(near_duplicates(rows, words, percent, "digest", "text").select(F.col("doc_id").alias("digest"), "n_shingles", F.col("component_id").alias("part")).distinct())
    placed = materialize(rows.drop("text").join(found, "digest"))
    named = placed.where("n_shingles > 0 and doc_id is not null")
    least = named.groupBy("doc_id").agg(F.min("part").alias("least"))
    grouped = connected_components(named.join(least, "doc_id").where("part > least").select("part", "least"))
    whole = placed.join(grouped.toDF("part", "joined"), "part", "left").withColumn("part", F.coalesce("joined", "part"))
    first = whole.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("first"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first")).otherwise(F.col("doc_id"))
    return whole.join(first, "part", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, of the smallest id; all columns stay.

    Ids may repeat or be null. Texts without words all stay.
    """
    if docs.groupBy(F.col(doc_id).alias("id")).count().where("count > 1 or id is null").isEmpty():
        dropped = near_duplicates(docs, words, percent, doc_id, text).where("not kept").select(F.col("doc_id").alias(doc_id))
        return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
    # Where an id doesn't name one row, texts stand for themselves.
    rows = with_digests(docs, text)
    found = materialize(
        near_duplicates(rows.select("digest", F.col("row")[text].alias("text")), words, percent, "digest").where("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("digest"), "component_id").agg(F.count("*").alias("n")))
    ids = rows.groupBy("digest").agg(F.min(F.col("row")[doc_id]).alias("id"))
    first = found.join(ids, "digest").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")).alias("first"))
    dropped = found.select("digest").join(first.select("first.digest"), "digest", "left_anti")
    return one_row_each(rows.join(dropped, "digest", "left_anti"), found.where("n > 1").select("digest")).select("row.*")
