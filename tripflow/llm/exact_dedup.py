"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, at ends of sentences and lines,
so an edit moves only the cuts beside it. The corpus's chunks are deduplicated
into a store that proves each identifier to name one single text. A document
is then its recipe, the ordered list of its chunks' identifiers, and documents
are equal when their recipes are. Only the store moves text, and each distinct
chunk of a task moves once; recipes are about a hundredth of the texts' size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import materialize

#: A chunk ends at the first end of a sentence or line after MIN_CHUNK characters, and at MAX_CHUNK at the latest.
MIN_CHUNK, MAX_CHUNK = 700, 4000
CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n])|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text as an array of chunks that join to the text again; empty for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text; a null text is empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def _identifier(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(seed + 1), chunk).alias("b"))


def chunk_store(texts: DataFrame, text: str, seed: int = 0) -> DataFrame:
    """Each distinct chunk once: ``id`` and ``chunk``."""
    found = texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
    return found.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the document with the largest id stays. A null text equals an
    empty one. Rows that repeat an id with the same text count in ``group_size``
    and share one decision. A null id is kept only if its whole group has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    seed = 0
    # Two chunks sharing all 128 bits are not to be expected in any corpus; if it happens, other seeds part them.
    while not chunk_store(texts, "text", seed).groupBy("id").count().where("count > 1").isEmpty():
        seed += 2
    recipes = materialize(texts.select(
        "doc_id",
        text_digest(F.col("text")).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: _identifier(c, seed)).alias("recipe"),
    ))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def with_digests(docs: DataFrame, text: str) -> DataFrame:
    """``digest`` of the text, and ``row``, which holds all columns, whatever their names."""
    return docs.select(text_digest(F.col(text)).alias("digest"), F.struct("*").alias("row"))


def one_row_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """A single one of the ``rows`` of each ``digest`` that ``repeated`` lists, and all others."""
    return rows.join(repeated, "digest", "left_anti").union(rows.join(repeated, "digest", "left_semi").dropDuplicates(["digest"]))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each text, of the largest id; all columns stay. Ids may repeat or be null."""
    found = materialize(find_copies(docs, doc_id, text).select("doc_id", "text_sha256", "kept"))
    dropped = found.where("not kept").select("doc_id", "text_sha256").distinct()
    rest = with_digests(docs, text).join(
        dropped, (F.col("digest") == F.col("text_sha256")) & F.col("row")[doc_id].eqNullSafe(F.col("doc_id")), "left_anti")
    repeated = found.where("kept").groupBy(F.col("text_sha256").alias("digest")).count().where("count > 1").select("digest")
    return (rest if repeated.isEmpty() else one_row_each(rest, repeated)).select("row.*")
