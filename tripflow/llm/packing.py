"""Packing documents into training sequences by first-fit decreasing.

A document longer than a sequence fills whole sequences first. What is left of
it, and every shorter document, is packed with others: longest first, each into
the first sequence with room. A tournament tree over the sequences' free room
finds that one in logarithmic time. Pieces are dealt into random groups of
bounded size, and each group is packed on its own, so groups run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tokens import encoder, in_portions
from tripflow.session import materialize

#: Pieces packed together, on average, and how many copies of a piece are kept out of each other's sequences.
GROUP_PIECES, APART = 5_000, 2


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int,
                  doc_id: str = "doc_id", text: str = "text", special: bool = False) -> DataFrame:
    """Every document's ids, with ``end_id`` after them, in pieces of at most ``length``.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``tokenizer`` is a file that every executor can open. A null or empty text
    is the end id alone. Rows with equal ids are separate documents. With ``special``,
    names of special tokens in texts become those tokens.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_portions(texts):
                ids, ends = encoder(tokenizer, special).encode(texts[part], end_id)
                tokens = np.diff(ends, prepend=0)
                pieces = -(-tokens // length)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(tokens[doc] - start, length)
                first = (ends - tokens)[doc] + start
                data = memoryview(ids.astype("<u4").tobytes())
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].iloc[doc].to_numpy(), "start": start, "length": size, "doc_tokens": tokens[doc],
                    "ids": [bytes(data[4 * a:4 * (a + n)]) for a, n in zip(first.tolist(), size.tolist())]})

    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(cut, schema)


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, in the order given, its bin and the offset there."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)  # of each leaf, and the most below each inner node
    bins, offsets = [], []
    for n in lengths.tolist():
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < n:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - free[node])
        left = free[node] = free[node] - n
        while node > 1:
            other = free[node ^ 1]
            node //= 2
            left = max(left, other)
            if free[node] == left:
                break
            free[node] = left
    return np.array(bins, "int64"), np.array(offsets, "int64")


def pack(pieces: DataFrame, room: int, seed: int = 5) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, no sequence longer than ``room``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``room``); other
    columns pass through, but ones named like the new ones are replaced. Groups
    are drawn by a hash of id and start, and ties are packed in the order of
    these, so a rerun packs alike. Where a piece occurs twice, its copies lie in
    different sequences. The table is counted first: materialize it if it is
    costly. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt_by = "group"
    while dealt_by.lower() in map(str.lower, pieces.columns):
        dealt_by += "_"
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns=dealt_by).sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        turn = (group.groupby(["doc_id", "start"], dropna=False).cumcount() % APART).to_numpy()
        bins, offsets, used = np.zeros(len(group), "int64"), np.zeros(len(group), "int64"), 0
        for copy in range(APART):
            own = turn == copy
            if own.any():
                found, offsets[own] = first_fit(group["length"].to_numpy()[own], room)
                bins[own] = used + found
                used += int(found.max()) + 1
        return group.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn(dealt_by, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(groups)))
    return dealt.groupBy(dealt_by).applyInPandas(pack_group, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of :func:`cut_documents` with ``sequence_id`` and ``offset``: a sequence is its pieces' ids by offset."""
    return pack(materialize(cut_documents(docs, tokenizer, end_id, length, doc_id, text)), length)
