"""Token files: the ids of a corpus in document order, packed into 64-bit words.

A token file is a folder of Parquet files with one row per block of whole
documents. A block's ids are coded in runs of RUN ids. Each 64-bit word holds a
selector in its top four bits and, below it, as many ids as fit at the width
that the selector names. An id too wide for 15 bits is written as the escape
value of that width and kept aside. Blocks name the first word of each run, so
all runs of a block are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tokens import encoder, in_portions

RUN = 256
#: Ids in a word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4])
WIDTHS = 60 // COUNTS
ESCAPE = (1 << int(WIDTHS[-1])) - 1
#: Pieces of text a worker remembers, about 220 MB: new ones take most of the time.
MOST_PIECES = 1_200_000


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The words, each run's first word, and the escaped ids in order, as little-endian bytes."""
    ids = ids.astype("uint64")
    wide = ids >= ESCAPE
    low = np.where(wide, np.uint64(ESCAPE), ids)
    n = len(ids)
    place = np.arange(n)
    run_end = np.minimum((place // RUN + 1) * RUN, n)
    # The narrowest selector whose ids, up to the end of the run, all fit.
    best = np.full(n, len(COUNTS) - 1, "int8")
    for s in range(len(COUNTS) - 2, -1, -1):
        over = low >> np.uint64(WIDTHS[s]) > 0
        if n - np.count_nonzero(over) < n // 5:
            break  # too few ids fit here, or in narrower selectors, for runs of them
        bad = np.where(over, place, n)
        bad = np.minimum.accumulate(bad[::-1])[::-1]
        best[bad >= np.minimum(place + COUNTS[s], run_end)] = s
    after = np.minimum(place + COUNTS[best], run_end)
    # Follow the words of all runs at once.
    at = np.arange(0, n, RUN)
    ends = run_end[at] if n else at
    steps = []
    while len(at):
        steps.append(at)
        at = after[at]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.sort(np.concatenate(steps)) if steps else at
    chosen = best[starts]
    words = chosen.astype("uint64") << np.uint64(60)
    padded = np.concatenate([low, np.zeros(60, "uint64")])
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        value = np.zeros(len(rows), "uint64")
        for k in range(COUNTS[s]):
            where = starts[rows] + k
            value |= np.where(where < after[starts[rows]], padded[where], 0).astype("uint64") << np.uint64(k * WIDTHS[s])
        words[rows] |= value
    firsts = np.searchsorted(starts, np.arange(0, n, RUN))
    return words.astype("<u8").tobytes(), firsts.astype("<u4").tobytes(), ids[wide].astype("<u4").tobytes()


def decode_block(words: bytes, firsts: bytes, escaped: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    words, firsts = np.frombuffer(words, "<u8"), np.frombuffer(firsts, "<u4").astype("int64")
    chosen = (words >> np.uint64(60)).astype("int64")
    held = COUNTS[chosen]
    # A word's place is its run's start plus what the words before it in the run hold.
    before = np.cumsum(held) - held
    run = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(words))))
    starts = before - before[firsts][run] + run * RUN
    ids = np.zeros(n + 60, "uint32")
    run_end = np.minimum((run + 1) * RUN, n)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            where = starts[rows] + k
            inside = where < run_end[rows]
            ids[where[inside]] = ((words[rows] >> np.uint64(k * WIDTHS[s])) & mask)[inside]
    ids = ids[:n]
    ids[ids == ESCAPE] = np.frombuffer(escaped, "<u4")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text", special: bool = False) -> None:
    """Write the ids of all texts to ``path`` in ascending order of ``doc_id``, nulls first.

    Each text is followed by ``end_id``; a null or empty text is that id alone.
    Rows with equal ids stand side by side in any order. Fails if ``path``
    exists. An empty table gives a readable file without blocks. ``tokenizer``
    is a file that every executor can open. With ``special``, names of special
    tokens in texts become those tokens.
    """
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_tokens", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.BinaryType()), T.StructField("firsts", T.BinaryType()), T.StructField("escaped", T.BinaryType())])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            for portion in in_portions(texts):
                ids, ends = encoder(tokenizer, special, MOST_PIECES).encode(texts[portion], end_id)
                words, firsts, escaped = encode_block(ids)
                yield pd.DataFrame({
                    "part": [part], "start": [start], "n_ids": [len(ids)], "doc_ids": [names[portion]],
                    "doc_tokens": [np.diff(ends, prepend=0).astype("int32")], "words": [words], "firsts": [firsts], "escaped": [escaped]})
                start += len(ids)

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    before, parts = 0, []
    for part, n in sorted(map(tuple, stored.groupBy("part").agg(F.sum("n_ids")).collect())):  # a row for each file
        parts.append((part, before))
        before += n
    parts = spark.createDataFrame(parts, "part int, before long")
    schema = T.StructType([
        T.StructField("doc_id", stored.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = memoryview(decode_block(row.words, row.firsts, row.escaped, row.n_ids).astype("<u4").tobytes())
                tokens = np.asarray(row.doc_tokens, "int64")
                ends = np.cumsum(tokens)
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(row.doc_ids), dtype=object), "start": row.before + row.start + ends - tokens, "n_tokens": tokens,
                    "ids": [bytes(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), tokens.tolist())]})

    return stored.join(F.broadcast(parts), "part").mapInPandas(documents, schema)
