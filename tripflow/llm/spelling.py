"""Grouping spelling variants: words one edit apart, and the common form that a rare one stands for.

Two words differ by one inserted, deleted or replaced character exactly if their common
prefix and common suffix together reach the longer one's length less one. One of the two
then covers its half of the longer word, so words meet in blocks of equal beginnings and
of equal endings. Within blocks, tiles of padded code-point matrices are compared densely.
A large block is dealt out as pairs of its parts, so its work spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a part of a block, and rows and columns of a tile.
PART, TILE = 2000, 256
BLOCK = ["length", "side", "ending", "first", "second"]


def letter_runs(docs: DataFrame, least: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every longest run of at least ``least`` Latin letters, A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-z\x{{C0}}-\x{{FF}}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def count_words(runs: DataFrame, length: int = 6, times: int = 5) -> DataFrame:
    """``word`` and ``n`` of words of at least ``length`` characters that occur at least ``times``."""
    return runs.where(F.length("word") >= length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def _placed(words: DataFrame) -> DataFrame:
    """Each word in its blocks: by beginning and by ending, as the longer word of a pair and as the shorter."""
    def block(length: Column, side: int) -> Column:
        half = F.floor(length / 2).cast("int")
        own = F.left("word", half) if side == 0 else F.right("word", length - half)
        return F.struct(length.alias("length"), F.lit(side).alias("side"), own.alias("ending"))

    size = F.length("word")
    return words.select("word", "n", F.inline(F.array(*[block(size + more, side) for more in (0, 1) for side in (0, 1)])))


def _dealt(placed: DataFrame) -> DataFrame:
    """Blocks cut into parts: a word goes to every pair of parts that has its own."""
    keys = ["length", "side", "ending"]
    sizes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > PART).select(*keys, F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    cut = placed.join(sizes.where("size > 1").select(*keys), keys, "left_semi").join(large, keys, "left").select(
        "word", "n", *keys, F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return cut.select("word", "n", *keys, F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part")


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words in rows, padded on the right and on the left, and the words' lengths."""
    sizes = np.fromiter(map(len, words), "int64", len(words))
    code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    row, place = np.repeat(np.arange(len(words)), sizes), np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ahead, behind = np.zeros((2, len(words), sizes.max()), "uint32")
    ahead[row, place] = code
    behind[row, np.repeat(sizes, sizes) - 1 - place] = code
    return ahead, behind, sizes


def _common(x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many leading values each row of ``x`` shares with each of ``y``, at most ``most``."""
    same, total = np.ones((len(x), len(y)), bool), np.zeros((len(x), len(y)), "int32")
    for k in range(min(x.shape[1], y.shape[1])):
        same &= x[:, k, None] == y[None, :, k]
        if not same.any():
            break
        total += same
    return np.minimum(total, most)


def near_pairs(words: list[str], run: np.ndarray, apart: np.ndarray, length: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart within their run, each pair once.

    ``apart`` is the part of a word whose run pairs two different parts, else a number of its own.
    """
    left, right = [], []
    tiles = [_matrices(words[i:i + TILE]) for i in range(0, len(words), TILE)]
    for i, (ahead, behind, sizes) in enumerate(tiles):
        for j in range(i, len(tiles)):
            x, y = np.arange(i * TILE, i * TILE + len(ahead)), np.arange(j * TILE, j * TILE + len(tiles[j][0]))
            if run[y[0]] > run[x[-1]]:
                break
            shorter, longer = np.minimum.outer(sizes, tiles[j][2]), np.maximum.outer(sizes, tiles[j][2])
            wanted = (run[x, None] == run[None, y]) & (apart[x, None] != apart[None, y]) & (x[:, None] < y) & (longer == length[x, None])
            if not wanted.any():
                continue
            prefix = _common(ahead, tiles[j][0], shorter)
            found = wanted & (prefix + _common(behind, tiles[j][1], shorter) >= longer - 1)
            found &= (side[x, None] == 0) | (prefix < longer // 2)  # a pair that shares both halves counts by its beginning
            a, b = np.nonzero(found)
            left.append(x[a])
            right.append(y[b])
    none = [np.zeros(0, "int64")]
    return np.concatenate(left or none), np.concatenate(right or none)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one edit apart) and ``nearest`` (``n`` and ``word`` of the commonest, ties to the first in order).

    ``words`` has distinct ``word`` and ``n``. Words without any near word are left out.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        run = rows[BLOCK].ne(rows[BLOCK].shift()).any(axis=1).cumsum().to_numpy()
        apart = np.where(rows["first"] == rows["second"], -1 - np.arange(len(rows)), rows["part"])
        a, b = near_pairs(rows["word"].tolist(), run, apart, rows["length"].to_numpy(), rows["side"].to_numpy())
        found = pd.DataFrame({"at": np.concatenate([a, b]), "to": np.concatenate([b, a])})
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        found = found.assign(word=word[found["at"]], other=word[found["to"]], n=n[found["to"]]).sort_values(["word", "n", "other"], ascending=[True, False, True])
        best = found.groupby("word", sort=False).agg(n_near=("n", "size"), n=("n", "first"), other=("other", "first"))
        return best.reset_index()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[BLOCK] != rows[BLOCK].iloc[-1]).any(axis=1).to_numpy()
            end = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            held = rows.iloc[end:]  # the last block may go on
            if end:
                yield compare(rows.iloc[:end].reset_index(drop=True))
        if held is not None and len(held):
            yield compare(held.reset_index(drop=True))

    blocks = _dealt(_placed(words)).repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    found = blocks.mapInPandas(search, "word string, n_near long, n long, other string")
    best = F.min(F.struct((-F.col("n")).alias("minus"), "other"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus")).alias("n"), F.col("best.other").alias("word")).alias("nearest"))


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word of :func:`count_words` with the form it stands for.

    ``form`` is its near word of largest ``n`` (ties: the first in code-point order) if that is at
    least ``ratio`` times its own, else null; ``form_n`` that word's ``n``. ``root`` is the last form that
    following forms leads to, the word itself if it has none. ``n_near`` counts near words.
    Of no words there are no groups.
    """
    if ratio < 2:
        raise ValueError("forms have to be commoner than their variants")
    words = materialize(words.select("word", "n"))
    usual = F.col("nearest.n") >= F.col("n") * ratio
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("nearest.word")).alias("form"), F.when(usual, F.col("nearest.n")).alias("form_n")))
    # Every step doubles the way that roots have gone; words get commoner along it, so it is short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
