"""Encoding whole texts with a public tokenizer, each distinct word once per worker.

Tokenizers that split at white space before they merge give a word the same ids
wherever it stands. So texts are cut where such a tokenizer surely cuts too, new
pieces are encoded by the ``tokenizers`` library, many at a time, and texts are put
together from the ids of their pieces. The ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence
from itertools import chain, compress, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa

OTHER, LETTER, STOP, BLANK, UNSURE = range(5)
#: Four bytes a character, so that places in a text are found by counting.
CODE = "utf-32-le"
SPACE = " ".encode(CODE)
#: Pieces a worker remembers before it starts again, and characters encoded at a time.
MOST_PIECES = 300_000
CHARS_AT_ONCE = 2_000_000
#: New pieces encoded as one text.
JOINED = 500


def character_kinds() -> np.ndarray:
    """The kind of every code point; libraries disagree on whether the unsure ones are white space."""
    kinds = np.full(0x110000, OTHER, "uint8")
    for first, last in ["AZ", "az", "ÀÖ", "Øö", "øɏ"]:
        kinds[ord(first):ord(last) + 1] = LETTER
    kinds[[ord(c) for c in ".,!?"]] = STOP
    kinds[[i for i in range(0x3001) if chr(i).isspace()]] = UNSURE
    kinds[[ord(c) for c in " \t\n\r"]] = BLANK
    return kinds


def cut(texts: Sequence[str], kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All texts' pieces in UTF-32, and how many each text has.

    Pieces begin at a text's start, at white space after anything else, and at a
    stop after a letter.
    """
    lengths = np.fromiter(map(len, texts), "int64", len(texts))
    data = "".join(texts).encode(CODE)
    kind = kinds[np.frombuffer(data, "<u4")]
    begins = np.zeros(len(kind) + 1, bool)
    begins[1:-1] = (kind[1:] == BLANK) & (kind[:-1] < BLANK) | (kind[1:] == STOP) & (kind[:-1] == LETTER)
    ends = np.cumsum(lengths)
    begins[ends - lengths] = True
    begins[-1] = True
    places = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places * 4), pa.py_buffer(data)])
    return pieces, np.diff(np.searchsorted(places, ends), prepend=0)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, joined."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class PieceEncoder:
    """Ids of texts under the tokenizer in file ``path``.

    The name of a special token in a text counts as ordinary text, or with ``special`` as that token.
    Once more than ``most_pieces`` pieces are known, all are forgotten before the next texts.
    """

    def __init__(self, path: str, special: bool = False, most_pieces: int = MOST_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.most_pieces = most_pieces
        self.kinds = character_kinds()
        self.blanks = {chr(i).encode(CODE) for i in np.flatnonzero(self.kinds >= BLANK)}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, "uint32")
        self.starts = np.zeros(1 << 18, "int64")
        self.starts_used = 0

    def _index(self, pieces: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.known.get, pieces, repeat(-1)), "int64", len(pieces))

    def _learn(self, pieces: list[bytes]) -> None:
        # A space and a word can follow another such piece in one text, which is faster to encode than each alone.
        joins = [p[:4] == SPACE and len(p) > 4 and p[4:8] not in self.blanks for p in pieces]
        joined = list(compress(pieces, joins))
        for first in range(0, len(joined), JOINED):
            part = joined[first:first + JOINED]
            found = self.tokenizer.encode(b"".join(part).decode(CODE), add_special_tokens=False)
            places = np.fromiter(map(itemgetter(0), found.offsets), "int64", len(found))
            ends = np.cumsum(np.fromiter(map(len, part), "int64", len(part))) // 4
            self._store(part, np.array(found.ids, "uint32"), np.searchsorted(places, ends))
        alone = [p for p, join in zip(pieces, joins) if not join]
        for first in range(0, len(alone), 20_000):
            part = alone[first:first + 20_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode(CODE) for p in part], add_special_tokens=False)]
            self._store(part, np.fromiter(chain.from_iterable(found), "uint32"), np.cumsum(list(map(len, found))))

    def _store(self, pieces: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember the pieces' ids, which end at ``ends`` in ``ids``."""
        used = self.starts_used
        begin = int(self.starts[used])
        if used + len(pieces) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(self.starts), len(pieces)), "int64")])
        if begin + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), "uint32")])
        self.ids[begin:begin + len(ids)] = ids
        self.starts_used = used + len(pieces)
        self.starts[used + 1:self.starts_used + 1] = begin + ends
        self.known.update(zip(pieces, range(used, self.starts_used)))

    def encode(self, texts: Sequence[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids joined, each text's followed by ``end_id``, and where each text ends."""
        found, counts = cut(texts, self.kinds)
        found = found.dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most_pieces:
            self._forget()
        index = self._index(pieces)
        new = np.flatnonzero(index < 0)
        if len(new):
            missing = [pieces[i] for i in new.tolist()]
            self._learn(missing)
            index[new] = self._index(missing)
        index = index[found.indices.to_numpy()]
        starts = self.starts[index]
        lengths = self.starts[index + 1] - starts
        body = gather(self.ids, starts, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)] + np.arange(1, len(texts) + 1)
        ids = np.full(len(body) + len(texts), end_id, "uint32")
        inside = np.ones(len(ids), bool)
        inside[ends - 1] = False
        ids[inside] = body
        return ids, ends


@functools.lru_cache(maxsize=1)
def encoder(path: str, special: bool = False, most_pieces: int = MOST_PIECES) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(path, special, most_pieces)


def in_portions(texts: Sequence[str], most_chars: int = CHARS_AT_ONCE, most: int | None = None) -> Iterator[slice]:
    """Slices of ``texts`` of at most ``most_chars`` characters and ``most`` texts, or of one longer text."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > most_chars or i - first == most:
            yield slice(first, i)
            first, chars = i, 0
        chars += len(text)
    if first < len(texts):
        yield slice(first, len(texts))
