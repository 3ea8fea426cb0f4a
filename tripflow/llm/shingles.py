"""Word shingles of texts as sets of 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

_ROLL = 0x9E3779B97F4A7C15
_ROLL_BACK = pow(_ROLL, -1, 1 << 64)
_SPREAD = 0xD6E8FEB86659FD93
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between ASCII white space, A-Z lower-cased, of all texts, and each text's number of words."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    code = np.frombuffer(b" ".join(data + [b""]).lower(), "uint8")
    if not len(code):
        return np.zeros(0, "uint64"), np.zeros(len(texts), "int64")
    blank = (code == 32) | ((code >= 9) & (code <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    powers = np.cumprod(np.full(len(code), _ROLL, "uint64"))
    undo = np.cumprod(np.full(len(code), _ROLL_BACK, "uint64"))
    rolled = np.concatenate([[np.uint64(0)], np.cumsum((code.astype("uint64") + np.uint64(1)) * powers)])
    words = mix((rolled[ends] - rolled[starts]) * undo[starts])
    text_ends = np.cumsum([len(d) + 1 for d in data])
    return words, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct runs of so many words, as sorted hashes; a shorter text is one run, one without words none."""
    hashes, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    starts = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    last = np.repeat(first + counts, runs)
    total = np.zeros(len(starts), "uint64")
    padded = np.append(hashes, np.zeros(words, "uint64"))
    for k in range(words):
        total = total * np.uint64(_SPREAD) + np.where(starts + k < last, padded[starts + k], 0).astype("uint64")
    return [np.unique(x) for x in np.split(mix(total), np.cumsum(runs)[:-1])] if len(texts) else []


def super_minhash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """A row of ``places`` values for each set; two sets agree in a place with their Jaccard similarity as chance.

    Every element visits the places in a random order of its own, one a level,
    and leaves there its level and a random number; a place keeps the lowest.
    A later level can't beat an earlier one, so a set is done once all its
    places are taken, for long texts after the first level.
    """
    lowest = np.full(len(sets) * places, EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if len(sets) else np.zeros(0, "uint64")
    orders = None
    for level in range(places):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((level + 1) * _ROLL & 0xFFFFFFFFFFFFFFFF))
        swap = level + ((drawn >> np.uint64(32)) % np.uint64(places - level)).astype("int64")
        rows = np.arange(len(elements))
        place = swap if orders is None else orders[rows, swap].astype("int64")
        value = (drawn & np.uint64(0xFFFFFFFF)) | np.uint64(level << 32)
        np.minimum.at(lowest, owner * places + place, value)
        open_sets = (lowest.reshape(-1, places) == EMPTY).any(axis=1)
        going = open_sets[owner]
        elements, owner, swap = elements[going], owner[going], swap[going]
        if orders is None:
            orders = np.tile(np.arange(places, dtype="uint16"), (len(elements), 1))
        else:
            orders = orders[going]
        rows = np.arange(len(elements))
        orders[rows, swap] = orders[:, level]
    return lowest.reshape(-1, places)
