"""A two-level n-gram trie in Elias-Fano form: about four bytes per n-gram, readable in place.

A rising sequence of ``n`` numbers below ``u`` is kept as its low bits, side by side, and its high
bits, in unary: about ``2 + log2(u / n)`` bits per number. The trie has three such sequences: the
contexts, pointers to where each one's words begin, and the words, each made relative to its
context so that the whole level rises. A byte per n-gram holds its probability on a log scale.
"""

from __future__ import annotations

import numpy as np

#: Probabilities are kept to within 2%, down to about 4e-9.
STEP = 0.033
ABSENT = 0


def encode(values: np.ndarray, universe: int) -> bytes:
    """Rising numbers below ``universe`` in Elias-Fano form."""
    n = len(values)
    low = max(0, (universe // max(n, 1)).bit_length() - 1)
    bits = (values.astype(np.uint64)[:, None] >> np.arange(low, dtype=np.uint64)).astype(np.uint8) & 1
    high = np.zeros(n + (universe >> low) + 1, np.uint8)
    high[(values >> low).astype(np.int64) + np.arange(n)] = 1
    lows, highs = np.packbits(bits, bitorder="little"), np.packbits(high, bitorder="little")
    return np.array([n, low, len(lows), len(highs)], "<i8").tobytes() + lows.tobytes() + highs.tobytes()


def decode(data: np.ndarray) -> tuple[np.ndarray, int]:
    """The numbers that ``encode`` wrote at the start of ``data``, and how many bytes they took."""
    n, low, lows, highs = np.frombuffer(data[:32].tobytes(), "<i8").tolist()
    at = 32 + lows
    high = np.flatnonzero(np.unpackbits(data[at : at + highs], bitorder="little")) - np.arange(n)
    values = high.astype(np.int64) << low
    if low:
        bits = np.unpackbits(data[32:at], bitorder="little")[: n * low].reshape(n, low)
        own = np.zeros((n, 8), np.uint8)
        own[:, : -(-low // 8)] = np.packbits(bits, axis=1, bitorder="little")
        values |= own.view("<i8").reshape(-1)
    return values, at + highs


def quantize(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(255 + np.log10(probability) / STEP), 1, 255).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    """Probabilities of codes; absent n-grams have none."""
    return np.where(codes == ABSENT, 0.0, 10.0 ** ((codes.astype(float) - 255) * STEP))


def build(contexts: np.ndarray, words: np.ndarray, probabilities: np.ndarray, universe: int) -> bytes:
    """A trie of n-grams sorted by context, then word; ids lie below ``universe``."""
    own, first = np.unique(contexts, return_index=True)
    place = np.searchsorted(own, contexts)
    parts = [
        encode(own, universe), encode(np.append(first, len(words)), len(words) + 1),
        encode(place * universe + words, max(len(own), 1) * universe), quantize(probabilities).tobytes(),
    ]
    return np.array([universe], "<i8").tobytes() + b"".join(parts)


class Trie:
    """Looks n-grams up in what ``build`` made, for example a memory-mapped file."""

    def __init__(self, data: np.ndarray):
        self.universe = int(np.frombuffer(data[:8].tobytes(), "<i8")[0])
        at, levels = 8, []
        for _ in range(3):
            level, size = decode(data[at:])
            levels.append(level)
            at += size
        self.contexts, self.pointers, self.words = levels
        self.codes = data[at : at + len(self.words)]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The codes of n-grams, ``ABSENT`` for those that the trie does not have."""
        out = np.zeros(len(words), np.uint8)
        if not len(self.words):
            return out
        place = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        wanted = place * self.universe + words
        at = np.searchsorted(self.words, wanted)  # the word's successor among those of its context
        there = (self.contexts[place] == contexts) & (at < self.pointers[place + 1])
        there[there] = self.words[at[there]] == wanted[there]
        out[there] = self.codes[at[there]]
        return out
