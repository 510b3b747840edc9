"""Encoding whole texts with a byte-level BPE of the ``tokenizers`` library, each distinct word once.

The tokenizer's split pattern treats words independently, so a text's ids are the ids of its
pieces in order. Pieces are cut only where the pattern always cuts (before a space that a
visible character follows, around a lone line feed, between a Latin letter and punctuation),
looked up in a cache, and given to the library when they are new. A special token's string is a
piece of its own and gets that token's id, as in the library's plain ``encode`` call.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reviewlens.llm.arrays import IS_SPACE, Run, runs

#: Distinct pieces a worker remembers; the cache starts anew beyond it, which changes no result.
CACHED_PIECES = 3 << 19

_BYTES = np.arange(256)
#: First bytes of characters that may be white space beyond ASCII.
_MAYBE_SPACE = IS_SPACE | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_VISIBLE = ~IS_SPACE & (_BYTES < 0x80)
_LETTER = np.isin(_BYTES, [*range(65, 91), *range(97, 123)])
_PUNCTUATION = np.isin(_BYTES, np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def _drops_white_space(kind: dict) -> bool:
    """Whether a split pattern picks out the words and nothing between them counts."""
    first = (kind.get("pretokenizers") or [{}])[0]
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert", False)


class Encoder:
    """``ids(run)`` gives the token ids of a run of texts and how many each text has."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [token["content"].encode() for token in spec["added_tokens"]]
        kind = spec["pre_tokenizer"] or {}
        self.by_word = (
            spec["normalizer"] is None and kind.get("type") == "ByteLevel"
            and kind.get("use_regex", True) and not kind.get("add_prefix_space", True)
        ) or _drops_white_space(kind)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # of known pieces, in order; 64 bits name a piece
        self.codes = np.empty(0, np.int32)
        self.flat = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int32)  # piece i's ids end at ends[i + 1]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, used = len(self.hashes), self.ends[len(self.hashes)]
        while n + len(found) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while used + lengths.sum() > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        self.flat[used : used + lengths.sum()] = np.fromiter((i for x in found for i in x), np.uint32, lengths.sum())
        self.ends[n + 1 : n + len(found) + 1] = used + np.cumsum(lengths)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.codes = np.insert(self.codes, at, n + order)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def _special_places(self, run: Run) -> list[tuple[int, int]]:
        """Where special tokens' strings begin and end, each within one text."""
        raw, found = run.data.tobytes(), []
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                to = at + len(token)
                if np.searchsorted(run.offsets, at, "right") == np.searchsorted(run.offsets, to, "left"):
                    found.append((at, to))
                at = raw.find(token, to)
        return found

    def ids(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        data, n = run.data, len(run.data)
        cut = np.zeros(n + 1, bool)
        cut[run.offsets] = True
        if self.by_word and n > 1:
            special = self._special_places(run)
            seen = data.copy() if special else data
            for at, to in special:
                seen[at:to] = 0x20
            cut[:-2] |= (seen[:-1] == 0x20) & ~_MAYBE_SPACE[seen[1:]]
            cut[1:-1] |= _LETTER[seen[:-1]] & _PUNCTUATION[seen[1:]]
            lone = np.flatnonzero((seen[1:-1] == 0x0A) & _VISIBLE[seen[:-2]] & ~_MAYBE_SPACE[seen[2:]]) + 1
            cut[lone] = cut[lone + 1] = True
            for at, to in special:
                cut[at + 1 : to] = False
                cut[at] = cut[to] = True
        borders = np.flatnonzero(cut)
        if len(borders) < 2:
            return np.empty(0, np.uint32), np.zeros(len(run), np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        words = coded.dictionary
        (own,) = runs(words, len(data) + 1)
        hashes = own.hashes(own.offsets[:-1], own.offsets[1:])
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        at, known = self._find(hashes)
        if not known.all():
            self._learn(hashes[~known], words.filter(pa.array(~known)).to_pylist())
            at, _ = self._find(hashes)
        code = self.codes[at][coded.indices.to_numpy()]
        begin = self.ends[code]
        lengths = self.ends[code + 1] - begin
        ends = np.cumsum(lengths, dtype=np.int32)  # a run has fewer ids than bytes
        ids = self.flat[np.arange(ends[-1], dtype=np.int32) + np.repeat(begin - ends + lengths, lengths)]
        upto = np.concatenate([[0], ends])[np.searchsorted(borders, run.offsets)]
        return ids, np.diff(upto).astype(np.int64)


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(file)


def default_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
