"""Cut texts into the pieces that a tokenizer treats on their own, and treat each distinct piece once.

A byte-pair tokenizer never merges across the pieces of its split pattern, so a
text's tokens are its pieces' tokens one after the other.  Words repeat, hence a
worker keeps what it has computed for the pieces seen so far, up to a fixed
number of them; past that it starts afresh, which costs time only.
"""

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from larder.llm.blocks import Block, mixed, segment_hashes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Unicode's White_Space property.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), dtype=np.uint8
    )
    classes[[ord(c) for c in SPACES]] = SPACE
    return classes


def code_points(block: Block) -> tuple[str, np.ndarray, np.ndarray]:
    """A block's texts as one string, its code points, and where each text starts in them."""
    text = block.data.tobytes().decode("utf-8")
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if len(codes) == len(block.data):
        return text, codes, block.offsets
    before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    return text, codes, before[block.offsets]


def edges(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first character of every text that has one."""
    first = np.zeros(len(codes), dtype=bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return first


def byte_level_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    r"""Where the matches of the byte-level split pattern start.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``:
    runs of one class, each with one space before it if there is one; the rest
    of the white space is a piece of its own; English contractions are cut off.
    """
    if not len(codes):
        return np.empty(0, dtype=np.int64)
    kind = character_classes()[codes]
    first = edges(codes, offsets)
    last = np.append(first[1:], True)
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters leaves its run; a plain space joins what follows.
    leaves = (kind == SPACE) & ~last
    leaves[:-1] &= kind[1:] != SPACE
    starts |= leaves
    joins = np.flatnonzero(leaves & (codes == ord(" ")))
    starts[joins + 1] = False
    marks = np.flatnonzero((codes == ord("'")) & starts)
    if len(marks):
        ends = np.append(np.flatnonzero(first)[1:], len(codes))
        stops = ends[np.searchsorted(ends, marks, side="right")]
        for mark, stop in zip(marks.tolist(), stops.tolist(), strict=True):
            after = "".join(map(chr, codes[mark + 1 : min(mark + 3, stop)].tolist()))
            if size := next((len(x) for x in CONTRACTIONS if after.startswith(x)), 0):
                starts[mark + 1] = False
                if mark + size + 1 < stop:
                    starts[mark + size + 1] = True
    return np.flatnonzero(starts)


class PieceValues:
    """What a function gives for each distinct piece: a run of numbers, kept in one pool."""

    def __init__(self, compute: Callable[[list[str]], list], dtype: type, most: int = 1_000_000):
        self.compute, self.dtype, self.most = compute, dtype, most
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.pool = np.empty(1 << 16, dtype=self.dtype)
        self.offsets = np.zeros(1 << 14, dtype=np.int64)

    def _add(self, hashes: list[int], values: list) -> None:
        count, lengths = len(self.known), np.fromiter(map(len, values), dtype=np.int64, count=len(values))
        bounds = self.offsets[count] + np.cumsum(lengths)
        if count + len(values) >= len(self.offsets):
            self.offsets = np.concatenate([self.offsets, np.zeros(len(self.offsets) + len(values), dtype=np.int64)])
        if bounds[-1] > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty(bounds[-1], dtype=self.dtype)])
        self.pool[self.offsets[count] : bounds[-1]] = np.fromiter(
            (x for value in values for x in value), dtype=self.dtype, count=int(lengths.sum())
        )
        self.offsets[count + 1 : count + 1 + len(values)] = bounds
        self.known.update(zip(hashes, range(count, count + len(values)), strict=True))

    def find(self, text: str, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The place of each piece's value in the pool's offsets."""
        if not len(starts):
            return np.empty(0, dtype=np.int64)
        if len(self.known) > self.most:
            self.clear()
        hashes = segment_hashes(mixed(codes.astype(np.uint64) + np.uint64(1)), starts)
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        missing = [i for i, key in enumerate(keys) if key not in self.known]
        if missing:
            begin = example[missing]
            end = np.append(starts, len(codes))[begin + 1]
            texts = [text[a:b] for a, b in zip(starts[begin].tolist(), end.tolist(), strict=True)]
            self._add([keys[i] for i in missing], self.compute(texts))
        return np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))[inverse]
