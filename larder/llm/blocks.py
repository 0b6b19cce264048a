"""Work on the texts of an Arrow batch as a few large arrays instead of one object per word.

A batch is cut into blocks of whole texts (about ``BLOCK_BYTES`` each, more only
when one text alone is longer), so memory follows the block, not the batch.
Words and other segments are named by 64-bit hashes; two different segments
share a hash with a chance of about 2**-64 per pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)


class Block(NamedTuple):
    """Some whole texts of a batch: their rows, their UTF-8 bytes and where each text starts."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text."""
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(length: int) -> np.ndarray:
    """The first ``length`` powers of an odd 64-bit base, kept between calls."""
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 2 * len(_powers), 1024), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each run ``starts[i]:starts[i + 1]`` of 64-bit values; zeros at its end do not count."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    weighted = values[starts[0] :] * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(weighted, starts - starts[0]))


def byte_values(separators: bytes) -> np.ndarray:
    """One value per byte: zero for separators, the same for both cases of an ASCII letter."""
    values = _BYTE_VALUES.copy()
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[np.frombuffer(separators, dtype=np.uint8)] = 0
    return values


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Words parted by white space, and words of digits, letters and non-ASCII characters only.
SPACED_WORDS = byte_values(WHITE_SPACE)
PLAIN_WORDS = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(block: Block, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a block in order, and where each text's words start among them."""
    coded = values[block.data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    return segment_hashes(coded, starts), np.searchsorted(starts, block.offsets)


def gather(pool: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``pool[offsets[i]:offsets[i + 1]]`` for each i of ``index``; also where each run starts."""
    starts = offsets[index]
    lengths = offsets[index + 1] - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return pool[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds
