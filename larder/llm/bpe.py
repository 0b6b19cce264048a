"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

Each piece of a text starts as single bytes.  The tree holds, for every position
that starts a token, the rank of the token it would form with its right
neighbour; the root names the leftmost pair of the lowest rank.  A merge changes
three leaves (the merged token, its left neighbour, the token that vanished), so
a piece of n bytes takes O(n log n) steps however long it is.  The trees of many
pieces take each step together, as rows of one array.

Results: a null or empty text has no tokens.  Equal texts get equal tokens, rows
are never merged or dropped, and columns other than the two named are not read.
"""

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.blocks import Block, gather, text_blocks
from larder.llm.pieces import PieceValues, byte_level_starts, code_points

NO_PAIR = 1 << 62
TREE_CELLS = 1 << 21


class MergeTrees:
    """Merges the bytes of many pieces at once, each in a segment tree of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), NO_PAIR], dtype=np.int64)
        self.pair_ranks = np.array([pairs.get(key, 0) for key in self.pairs.tolist()], dtype=np.int64)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece, as merging the leftmost pair of lowest rank again and again gives them."""
        found: list = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                found[i] = [self.ranks[piece]]
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, TREE_CELLS // width)
            for some in (members[k : k + step] for k in range(0, len(members), step)):
                for i, ids in zip(some, self._merge([pieces[i] for i in some], width), strict=True):
                    found[i] = ids
        return found

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position of a pair, so that the smallest is the leftmost pair of lowest rank."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at] * width + position, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        count = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(count, width)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        # One column more than positions: the neighbour of the last token, which forms no pair.
        ids = np.full((count, width + 1), -1, dtype=np.int64)
        ids[:, :width] = np.where(np.arange(width) < lengths[:, None], self.byte_ids[data], -1)
        following = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR, dtype=np.int64)
        tree[:, width:] = self._leaf(ids[:, :-1], ids[:, 1:], np.arange(width), width)
        node = width
        while node > 1:
            node >>= 1
            tree[:, node : 2 * node] = np.minimum(tree[:, 2 * node : 4 * node : 2], tree[:, 2 * node + 1 : 4 * node : 2])

        def put(rows: np.ndarray, position: np.ndarray, value: np.ndarray | int) -> None:
            node = position + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            gone = following[rows, left]
            after = following[rows, gone]
            ids[rows, left], ids[rows, gone] = rank, -1
            following[rows, left], before[rows, after] = after, left
            put(rows, gone, NO_PAIR)
            put(rows, left, self._leaf(rank, ids[rows, after], left, width))
            inner = before[rows, left] >= 0
            some, earlier = rows[inner], before[rows, left][inner]
            put(some, earlier, self._leaf(ids[some, earlier], rank[inner], earlier, width))
            rows = rows[tree[rows, 1] != NO_PAIR]
        kept = ids >= 0
        bounds = np.cumsum(kept.sum(axis=1))[:-1]
        return [x.tolist() for x in np.split(ids[kept], bounds)]


class BytePairCodec:
    """Encodes and decodes blocks of texts with the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        trees = MergeTrees(self.ranks)
        self.values = PieceValues(lambda texts: trees.encode([t.encode() for t in texts]), np.int32)
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = _runs(tokens)
        self.token_numbers = _runs([b"%d " % i for i in range(len(tokens))])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, and where each text's ids start among them."""
        text, codes, offsets = code_points(block)
        starts = byte_level_starts(codes, offsets)
        places = self.values.find(text, codes, starts)
        ids, bounds = gather(self.values.pool, self.values.offsets, places)
        return ids, bounds[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each id's bytes start."""
        return gather(*self.token_bytes, ids)


def _runs(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)])
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), offsets.astype(np.int64)


@lru_cache(maxsize=2)
def codec(rank_file: str) -> BytePairCodec:
    """A worker's codec, kept between its tasks."""
    return BytePairCodec(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and ``ids``, an array of integers.

    ``rank_file`` must lie at the same path on every worker.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = codec(rank_file).encode(block)
                arrays = [batch.column(0)[block.rows], pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The inverse of :func:`encode_texts`: the id column and ``text``; null ids give an empty text.

    Ids cut within a character give U+FFFD in place of its broken bytes.
    """
    schema = T.StructType([encoded.schema[id_col], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                codec(rank_file).decode(np.array(ids or [], dtype=np.int64))[0].tobytes().decode("utf-8", "replace")
                for ids in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(id_col, ids_col).mapInArrow(decode, schema)


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again; return digests of both instead of the ids.

    Columns: the id column, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space), ``decoded_sha256`` (of the decoded bytes) and
    ``round_trip`` (whether the decoded bytes are the text's).
    """
    schema = T.StructType(
        [
            docs.schema[id_col],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
            T.StructField("round_trip", T.BooleanType()),
        ]
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                coder = codec(rank_file)
                ids, bounds = coder.encode(block)
                numbers, number_at = gather(*coder.token_numbers, ids)
                decoded, byte_at = coder.decode(ids)
                same = np.array_equal(byte_at[bounds], block.offsets) and np.array_equal(decoded, block.data)
                rows = []
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = decoded[byte_at[a] : byte_at[b]]
                    number = numbers[number_at[a] : max(number_at[a], number_at[b] - 1)]
                    exact = same or np.array_equal(own, block.data[block.offsets[k] : block.offsets[k + 1]])
                    rows.append((hashlib.sha256(number).hexdigest(), hashlib.sha256(own).hexdigest(), exact))
                columns = [pa.array(x) for x in zip(*rows, strict=True)]
                arrays = [batch.column(0)[block.rows], pa.array(np.diff(bounds)), *columns]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(digests, schema)
