"""Token ids of a corpus as compact binary blocks with access to single documents.

The documents are encoded once, and only their ids are put in order.  A zstandard
dictionary is trained on the serialized id arrays of short documents, kept beside the
blocks and shared by all of them.  Every document is then one compressed frame of its own.
Frames lie one after the other in blocks, in ascending document order; a block
keeps the dictionary's hash and, for every document, its id, its offset and its
number of ids, so one document is read by decompressing its frame alone.  The
blocks are rows of a Parquet table: Spark commits the files of finished tasks only,
and a filter on ids skips the blocks that cannot hold them.

Results: a null or empty text is the end id alone.  Documents without an id come
first; documents with the same id follow each other by their tokens.  Columns
other than the two named are not read.
"""

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from larder.llm.blocks import Block, gather, text_blocks
from larder.llm.pieces import PieceValues, byte_level_starts, code_points
from larder.workspace import new_work_dir

#: Target size of a block before compression.
FRAME_BYTES = 4 << 20
#: Kept once for all blocks: the dictionary and the byte layout of an id.
SETTINGS = "dictionary binary, id_type string"


class LibraryEncoder:
    """Gives the ids of the tokenizers library, asking it once per distinct piece of its byte-level split."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.values = PieceValues(self._encode, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, each with the end id, and where each text's ids start."""
        text, codes, offsets = code_points(block)
        if any(token in text for token in self.added):
            # Added tokens are found before the split; such a block goes to the library text by text.
            found = self._encode([text[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
            ids = np.fromiter((i for x in found for i in x), dtype=np.int64, count=int(bounds[-1]))
        else:
            starts = byte_level_starts(codes, offsets)
            places = self.values.find(text, codes, starts)
            ids, bounds = gather(self.values.pool, self.values.offsets, places)
            bounds = bounds[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id).astype(self.id_type), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> LibraryEncoder:
    """A worker's encoder, kept between its tasks."""
    return LibraryEncoder(tokenizer_file)


class TokenFiles(NamedTuple):
    """A written corpus: its folder, the shared dictionary and the type of its ids."""

    path: str
    dictionary: bytes
    id_type: str


def train_dictionary(encoded: DataFrame, samples: int, longest: int, size: int) -> bytes:
    """Train the shared dictionary on at most ``samples`` documents whose ids take at most ``longest`` bytes.

    Short documents gain most from it.  They are chosen by the hash of their ids; the
    dictionary changes sizes only, never what is read back.  With too few of them there
    is no dictionary (empty bytes).
    """
    short = encoded.where(F.octet_length("ids") <= longest).select("ids")
    arrays = [row.ids for row in short.orderBy(F.xxhash64("ids")).limit(samples).collect()]
    if sum(map(len, arrays)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, [bytes(ids) for ids in arrays]).as_bytes()


def encoded_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Encode every document once: ``id`` and its serialized ``ids``, written to a work folder."""
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = encoder(tokenizer_file).encode(block, end_id)
                arrays = [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], pa.array(arrays, pa.binary())], names=schema.names
                )

    folder = new_work_dir(spark, "token-ids")
    docs.select(id_col, text_col).mapInArrow(encode, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    samples: int = 2000,
    longest: int = 2000,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> TokenFiles:
    """Encode all documents and write them in ascending order of their ids, with all that reading them needs.

    ``tokenizer_file`` must lie at the same path on the driver and every worker, and
    split text by the byte-level pattern.
    """
    path = path or new_work_dir(docs.sparkSession, "token-files")
    encoded = encoded_documents(docs, tokenizer_file, end_id, id_col, text_col)
    dictionary, id_type = train_dictionary(encoded, samples, longest, dictionary_bytes), encoder(tokenizer_file).id_type
    digest = hashlib.sha256(dictionary).hexdigest()
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("dictionary_sha256", T.StringType()),
            T.StructField("first_id", id_field.dataType),
            T.StructField("last_id", id_field.dataType),
            T.StructField("ids", T.ArrayType(id_field.dataType)),
            T.StructField("n_tokens", T.ArrayType(T.LongType())),
            T.StructField("offsets", T.ArrayType(T.LongType())),
            T.StructField("frames", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=level, write_content_size=True, **shared)
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // FRAME_BYTES)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
                names, arrays = (batch.column(i)[first:last] for i in range(2))
                if not len(names):
                    continue
                frames = [compressor.compress(ids.as_buffer()) for ids in arrays]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in frames])])
                counts = sizes[first:last] // id_type.itemsize
                row = [part, written, digest, names[0].as_py(), names[-1].as_py()]
                lists = [names, pa.array(counts), pa.array(offsets)]
                columns = [pa.array([x]) for x in row[:3]] + [pa.array([x], names.type) for x in row[3:]]
                columns[0] = columns[0].cast(pa.int32())
                columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([b"".join(frames)], pa.binary())], names=schema.names)
                written += int(counts.sum())

    spark = docs.sparkSession
    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "ids")
    ordered.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(dictionary, id_type.str)], SETTINGS).coalesce(1).write.parquet(f"{path}/settings")
    return TokenFiles(path, dictionary, id_type.str)


def open_token_files(spark: SparkSession, path: str) -> TokenFiles:
    """A corpus that was written earlier, from its folder alone."""
    settings = spark.read.parquet(f"{path}/settings").first()
    return TokenFiles(path, bytes(settings.dictionary), settings.id_type)


def read_blocks(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """The blocks with ``start``: how many ids of the corpus lie before each."""
    blocks = spark.read.parquet(f"{files.path}/blocks")
    # One total per written file; their running sum is the start of each.
    totals = blocks.groupBy("part").agg(
        F.max(F.col("part_start") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size")
    )
    before, starts = 0, []
    for row in totals.orderBy("part").toLocalIterator():
        starts.append((row["part"], before))
        before += row["size"]
    # One row per written file, which the driver has just held.
    parts = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    return blocks.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def decode_frames(blocks: DataFrame, files: TokenFiles, each, fields: list[T.StructField], wanted=None) -> DataFrame:
    """Decompress the documents' frames and return ``each(ids)`` for every one, with its id, start and length."""
    id_type = blocks.schema["first_id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            *fields,
        ]
    )
    digest = hashlib.sha256(files.dictionary).hexdigest()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(files.dictionary)} if files.dictionary else {}
        decompressor = zstandard.ZstdDecompressor(**shared)
        for batch in batches:
            for own, start, ids, sizes, offsets, frames in zip(*(batch.column(i) for i in range(6)), strict=True):
                if own.as_py() != digest:
                    raise ValueError("the block was written with another dictionary")
                names, sizes, offsets = ids.values, sizes.values.to_numpy(), offsets.values.to_numpy()
                starts = start.as_py() + np.cumsum(sizes) - sizes
                data = memoryview(frames.as_buffer())
                places = range(len(names)) if wanted is None else [i for i, x in enumerate(names) if x.as_py() == wanted]
                read = [
                    each(np.frombuffer(decompressor.decompress(data[offsets[i] : offsets[i + 1]]), files.id_type))
                    for i in places
                ]
                rows = pa.array(places, pa.int64())
                columns = [names.take(rows), pa.array(starts).take(rows), pa.array(sizes).take(rows)]
                values = zip(*read, strict=True) if read else ([] for _ in fields)
                kinds = [pa.list_(pa.int64()) if isinstance(f.dataType, T.ArrayType) else pa.int64() for f in fields]
                columns += [pa.array(x, kind) for x, kind in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    needed = ["dictionary_sha256", "start", "ids", "n_tokens", "offsets", "frames"]
    return blocks.select(*needed).mapInArrow(unpack, schema)


def read_document(spark: SparkSession, files: TokenFiles, doc_id) -> DataFrame:
    """The token ids of one document; only the blocks that may hold it are read, and only its frame decompressed."""
    near = (F.col("first_id") <= F.lit(doc_id)) & (F.col("last_id") >= F.lit(doc_id))
    field = T.StructField("tokens", T.ArrayType(T.LongType()))
    blocks = spark.read.parquet(f"{files.path}/blocks").where(near).withColumn("start", F.col("part_start"))
    return decode_frames(blocks, files, lambda ids: (ids.tolist(),), [field], doc_id).select("id", "tokens")
