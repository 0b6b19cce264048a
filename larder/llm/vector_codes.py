"""Compress vectors to one code per part (product quantization) through value dictionaries.

Each vector is cut into equal parts, and every part is replaced by the number of the
nearest entry in that part's codebook.  The vectors are first written as blocks in which
every dimension has a dictionary of its distinct whole numbers and one dictionary code
per vector.  To compare a part with all entries, the squared differences of each distinct
number to the entries are tabulated once per block; the distances of its vectors are then
gathered by their codes and added up.

A training round returns only counts and sums per codebook entry.

Results: vectors that are null or empty, that hold a null or a number that is not finite,
or whose size is not the most frequent one (of several, the smallest) take no part.  Ties
go to the entry with the lower number.  Repeated rows count as often as they occur.  With
fewer vectors than entries asked for, every vector gives one; without vectors there are
no rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.integer_vectors import finite, list_column, whole_numbers
from larder.workspace import new_work_dir

BLOCK_ROWS = 2048


class Coded(NamedTuple):
    """The rows with ``code`` (one byte per part) and ``error``, and the codebooks: part, entry, place in the part."""

    rows: DataFrame
    codebooks: np.ndarray


def write_dictionaries(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Write ``vector`` and the column ``row`` as blocks of dictionary codes."""
    spark = rows.sparkSession
    numbers = [T.StructField(name, T.BinaryType()) for name in ("values", "sizes", "codes")]
    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), *numbers])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column("vector"), size, scale)
            blocks = []
            for i in range(0, len(points), BLOCK_ROWS):
                found = [np.unique(column, return_inverse=True) for column in points[i : i + BLOCK_ROWS].T]
                values, codes = zip(*found, strict=True)
                sizes = np.array([len(x) for x in values], np.int32)
                blocks.append((np.concatenate(values).astype(np.int32), sizes, np.stack(codes).astype(np.uint16)))
            arrays = [pa.array([block[part].tobytes() for block in blocks], pa.binary()) for part in range(3)]
            yield pa.RecordBatch.from_arrays([list_column(batch.column("row"), BLOCK_ROWS), *arrays], names=schema.names)

    folder = new_work_dir(spark, "vector-dictionaries")
    rows.select("row", "vector").mapInArrow(encode, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def nearest_entries(
    batch: pa.RecordBatch, codebooks: np.ndarray
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """For each block: every dimension's numbers, and each part's nearest entry and squared distance by part and vector."""
    parts, _, width = codebooks.shape
    for values, sizes, codes in zip(*(batch.column(name).to_pylist() for name in ("values", "sizes", "codes")), strict=True):
        ends = np.cumsum(np.frombuffer(sizes, np.int32))
        dictionaries = np.split(np.frombuffer(values, np.int32).astype(np.int64), ends[:-1])
        codes = np.frombuffer(codes, np.uint16).reshape(len(dictionaries), -1)
        entries, errors = np.empty((2, parts, codes.shape[1]), np.int64)
        for part in range(parts):
            distances = np.zeros((codes.shape[1], codebooks.shape[1]), np.int64)
            for place in range(width):
                dimension = part * width + place
                table = (dictionaries[dimension][:, None] - codebooks[part, :, place]) ** 2
                distances += table[codes[dimension]]
            entries[part] = distances.argmin(axis=1)
            errors[part] = distances[np.arange(len(distances)), entries[part]]
        yield [own[code] for own, code in zip(dictionaries, codes, strict=True)], entries, errors


def moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry becomes the floor of the mean of its parts."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for numbers, nearest, _ in nearest_entries(batch, codebooks):
                for part in range(parts):
                    counts[part] += np.bincount(nearest[part], minlength=entries)
                    for place in range(width):
                        own = numbers[part * width + place]
                        sums[part, :, place] += np.bincount(nearest[part], own, entries).astype(np.int64)
        arrays = [np.arange(parts * entries, dtype=np.int32), counts.ravel()]
        listed = pa.array(sums.reshape(-1, width).tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), listed], names=["entry", "n", "sums"])

    found = blocks.select("values", "sizes", "codes").mapInArrow(add, "entry int, n long, sums array<long>")
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
    after = codebooks.copy()
    for row in found.where("n > 0").groupBy("entry").agg(F.sum("n").alias("n"), totals.alias("sums")).collect():
        after[divmod(row.entry, entries)] = [total // row.n for total in row.sums]
    return after


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Coded:
    """Train codebooks on all vectors, each component taken as ``floor(scale * x)``, and code every vector.

    The vectors with the smallest ids give the first entries.  ``rows`` has all columns of
    ``vectors`` but the vector, in the struct ``row``.
    """
    if entries > 256:
        raise ValueError("a code is one byte: use at most 256 entries")
    others = F.struct(*(F.col(f"`{name}`") for name in vectors.columns if name != vector_col))
    rows = vectors.select(others.alias("row"), F.col(vector_col).alias("vector"))
    rows = rows.where((F.size("vector") > 0) & finite(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    more = [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    schema = T.StructType([rows.schema["row"], *more])
    if not common:
        return Coded(vectors.sparkSession.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64))
    size = common["size"]
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    rows = rows.where(F.size("vector") == size)
    first = rows.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(entries).collect()
    starts = whole_numbers(pa.array([row.vector for row in first], pa.list_(pa.float64())), size, scale)
    codebooks = np.ascontiguousarray(starts.reshape(len(first), parts, -1).transpose(1, 0, 2))
    blocks = write_dictionaries(rows, size, scale)
    for _ in range(rounds):
        codebooks = moved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, errors = zip(*nearest_entries(batch, codebooks), strict=True)
                codes = [row.tobytes() for row in np.concatenate(nearest, axis=1).T.astype(np.uint8)]
                total = np.concatenate(errors, axis=1).sum(axis=0)
                arrays = [batch.column("rows").flatten(), pa.array(codes, pa.binary()), pa.array(total)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return Coded(blocks.mapInArrow(encode, schema), codebooks)
