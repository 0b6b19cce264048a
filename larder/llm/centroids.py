"""K-means clustering of integer vectors over blocks with zone maps.

The vectors are put in the order of a Hilbert curve through their space and cut into
blocks of neighbours.  Each block keeps its vectors and the smallest and largest value
of every component: its box.  A centroid that is further from the whole box than another
one is from the box's farthest corner cannot be the nearest to any vector inside, so
only the remaining candidates are compared, exactly, with the block's vectors.

Blocks are written once and read by every round; a round returns only the sums of each
cluster.  Equal vectors may lie in several tasks, so many copies of one do not crowd any.

Results: vectors that are null, of another size, or hold a null or a number that is not
finite take no part.  Ties go to the centroid with the smaller number.  Repeated rows
count as often as they occur.  With fewer vectors than centroids asked for, every vector
starts one; without vectors there are no rows.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.integer_vectors import finite, list_column, whole_numbers
from larder.workspace import new_work_dir

BLOCK_ROWS = 256
#: Bits of every component that place a vector on the curve.
CURVE_BITS = 4


class Clusters(NamedTuple):
    """The rows with ``cluster`` and ``distance``, the final centroids and the distance summed over each cluster."""

    rows: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def curve_keys(points: np.ndarray, low: int, high: int) -> list[bytes]:
    """Each point's place on a Hilbert curve through the cube from ``low`` to ``high``, as bytes that sort alike."""
    cells = (points.T - low) * (1 << CURVE_BITS) // (high - low + 1)
    for bit in reversed(range(1, CURVE_BITS)):
        below = (1 << bit) - 1
        for axis in cells:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turned = np.zeros_like(cells[-1])
    for bit in range(1, CURVE_BITS):
        turned ^= (cells[-1] >> bit & 1) * ((1 << bit) - 1)
    cells ^= turned
    bits = [cells >> bit & 1 for bit in reversed(range(CURVE_BITS))]
    return [row.tobytes() for row in np.packbits(np.concatenate(bits).T.astype(np.uint8), axis=1)]


def write_blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Sort ``id`` and ``vector`` along the curve and write them as blocks with their boxes."""
    spark = vectors.sparkSession
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (int(np.floor(scale * float(x or 0))) for x in ends)
    id_type = vectors.schema["id"].dataType
    placed = T.StructType([*vectors.schema.fields, T.StructField("place", T.BinaryType())])
    box = [T.StructField(name, T.BinaryType()) for name in ("points", "least", "most")]
    blocks = T.StructType([T.StructField("ids", T.ArrayType(id_type)), *box])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = curve_keys(whole_numbers(batch.column(1), size, scale), low, high)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=placed.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column(1), size, scale).astype(np.int32)
            parts = [points[i : i + BLOCK_ROWS] for i in range(0, len(points), BLOCK_ROWS)]
            each = lambda of: pa.array([of(part).tobytes() for part in parts], pa.binary())
            arrays = [each(lambda x: x), each(lambda x: x.min(axis=0)), each(lambda x: x.max(axis=0))]
            yield pa.RecordBatch.from_arrays([list_column(batch.column(0), BLOCK_ROWS), *arrays], names=blocks.names)

    folder = new_work_dir(spark, "vector-blocks")
    # Equal vectors share a place; the id's hash lets the ranges part them.
    ordered = vectors.mapInArrow(place, placed).repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place")
    ordered.select("id", "vector").mapInArrow(cut, blocks).write.parquet(folder)
    return spark.read.schema(blocks).parquet(folder)


def candidates(least: np.ndarray, most: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some point of a box, in ascending order."""
    outside = np.maximum(np.maximum(least - centroids, centroids - most), 0)
    farthest = np.maximum(np.abs(centroids - least), np.abs(centroids - most))
    return np.flatnonzero((outside**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its points, their nearest centroids and the squared distances."""
    size = centroids.shape[1]
    for points, least, most in zip(*(batch.column(name).to_pylist() for name in ("points", "least", "most")), strict=True):
        points, least, most = (np.frombuffer(x, np.int32).reshape(-1, size).astype(float) for x in (points, least, most))
        near = candidates(least, most, centroids)
        # |p - c|^2 without |p|^2: whole numbers that a double holds exactly, in any order of adding.
        distances = (centroids[near] ** 2).sum(axis=1) - 2 * points @ centroids[near].T
        best = distances.argmin(axis=1)
        squared = (points**2).sum(axis=1) + distances[np.arange(len(points)), best]
        yield points, near[best], squared.astype(np.int64)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """How many vectors are nearest to each centroid, and the sums of their components."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for points, nearest, _ in assign(batch, centroids):
                member = nearest == np.arange(k)[:, None]
                counts += member.sum(axis=1)
                sums += (member.astype(float) @ points).astype(np.int64)
        arrays = [pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["cluster", "n", "sums"])

    parts = blocks.select("points", "least", "most").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(size)))
    rows = parts.where("n > 0").groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("sums")).collect()
    return {row.cluster: (row.n, row.sums) for row in rows}


def cluster_vectors(
    vectors: DataFrame,
    size: int,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """Cluster the vectors of ``size`` components, each taken as ``floor(scale * x)``.

    The vectors whose seeded id has the smallest SHA-256 start the centroids.  Each round
    moves every centroid that has vectors to the floor of their mean.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where((F.size("vector") == size) & finite(F.col("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    starts = pa.array([row.vector for row in first], pa.list_(pa.float64()))
    centroids = whole_numbers(starts, size, scale).astype(float)
    id_field = T.StructField(id_col, rows.schema["id"].dataType)
    found = T.StructType([id_field, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not first:
        return Clusters(vectors.sparkSession.createDataFrame([], found), centroids.astype(np.int64), [])
    blocks = write_blocks(rows, size, scale)
    for _ in range(rounds):
        before = centroids.copy()
        for cluster, (n, sums) in cluster_sums(blocks, centroids).items():
            centroids[cluster] = [total // n for total in sums]
        if (centroids == before).all():
            break

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, squared = (np.concatenate(x) for x in zip(*assign(batch, centroids), strict=True))
                ids = batch.column("ids").flatten()
                arrays = [ids, pa.array(nearest.astype(np.int32)), pa.array(squared)]
                yield pa.RecordBatch.from_arrays(arrays, names=found.names)

    labelled = blocks.mapInArrow(label, found)
    sums = {row.cluster: row.total for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    return Clusters(labelled, centroids.astype(np.int64), [sums.get(i, 0) for i in range(len(centroids))])


def digest(numbers: np.ndarray) -> str:
    """The SHA-256 of whole numbers written in decimal, parted by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
