"""Nearest neighbours by inner product with multiprobe p-stable hashing, completed to the exact result.

Vectors are scaled to the longest one and get one more component that makes all
of them equally long; the nearest by distance is then the one with the largest
inner product.  Each hash table cuts a few projections, random but at right
angles, into cells.  A query visits the cells of a table in the order of their estimated
chance to hold near vectors (least squared distance from the query to the middle of the
cell), until they hold the share ``visit`` of the vectors, and in small tables some
multiple of ``k``.  The last place of what it found then settles the rest: every other cell
whose middle and radius allow as large an inner product is searched too.  So nothing is missed,
however long the vectors are and wherever they lie.  What was found is ranked by the exact inner
product in double precision.

Queries meet the rows in blocks, which are hashed once for all queries that come with
them, so no task holds more than one block of each and equal vectors cannot crowd one
task.  Every exact score adds its products in the same order, so equal vectors tie.
Ties go to the smaller id.

Results: vectors without an id, those that are null, empty or zero, that hold a null or a
number that is not finite, or whose length is not the most frequent one take no part.
Rows with the same id count as one; the best score of any of them holds.  A query never
finds its own id.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.integer_vectors import finite

BLOCK_ROWS = 32768
QUERY_ROWS = 32768
#: Rows that a query visits in each table of a small block, for every neighbour asked for.
LEAST_VISITED = 15
#: Queries of a block that are scored at once.
SCORED_QUERIES = 256


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def vectors_of(table: pa.Table, column: str, size: int) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class HashTable(NamedTuple):
    """Rows dealt into cells by a few projections: the cells' places and sizes, each row's cell, and a ball around each cell's rows."""

    lines: np.ndarray
    shift: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    member: np.ndarray
    means: np.ndarray
    radii: np.ndarray


def hash_tables(rows: np.ndarray, longest: float, tables: int, projections: int, width: float) -> list[HashTable]:
    """Hash all rows once per table; ``width`` counts in the spread of a projected vector."""
    scaled = rows / longest
    full = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
    size, random, made = full.shape[1], np.random.default_rng(7), []
    for _ in range(tables):
        lines = np.linalg.qr(random.normal(size=(size, min(projections, size))))[0] * np.sqrt(size) / width
        shift = random.uniform(0, 1, lines.shape[1])
        cells, member = np.unique(np.floor(full @ lines + shift), axis=0, return_inverse=True)
        member = member.ravel()
        sizes, order = np.bincount(member), np.argsort(member, kind="stable")
        firsts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(rows[order], firsts) / sizes[:, None]
        radii = np.maximum.reduceat(np.linalg.norm(rows - means[member], axis=1)[order], firsts)
        made.append(HashTable(lines[:-1], shift, cells, sizes, member, means, radii))
    return made


def probe(queries: np.ndarray, made: list[HashTable], enough: float) -> np.ndarray:
    """Which rows each query finds when it visits cells of each table until they held ``enough`` rows."""
    directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    found = np.zeros((len(queries), len(made[0].member)), dtype=bool)
    for table in made:
        middles, places = table.cells + 0.5, directions @ table.lines + table.shift
        distance = (middles**2).sum(axis=1) - 2 * places @ middles.T
        order = np.argsort(distance, axis=1, kind="stable")
        before = np.cumsum(table.sizes[order], axis=1) - table.sizes[order]
        visits = np.zeros(distance.shape, dtype=bool)
        np.put_along_axis(visits, order, before < enough, axis=1)
        found |= visits.take(table.member, axis=1)
    return found


def within_reach(queries: np.ndarray, table: HashTable, least: np.ndarray) -> np.ndarray:
    """Which rows lie in cells that may hold an inner product of at least ``least`` with each query."""
    most = queries @ table.means.T + np.linalg.norm(queries, axis=1)[:, None] * table.radii
    return (most >= least[:, None]).take(table.member, axis=1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 8,
    projections: int = 12,
    width: float = 3.0,
    visit: float = 0.13,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    rows, asked = (
        frame.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector"))
        )
        for frame in (vectors, queries)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    size, n, longest = common or (0, 0, 1.0)
    rows, asked = (x.where(F.size("vector") == size) for x in (rows, asked))
    n_asked, tasks = asked.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = -(-n // BLOCK_ROWS) or 1
    # Few blocks are searched by several tasks each, with a part of the queries.
    chunks = max(-(-n_asked // QUERY_ROWS), min(-(-tasks // blocks), n_asked // SCORED_QUERIES), 1)

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        frame = frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
        return frame.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, names = left.column("id").to_numpy(), right.column("id").to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(names):
            points, places = vectors_of(left, "vector", size), vectors_of(right, "vector", size)
            made = hash_tables(places, longest, tables, projections, width)
            # The best row of each id counts, so repeated ids take one place among the k.
            by_id = np.argsort(names, kind="stable")
            firsts = np.unique(names[by_id], return_index=True)[1]
            most, largest = min(k, len(firsts)), np.linalg.norm(places, axis=1).max()

        def last_place(scores: np.ndarray) -> np.ndarray:
            best = np.maximum.reduceat(scores[:, by_id], firsts, axis=1) if len(firsts) < len(names) else scores
            return np.partition(best, len(best[0]) - most, axis=1)[:, len(best[0]) - most]

        for first in range(0, len(ids) if len(names) else 0, SCORED_QUERIES):
            own = slice(first, first + SCORED_QUERIES)
            products = points[own] @ places.T
            products[ids[own, None] == names[None]] = -np.inf
            # Matrix products add in any order; rows within their rounding error of the last place stay.
            error = 2 * size * np.finfo(float).eps * np.linalg.norm(points[own], axis=1) * largest
            found_rows = probe(points[own], made, max(visit * len(names), LEAST_VISITED * k))
            least = last_place(np.where(found_rows, products, -np.inf)) - error
            found_rows |= within_reach(points[own], made[0], least - error)
            scores = np.where(found_rows, products, -np.inf)
            least = last_place(scores) - error
            for i, (name, point) in enumerate(zip(ids[own], points[own], strict=True)):
                near = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
                exact = np.cumsum(places[near] * point, axis=1)[:, -1]
                order = np.lexsort((names[near], -exact))
                order = order[np.sort(np.unique(names[near][order], return_index=True)[1])[:most]]
                found.append((np.full(len(order), name), names[near][order], exact[order]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        names = ("query_id", "vec_id", "score")
        return pa.table({name: pa.array(x, kind) for name, x, kind in zip(names, columns, kinds, strict=True)})

    asked = dealt(asked, "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    rows = dealt(rows, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    found = asked.cogroup(rows).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
