"""Near-duplicate texts by an exact Jaccard join of their word n-gram sets, as a prefix-tree join.

Every n-gram gets one place in a global order, rare ones first, from a sketch of
how often n-grams occur.  Two sets that are similar enough share an n-gram among
their first few in this order, so only texts that meet there are compared.
Comparing walks the ordered sets of many texts as a prefix tree: texts with the
same beginning share the overlap counted so far, and a subtree is left as soon
as the n-grams that remain cannot make up the overlap that is needed.

Only links between texts that are not yet connected can change the classes.  So
each text is first compared with the one text it meets most often; after that,
only pairs from different classes are left.  No pair is skipped otherwise, and copies
are never expanded into pairs: equal sets are one node.

Results: words are parted by ASCII white space, ASCII letters match in either
case.  A text with fewer words than an n-gram is one n-gram as a whole.  A null
or empty text has no n-grams and is a class of its own.  Rows with the same id
keep their own rows; a class is named by its smallest id, null if none has one.
N-grams are 56-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.blocks import SPACED_WORDS, Block, mixed, segment_hashes, text_blocks, word_hashes
from larder.operators.graph import connected_components
from larder.workspace import new_work_dir

SKETCH_BITS = 20
WANTED_BITS = 24
MAP_WORDS = 16
#: Sets that one task compares at a time, on average.
SETS_A_GROUP = 2000
#: Texts whose n-grams or pairs lie in one file on average, at least.
TEXTS_A_FILE = 1000


def shingle_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's texts with repeats, and the text each belongs to."""
    words, bounds = word_hashes(block, SPACED_WORDS)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.zeros(0, dtype=np.uint64)
    if len(words) >= size:
        whole = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for i in range(size):
            whole = mixed(whole + words[i : len(words) - size + 1 + i])
        kept = text[: len(whole)] == text[size - 1 :]
        whole, owner = whole[kept], text[: len(whole)][kept]
    else:
        owner = text[:0]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        members = np.isin(text, short)
        starts = np.concatenate([[0], np.cumsum(counts[short])[:-1]])
        whole = np.concatenate([whole, segment_hashes(words[members], starts)])
        owner = np.concatenate([owner, short])
    return whole, owner


def frequency_sketch(texts: DataFrame, size: int) -> np.ndarray:
    """How often n-grams fall into each of a fixed number of slots, summed over all texts."""
    schema = "part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes, _ = shingle_hashes(block, size)
                slots = (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                total += np.bincount(slots, minlength=len(total))
        parts = np.split(total.astype("u4"), 16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(16), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
            names=["part", "counts"],
        )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype="u4").astype(np.int64) for x in table.column("counts"))
        total = np.minimum(total, 2**32 - 1).astype("u4")
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    found = {row["part"]: np.frombuffer(row["counts"], dtype="u4") for row in rows}
    return np.concatenate([found.get(i, np.zeros((1 << SKETCH_BITS) // 16, dtype="u4")) for i in range(16)])


def order_classes(sketch: np.ndarray) -> np.ndarray:
    """The leading byte that sorts rare n-grams first: eight steps for every doubling of the count."""
    return np.minimum(8 * np.log2(1.0 + sketch), 255).astype(np.uint64) << np.uint64(56)


def ordered_sets(block: Block, size: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in the global order, one text after the other, and where they start."""
    hashes, owner = shingle_hashes(block, size)
    names = classes[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] | (hashes << np.uint64(8)) >> np.uint64(8)
    order = np.lexsort((names, owner))
    names, owner = names[order], owner[order]
    fresh = np.ones(len(names), dtype=bool)
    fresh[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    return names[fresh], np.searchsorted(owner[fresh], np.arange(len(block.offsets)))


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def parity_map(names: np.ndarray) -> np.ndarray:
    """A bit per slot that tells an odd number of n-grams; two maps differ in at most as many bits as the sets."""
    slots = (mixed(names) >> np.uint64(54)).astype(np.int64)
    odd = np.bincount(slots, minlength=64 * MAP_WORDS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def set_table(texts: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """One row per text: its set's name and size and, once per task and set, the index n-grams and parity map."""
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("node", T.LongType()),
            T.StructField("size", T.LongType()),
            T.StructField("index", T.ArrayType(T.LongType())),
            T.StructField("bits", T.ArrayType(T.LongType())),
        ]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                names, bounds = ordered_sets(block, size, classes)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                nodes = np.zeros(len(sizes), dtype=np.int64)
                nodes[filled] = signed(segment_hashes(names, bounds[:-1][filled]))
                index: list = [None] * len(sizes)
                bits: list = [None] * len(sizes)
                for i in filled.tolist():
                    if (node := int(nodes[i])) not in seen:
                        seen.add(node)
                        own = names[bounds[i] : bounds[i + 1]]
                        index[i] = signed(own[: len(own) - (percent * len(own) + 99) // 100 + 1])
                        bits[i] = parity_map(own)
                arrays = [
                    batch.column(0)[block.rows],
                    batch.column(1)[block.rows],
                    pa.array(nodes, mask=sizes == 0),
                    pa.array(sizes),
                    pa.array(index, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return texts.mapInArrow(build, schema)


def tree_links(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Which of the sets reach the similarity with the probe.

    ``sets`` are sorted as their elements are, so equal beginnings lie together:
    a range of them is a subtree of the prefix tree, and its first and last set
    show how far all of them agree.
    """
    found: list[int] = []
    sizes = np.array([len(x) for x in sets])
    needed = -(-percent * (sizes + len(probe)) // (100 + percent))
    waiting = [(0, len(sets), 0, 0)]
    while waiting:
        begin, end, depth, overlap = waiting.pop()
        first, last = sets[begin], sets[end - 1]
        shortest = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:shortest] != last[depth:shortest])
        shared = depth + int(differs[0]) if len(differs) else shortest
        path = first[depth:shared]
        at = np.searchsorted(probe, path)
        overlap += int((probe[np.minimum(at, len(probe) - 1)] == path).sum())
        while begin < end and len(sets[begin]) == shared:
            if overlap >= needed[begin]:
                found.append(begin)
            begin += 1
        if begin == end:
            continue
        left = len(probe) - int(np.searchsorted(probe, first[shared - 1], side="right")) if shared else len(probe)
        remaining = np.minimum(sizes[begin:end] - shared, left)
        if not (overlap + remaining >= needed[begin:end]).any():
            continue
        branch = np.array([x[shared] for x in sets[begin:end]])
        cuts = [0, *(np.flatnonzero(branch[1:] != branch[:-1]) + 1).tolist(), end - begin]
        waiting += [(begin + a, begin + b, shared, overlap) for a, b in zip(cuts, cuts[1:], strict=False)]
    return found


def similar_pairs(pairs: DataFrame, table: DataFrame, texts: DataFrame, size: int, percent: int, classes) -> DataFrame:
    """The pairs (``node``, ``hub``) whose sets are similar enough, compared as prefix trees."""
    facts = table.where("bits is not null").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"), F.min("text_hash").alias("text_hash")
    )
    mine, other = (facts.select(*(F.col(c).alias(f"{side}_{c}") for c in facts.columns)) for side in ("node", "hub"))
    both = pairs.join(mine, F.col("node") == F.col("node_node")).join(other, F.col("hub") == F.col("hub_node"))
    differing = sum(F.bit_count(F.col("node_bits")[i].bitwiseXOR(F.col("hub_bits")[i])) for i in range(MAP_WORDS))
    total = F.col("node_size") + F.col("hub_size")
    close = (
        (100 * F.least("node_size", "hub_size") >= percent * F.greatest("node_size", "hub_size"))
        & (differing * (100 + percent) <= (100 - percent) * total)
    )
    left = new_work_dir(pairs.sparkSession, "similar-pairs")
    close = both.where(close).select("node", "hub", "node_text_hash", "hub_text_hash")
    close.coalesce(table.count() // TEXTS_A_FILE + 1).write.parquet(left)
    left = pairs.sparkSession.read.parquet(left)
    count = left.count()
    if not count:
        return left.select("node", "hub")
    groups = count // SETS_A_GROUP + 1
    # A hub with many partners is dealt over several groups, each with a copy of its set.
    group = F.pmod(F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.lit(groups // 8 + 1))), F.lit(groups))
    left = left.withColumn("group", group)
    wanted = left.select("group", "hub", "node", F.col("node_text_hash").alias("text_hash")).unionByName(
        left.select("group", "hub", F.col("hub").alias("node"), F.col("hub_text_hash").alias("text_hash")).distinct()
    )
    # A fixed number of bits tells tasks which texts may be needed, so that texts are read again but not moved.
    slots = wanted.select(F.pmod("text_hash", F.lit(1 << WANTED_BITS)).cast("int").alias("slot")).distinct()
    may_need = np.zeros(1 << WANTED_BITS, dtype=bool)
    may_need[slots.toArrow().column("slot").to_numpy()] = True
    may_need = np.packbits(may_need)
    schema = "node long, names array<long>"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        bits = np.unpackbits(may_need).view(bool)
        for batch in batches:
            needed = bits[batch.column(0).to_numpy() & ((1 << WANTED_BITS) - 1)]
            for block in text_blocks(batch.column(1).filter(pa.array(needed))):
                names, bounds = ordered_sets(block, size, classes)
                filled = np.flatnonzero(np.diff(bounds))
                nodes = signed(segment_hashes(names, bounds[:-1][filled])).tolist()
                fresh = [k for k, node in enumerate(nodes) if not (node in seen or seen.add(node))]
                own = [signed(names[bounds[i] : bounds[i + 1]]) for i in filled[fresh].tolist()]
                arrays = [pa.array([nodes[k] for k in fresh], pa.int64()), pa.array(own, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["node", "names"])

    def compare(table: pa.Table) -> pa.Table:
        hubs, nodes = table.column("hub").to_numpy(), table.column("node").to_numpy()
        lists = table.column("names").combine_chunks()
        values, bounds = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        # Frequent n-grams first: near copies then share long beginnings.
        sets = {}
        for i, node in enumerate(nodes.tolist()):
            sets[node] = ~values[bounds[i] : bounds[i + 1]][::-1]
        partners: dict[int, list[int]] = {}
        for hub, node in zip(hubs.tolist(), nodes.tolist(), strict=True):
            if hub != node:
                partners.setdefault(hub, []).append(node)
        links = []
        for hub, members in partners.items():
            members = sorted(set(members), key=lambda node: sets[node].astype(">u8").tobytes())
            links += [(members[i], hub) for i in tree_links(sets[hub], [sets[m] for m in members], percent)]
        nodes, hubs = zip(*links, strict=True) if links else ((), ())
        return pa.table({"node": pa.array(nodes, pa.int64()), "hub": pa.array(hubs, pa.int64())})

    sets = texts.select("text_hash", "text").mapInArrow(build, schema)
    sets = sets.join(wanted.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return wanted.join(sets, "node").groupBy("group").applyInArrow(compare, "node long, hub long")


def merged_classes(classed: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (``node``, ``component``) after links between nodes of different ones, walking only the linked classes."""
    found = links.count()
    if not found:
        return classed
    ends = (classed.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class")) for end in ("node", "hub"))
    for end in ends:
        links = links.join(end, end.columns[0])
    links = _both_ends(links.select(F.col("node_class").alias("node"), F.col("hub_class").alias("hub")))
    merged = connected_components(links.select("node"), links, 2 * found).toDF("component", "merged")
    return classed.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))


def similar_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The class of near-duplicates of every text, over links of ``percent`` or more Jaccard similarity.

    Columns: ``id``, ``text_hash`` (Spark's xxhash64 of the text), ``n_shingles``,
    ``component`` (a number for the class, null without words) and ``component_id``
    (the smallest id that links reach).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    classes = order_classes(frequency_sketch(texts.select("text"), size))
    folder = new_work_dir(spark, "shingle-join")
    set_table(texts, size, percent, classes).write.parquet(f"{folder}/sets")
    table = spark.read.parquet(f"{folder}/sets")
    count = table.count()
    files = count // TEXTS_A_FILE + 1

    postings = table.where("index is not null").select(F.posexplode("index").alias("place", "gram"), "node", "size")
    gram = Window.partitionBy("gram")
    met = postings.withColumns({"low": F.min("node").over(gram), "high": F.max("node").over(gram)})
    met.where("low < high").drop("low", "high").coalesce(files).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    nodes = shared.select("node").distinct()

    # The text that shares most of its own n-grams is the likeliest original of the others.
    common = shared.groupBy("node").agg((F.count("*") / F.max("size")).alias("common"))
    hubs = shared.join(common, "node").groupBy("gram").agg(F.max(F.struct("common", "node")).alias("hub"))
    meets = shared.join(hubs.select("gram", "hub.*").withColumnRenamed("node", "hub"), "gram").where("node != hub")
    meets = meets.groupBy("node", "hub").agg(F.count("*").alias("n"), F.max("common").alias("common"))
    first = meets.groupBy("node").agg(F.max(F.struct("n", "common", "hub")).alias("most")).select("node", "most.hub")
    similar_pairs(first, table, texts, size, percent, classes).write.parquet(f"{folder}/links/first")
    classed = connected_components(nodes, _both_ends(spark.read.parquet(f"{folder}/links/first")), count)

    placed = shared.join(classed, "node")
    open_grams = placed.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    placed = placed.join(open_grams.select("gram"), "gram", "left_semi")
    other = placed.select("gram", *(F.col(c).alias(f"hub_{c}") for c in ("node", "component", "size", "place")))
    # At the first n-gram that two similar sets share, enough must follow in both of them.
    both = F.col("size") + F.col("hub_size")
    follow = F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
    near = (F.col("node") > F.col("hub_node")) & (F.col("component") != F.col("hub_component"))
    near &= follow * (100 + percent) >= both * percent
    left = placed.join(other, "gram").where(near).select("node", F.col("hub_node").alias("hub")).distinct()
    similar_pairs(left, table, texts, size, percent, classes).write.parquet(f"{folder}/links/classes")
    classed = merged_classes(classed, spark.read.parquet(f"{folder}/links/classes"))

    names = table.groupBy("node").agg(F.min("id").alias("least")).where("node is not null")
    named = names.join(classed, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("node", "component", "component_id")
    return table.join(named, "node", "left").coalesce(files).select(
        "id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        "component",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _both_ends(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("hub").alias("node"), "hub"))
