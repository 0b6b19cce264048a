"""Find passages of test questions and answers in texts with one Aho-Corasick automaton.

An item's windows are its runs of ``window`` consecutive words; an item with fewer words is
one window.  Windows are collected with Spark, each distinct one once, and all of them go
into one automaton, which reads every text once, in normal form: words of ASCII letters in
lower case, digits and all characters beyond ASCII, parted by single spaces.  Hits are
mapped back to places in the original text.

The automaton is sent to all workers, so its size is checked: windows beyond
``AUTOMATON_CHARS`` characters go into further automatons, which read the texts in turn.

Results: a null or empty text has no words.  Items without words have no windows; rows with
equal ids are one item, and an item without an id marks words but is not listed.  Repeated
documents are each reported.
"""

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.blocks import text_blocks
from larder.workspace import new_work_dir

#: Bytes of words, once ASCII letters are in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Characters of windows in one automaton; each takes about 25 bytes in every worker.
AUTOMATON_CHARS = 8_000_000
BATCH_WINDOWS = 10_000

_automatons: dict[str, ahocorasick.Automaton] = {}


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The distinct windows of all items with the ids of the items that hold them."""
    schema = T.StructType([T.StructField("item", items.schema[id_col].dataType), T.StructField("words", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = WORD.findall((text or "").encode().lower())
                starts = range(max(len(words) - window, 0) + 1 if words else 0)
                for first in range(0, len(starts), BATCH_WINDOWS):
                    found = [b" ".join(words[i : i + window]).decode() for i in starts[first : first + BATCH_WINDOWS]]
                    ids = batch.column(0).take(pa.array([row] * len(found)))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.string())], names=schema.names)

    return items.select(id_col, text_col).mapInArrow(cut, schema).groupBy("words").agg(F.collect_set("item").alias("items"))


def automaton_of(name: str, windows: list[str]) -> ahocorasick.Automaton:
    """The automaton of a list of windows, kept by a worker until it needs another one."""
    if name not in _automatons:
        _automatons.clear()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for number, words in enumerate(windows):
            automaton.add_word(f" {words} ", (number, words.count(" ") + 1))
        automaton.make_automaton()
        _automatons[name] = automaton
    return _automatons[name]


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs of word numbers that overlap or touch."""
    joined: list[tuple[int, int]] = []
    for start, stop in sorted(runs):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
        else:
            joined.append((start, stop))
    return joined


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """At which characters of a UTF-8 text each of its words starts and stops."""
    spans = np.array([match.span() for match in WORD.finditer(data.lower())], np.int64).reshape(-1, 2)
    before = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    return before[spans[:, 0]], before[spans[:, 1]]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    automaton_chars: int = AUTOMATON_CHARS,
) -> DataFrame:
    """Report every document's passages that also stand in an item.

    Columns: the id column, ``n_words``, ``passages`` (runs of hit words: ``first_word`` and
    ``n_words``, and their characters in the text from ``start`` to before ``stop``) and
    ``items`` (ids of the items with a window in the text).
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "item-windows")
    item_windows(items, item_id_col, item_text_col, window).write.parquet(folder)
    windows = spark.read.parquet(folder)
    size = windows.agg(F.sum(F.length("words") + 2)).first()[0] or 0
    parts = -(-size // automaton_chars) or 1
    item_type = windows.schema["items"].dataType
    place = T.StructType([T.StructField(name, T.LongType()) for name in ("first_word", "n_words", "start", "stop")])
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("passages", T.ArrayType(place)),
            T.StructField("items", item_type),
        ]
    )
    none = [F.lit(0).cast("long"), F.array().cast(T.ArrayType(place)), F.array().cast(item_type)]
    found = docs.select(F.col(id_col), F.col(text_col), *none).toDF(*schema.names)
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast(([row["words"] for row in own], [row["items"] for row in own]))
        last = part == parts - 1
        found = found.mapInArrow(passage_finder(uuid.uuid4().hex, sent, keep_text=not last), schema)
        if not last:
            # One automaton at a time is in a worker's memory.
            folder = new_work_dir(spark, "passages")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
    return found.drop("text").withColumnRenamed("id", id_col)


def passage_finder(name: str, sent, keep_text: bool):
    """Read texts with one automaton and add its hits to those that the batches bring along."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, items = sent.value
        automaton = automaton_of(name, windows)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                before = zip(rows.column("passages").to_pylist(), rows.column("items").to_pylist(), strict=True)
                counts, passages, named = [], [], []
                data = block.data.tobytes()
                for start, stop, (runs, ids) in zip(block.offsets[:-1], block.offsets[1:], before, strict=True):
                    text = data[start:stop]
                    words = WORD.findall(text.lower())
                    counts.append(len(words))
                    normal = f" {b' '.join(words).decode()} "
                    hits = [(last, number, n) for last, (number, n) in automaton.iter(normal)] if windows else []
                    if hits:
                        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
                        ends = np.searchsorted(spaces, [last for last, _, _ in hits]).tolist()
                        runs = [(run["first_word"], run["first_word"] + run["n_words"]) for run in runs]
                        runs = merged([*runs, *((end - n, end) for end, (_, _, n) in zip(ends, hits, strict=True))])
                        first, after = word_places(text)
                        runs = [
                            {"first_word": a, "n_words": b - a, "start": int(first[a]), "stop": int(after[b - 1])}
                            for a, b in runs
                        ]
                        ids = sorted({*ids, *(item for number in {number for _, number, _ in hits} for item in items[number])})
                    passages.append(runs)
                    named.append(ids)
                texts = rows.column("text") if keep_text else pa.nulls(len(counts), rows.schema.field("text").type)
                arrays = [rows.column("id"), texts, pa.array(counts, pa.int64())]
                arrays += [pa.array(passages, rows.schema.field("passages").type), pa.array(named, rows.schema.field("items").type)]
                yield pa.RecordBatch.from_arrays(arrays, names=rows.schema.names)

    return find
