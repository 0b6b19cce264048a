"""Interpolated modified Kneser-Ney n-gram model, counted in Spark and read from memory-mapped files.

Counting: every task adds up its own n-grams of ``order`` words; they then meet by
context, those one word shorter by theirs, and so on down to single words, so that each
group of a shuffle holds a slice of the vocabulary, not of the corpus.  The number of
slices follows the size of the texts.  Each slice is written as sorted arrays of 64-bit
hashes with their counts.  Scoring maps these files into memory and looks up the
sorted distinct n-grams of a block of texts, so workers share the pages they read
and none loads the model.

A text is its words (ASCII letters in lower case, parted by ASCII white space)
and one end mark.  A null or empty text is the end mark alone.  Repeated rows
count and are scored as often as they occur.  With nothing to learn from, every
token has probability 1.  Words that training never saw share the probability
that discounting sets aside.

The model folder must be one that every worker can open as a local path, such as a
network mount; object stores cannot be mapped into memory.
"""

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.blocks import SPACED_WORDS, mixed, text_blocks, word_hashes
from larder.workspace import new_work_dir

#: Stand for the start and the end of a text; no word hashes to them but by chance.
START, END = np.uint64(1), np.uint64(2)
#: N-grams that a task adds up before it sends them on.
HELD_GRAMS = 2_000_000
#: Bytes of text whose n-grams share a slice.
SLICE_BYTES = 256 << 20

#: N-grams as rows of word hashes, how often each occurs, and after how many different words.
SLICE = T.StructType(
    [
        T.StructField("slice", T.IntegerType()),
        T.StructField("grams", T.BinaryType()),
        T.StructField("counts", T.BinaryType()),
        T.StructField("followed", T.BinaryType()),
    ]
)


def local_folder(uri: str) -> str:
    """The path of a shared folder that workers open as files."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri} cannot be mapped into memory; give a folder on a mount that all workers share")
    return parts.path


def text_tokens(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and end marks of a block's texts, and where each text's tokens start."""
    words, bounds = word_hashes(block, SPACED_WORDS)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def contexts_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each token, or the start mark."""
    before = np.concatenate([[START], tokens[:-1]])
    before[bounds[:-1]] = START
    return before


def grams_of(tokens: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Each token after the ``order - 1`` tokens before it, one row per token; start marks fill up what is missing."""
    columns = [tokens]
    while len(columns) < order:
        columns.insert(0, contexts_of(columns[0], bounds))
    return np.stack(columns, axis=1)


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash per row of words; a single word is its own."""
    hashes = grams[:, 0]
    for words in grams.T[1:]:
        hashes = mixed(hashes * np.uint64(0x9FB21C651E98DF25) ^ words)
    return hashes


def slicing_hashes(grams: np.ndarray) -> np.ndarray:
    """What decides an n-gram's slice: its context, or the word itself if it has none."""
    return gram_hashes(grams[:, :-1] if grams.shape[1] > 1 else grams)


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Equal ranges of hash values."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of one example of each, and the sum of each array over each key."""
    distinct, example, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, example, *(np.bincount(inverse, x, len(distinct)).astype(np.int64) for x in counts)


def sliced(slices: int, grams: np.ndarray, counts: np.ndarray, followed: np.ndarray) -> pa.RecordBatch:
    """One row per slice that has n-grams."""
    own = slice_of(slicing_hashes(grams), slices)
    order = np.argsort(own, kind="stable")
    bounds = np.searchsorted(own[order], np.arange(slices + 1))
    filled = np.flatnonzero(np.diff(bounds))
    cut = lambda x: pa.array([x[order[bounds[i] : bounds[i + 1]]].tobytes() for i in filled], pa.binary())
    arrays = [pa.array(filled.astype(np.int32)), cut(grams), cut(smallest(counts)), cut(smallest(followed))]
    return pa.RecordBatch.from_arrays(arrays, names=SLICE.names)


def joined(table: pa.Table, length: int) -> Iterator[np.ndarray]:
    """The n-grams of a slice, their counts and what they follow; counts come in types of different widths."""
    grams = table.column("grams").to_pylist()
    yield np.frombuffer(b"".join(grams), np.uint64).reshape(-1, length)
    sizes = [len(own) // (8 * length) for own in grams]
    for name in ("counts", "followed"):
        parts = zip(table.column(name).to_pylist(), sizes, strict=True)
        yield np.concatenate([np.frombuffer(part, f"u{len(part) // size}") for part, size in parts])


def save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays one per file; a task that runs again replaces them by the same ones."""
    for part, array in arrays.items():
        own = f"{folder}/{name}.{part}.{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            np.save(file, array)
        os.replace(own, f"{folder}/{name}.{part}.npy")


def smallest(counts: np.ndarray) -> np.ndarray:
    """The counts in the narrowest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def classes_of(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)])


def train(
    docs: DataFrame, text_col: str = "text", model_dir: str | None = None, slices: int | None = None, order: int = 2
) -> str:
    """Count the n-grams of ``order`` words of all texts and write the model; returns its folder.

    ``slices`` defaults to one per ``SLICE_BYTES`` of text, and to the session's number of
    shuffle partitions at least.
    """
    if order < 2:
        raise ValueError("a model needs n-grams of at least two words")
    spark = docs.sparkSession
    if not slices:
        size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SLICE_BYTES)
    folder = local_folder(model_dir or new_work_dir(spark, "ngram-model"))
    os.makedirs(folder, exist_ok=True)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            grams = np.concatenate(held)
            held.clear()
            _, example, counts = summed(gram_hashes(grams), np.ones(len(grams)))
            return sliced(slices, grams[example], counts, np.zeros_like(counts))

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                held.append(grams_of(*text_tokens(block), order))
                if sum(map(len, held)) >= HELD_GRAMS:
                    yield flush()
        if held:
            yield flush()

    counted = docs.select(text_col).mapInArrow(count_grams, SLICE)
    for length in range(order, 0, -1):
        counted = counted.groupBy("slice").applyInArrow(level_writer(folder, slices, length, length == order), SLICE)
    counted.count()
    np.save(f"{folder}/slices.npy", np.array([slices, order]))
    return folder


def level_writer(folder: str, slices: int, length: int, longest: bool):
    """Save one slice of the n-grams of ``length`` words, and pass on those one word shorter.

    The longest n-grams count by how often they occur, shorter ones by how many different
    words they follow.
    """

    def write(table: pa.Table) -> pa.Table:
        number = table.column("slice")[0].as_py()
        grams, *totals = joined(table, length)
        keys, example, counts, followed = summed(gram_hashes(grams), *totals)
        grams = grams[example]
        if length == 1:
            save(folder, f"words-{number}", keys=keys, totals=np.stack([counts, followed], axis=1))
            save(folder, f"words-{number}", classes=np.array([counts.sum(), followed.sum(), len(keys), *classes_of(followed)]))
            return table.slice(0, 0)
        uses = counts if longest else followed
        save(folder, f"grams{length}-{number}", keys=keys, counts=smallest(uses), classes=classes_of(uses))
        contexts, _, *totals = summed(gram_hashes(grams[:, :-1]), uses, uses == 1, uses == 2, uses > 2)
        save(folder, f"contexts{length}-{number}", keys=contexts, totals=smallest(np.stack(totals, axis=1)))
        _, example, counts, followed = summed(gram_hashes(grams[:, 1:]), counts, np.ones(len(grams)))
        return pa.Table.from_batches([sliced(slices, grams[example, 1:], counts, followed)])

    return write


def discounts(classes: np.ndarray) -> np.ndarray:
    """What to take from counts of 1, 2 and more, by how many entries have counts of 1 to 4.

    Small corpora lack some of these; a discount then falls back to half of the
    smallest count it applies to, and always stays within that count.
    """
    ones, twos, threes, fours = (float(x) for x in classes)
    share = ones / (ones + 2 * twos) if ones else 0.0
    found = [
        1 - 2 * share * twos / ones if ones and twos else 0.5,
        2 - 3 * share * threes / twos if twos and threes else 1.0,
        3 - 4 * share * fours / threes if threes and fours else 1.5,
    ]
    return np.clip(found, 0.05, [0.95, 1.95, 2.95])


class NgramModel:
    """Looks up counts in the memory-mapped files of one model folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.slices, self.order = np.load(f"{folder}/slices.npy").tolist()
        self.opened: dict[str, np.ndarray | None] = {}
        self.discounts = {
            length: discounts(self.summary(f"grams{length}", 4)) for length in range(2, self.order + 1)
        }
        self.tokens, self.pairs, self.vocabulary, *classes = self.summary("words", 7).tolist()
        self.discounts[1] = discounts(np.array(classes))
        kept = 0.0
        for i in range(self.slices):
            if (totals := self.file(f"words-{i}.totals")) is not None:
                kept += float(self.taken(1, totals[:, 1]).sum())
        #: All that discounting takes from the words' numbers of contexts.
        self.spare_words = kept

    def file(self, name: str) -> np.ndarray | None:
        """One array of the model, mapped when it is first needed; slices without entries have none."""
        if name not in self.opened:
            path = f"{self.folder}/{name}.npy"
            self.opened[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.opened[name]

    def summary(self, kind: str, size: int) -> np.ndarray:
        found = (self.file(f"{kind}-{i}.classes") for i in range(self.slices))
        return sum((x for x in found if x is not None), np.zeros(size, int))

    def taken(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[length][np.clip(counts, 1, 3) - 1] * (counts > 0)

    def find(self, kind: str, part: str, by: np.ndarray, keys: np.ndarray, columns: int) -> np.ndarray:
        """The counts kept for each key, zero where there is none; ``by`` decides each key's slice."""
        found = np.zeros((len(keys), columns), dtype=np.int64)
        slices = slice_of(by, self.slices)
        order = np.lexsort((keys, slices))
        bounds = np.searchsorted(slices[order], np.arange(self.slices + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            stored = self.file(f"{kind}-{i}.keys")
            if stored is None:
                continue
            own = order[bounds[i] : bounds[i + 1]]
            at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            hit = stored[at] == keys[own]
            found[own[hit]] = self.file(f"{kind}-{i}.{part}")[at[hit]].reshape(-1, columns)
        return found

    def token_scores(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of words, the last one's count in training and its log10 probability after the others."""
        if not self.tokens:
            return np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams))
        words, word_at = np.unique(grams[:, -1], return_inverse=True)
        count, followed = self.find("words", "totals", words, words, 2).T
        # What the seen words give up is shared by all of them and one more, which stands for unseen words.
        spare = self.spare_words / self.pairs / (self.vocabulary + 1)
        chance = ((followed - self.taken(1, followed)) / self.pairs + spare)[word_at]
        for length in range(2, self.order + 1):
            contexts = gram_hashes(grams[:, -length:-1])
            keys, example, key_at = np.unique(gram_hashes(grams[:, -length:]), return_index=True, return_inverse=True)
            together = self.find(f"grams{length}", "counts", contexts[example], keys, 1)[:, 0]
            before, context_at = np.unique(contexts, return_inverse=True)
            total, *followers = self.find(f"contexts{length}", "totals", before, before, 4).T
            divisor = np.maximum(total, 1)
            weight = np.where(total > 0, np.stack(followers, axis=1) @ self.discounts[length] / divisor, 1.0)
            own = (together - self.taken(length, together))[key_at]
            chance = own / divisor[context_at] + weight[context_at] * chance
        return count[word_at], np.log10(chance)


@lru_cache(maxsize=2)
def ngram_model(folder: str) -> NgramModel:
    """A worker's view of a model, kept between its tasks."""
    return NgramModel(folder)


def score(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with the model in ``folder``.

    Columns: the id column, ``n_tokens`` (words and the end mark), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    single token counts, one half added to each), ``score`` (log10 probability of the
    text) and ``perplexity`` (per token).
    """
    numbers = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType())]
    numbers += [(name, T.DoubleType()) for name in ("base_score", "score", "perplexity")]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(*x) for x in numbers)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ngram_model(folder)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens, bounds = text_tokens(block)
                count, value = model.token_scores(grams_of(tokens, bounds, model.order))
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                size = np.diff(bounds)
                total = np.add.reduceat(value, bounds[:-1])
                arrays = [
                    size,
                    np.add.reduceat((count > 0).astype(np.int64), bounds[:-1]),
                    np.full(len(size), model.tokens),
                    np.add.reduceat(base, bounds[:-1]),
                    total,
                    10 ** np.minimum(-total / size, 300),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], *map(pa.array, arrays)], names=schema.names
                )

    return docs.select(id_col, text_col).mapInArrow(rate, schema)
