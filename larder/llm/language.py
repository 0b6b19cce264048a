"""Language identification as a mixture of languages in every text.

Training counts three-byte n-grams of the letters per language over all
labelled texts.  A text is then explained as a mixture: expectation-maximisation
estimates which share of its n-grams each language wrote.  A language joins the
text's set only if the likelihood it adds outweighs a penalty that grows with
the logarithm of the text's length.  The languages explain the text if its n-grams
are nearer to the likelihood that labelled texts have than to that of random ones.

Results: a text that is null or has no letter is ``und`` with score 0, as is every
text when nothing could be learned.  Texts with letters count as explained as long as
nothing speaks against it: no n-gram, or no language to compare with.  Equal shares go to the language that sorts
first.  Training ignores rows without text or label.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.blocks import Block, text_blocks

UNKNOWN = "und"
GRAM_BITS = 15
PREDICTION = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("explained", T.BooleanType()),
    ]
)


def _letters() -> np.ndarray:
    table = np.full(256, ord(" "), dtype=np.uint8)
    table[128:] = np.arange(128, 256)
    for letter in range(ord("a"), ord("z") + 1):
        table[letter] = table[letter - 32] = letter
    return table


LETTERS = _letters()


def gram_bins(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashed bin of every n-gram of a block's texts, and the text it stands in."""
    data = LETTERS[block.data].astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    # N-grams lie within one text and have a letter in the middle.
    kept = (text[:-2] == text[2:]) & (data[1:-1] != ord(" "))
    bins = (code[kept] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return bins.astype(np.int64), text[:-2][kept]


class LanguageModel(NamedTuple):
    """Languages in sorted order and the probability each gives to every n-gram bin."""

    languages: list[str]
    grams: np.ndarray


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts in Spark; the counts have a fixed number of bins per language."""
    schema = T.StructType(
        [T.StructField("lang", T.StringType()), T.StructField("gram", T.IntegerType()), T.StructField("n", T.LongType())]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).dictionary_encode()
            names, codes = labels.dictionary, labels.indices.to_numpy().astype(np.int64)
            keys, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
            for block in text_blocks(batch.column(0)):
                bins, text = gram_bins(block)
                both, inverse = np.unique(
                    np.concatenate([keys, codes[block.rows][text] << GRAM_BITS | bins]), return_inverse=True
                )
                weights = np.concatenate([counts, np.ones(len(bins), dtype=np.int64)])
                keys, counts = both, np.bincount(inverse, weights, len(both)).astype(np.int64)
            grams = pa.array((keys & ((1 << GRAM_BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(keys >> GRAM_BITS)), grams, pa.array(counts)], names=schema.names
            )

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    table = labelled.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(table.column("lang").unique().to_pylist())
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    row = {name: i for i, name in enumerate(languages)}
    rows = np.array([row[name] for name in table.column("lang").to_pylist()], dtype=np.int64)
    counts[rows, table.column("gram").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def mixture(
    grams: np.ndarray, bins: np.ndarray, counts: np.ndarray, text: np.ndarray, allowed: np.ndarray, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood they reach.

    ``bins``, ``counts`` and ``text`` list each text's distinct n-grams, text by text.
    """
    texts = len(allowed)
    share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
    total = np.maximum(np.bincount(text, counts, texts), 1)
    likely = grams[:, bins]
    for _ in range(rounds):
        weight = counts / np.einsum("lg,gl->g", likely, share[text])
        share = share * np.stack([np.bincount(text, row * weight, texts) for row in likely], axis=1) / total[:, None]
    return share, np.bincount(text, counts * np.log(np.einsum("lg,gl->g", likely, share[text])), texts)


def is_explained(model: LanguageModel, share: np.ndarray, value: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether the languages of each text explain its ``total`` n-grams of log-likelihood ``value``.

    The border lies halfway between the mean of labelled texts and chance.  Short texts
    may miss it by three standard errors, where three neighbouring n-grams count as one.
    """
    logs = np.log(model.grams)
    usual = (model.grams * logs).sum(axis=1)
    spread = np.sqrt(np.maximum((model.grams * logs**2).sum(axis=1) - usual**2, 0))
    least = share @ (usual - GRAM_BITS * np.log(2)) / 2
    error = share @ spread / np.sqrt(np.maximum(total, 1) / 3)
    return (total == 0) | (value >= total * (least - 3 * error))


def predict_block(
    model: LanguageModel, block: Block, penalty: float, rounds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language shares after choosing its set of languages, whether it has n-grams, and is explained.

    Shares are all zero without n-grams.
    """
    texts, languages = len(block.offsets) - 1, len(model.languages)
    bins, text = gram_bins(block)
    keys, counts = np.unique(text << GRAM_BITS | bins, return_counts=True)
    bins, text = keys & ((1 << GRAM_BITS) - 1), keys >> GRAM_BITS
    full, _ = mixture(model.grams, bins, counts, text, np.ones((texts, languages)), rounds)
    place = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    total = np.bincount(text, counts, texts)
    cost = penalty * np.log(total + 2)
    best, value = mixture(model.grams, bins, counts, text, (place < 1).astype(float), 1)
    going = np.ones(texts, dtype=bool)
    for size in range(2, languages + 1):
        members = going[text]
        chosen = np.cumsum(going) - 1
        share, found = mixture(
            model.grams, bins[members], counts[members], chosen[text[members]], (place[going] < size).astype(float), rounds
        )
        better = found - value[going] > cost[going]
        rows = np.flatnonzero(going)[better]
        best[rows], value[rows] = share[better], found[better]
        going = np.zeros(texts, dtype=bool)
        going[rows] = True
        if not len(rows):
            break
    return best, total > 0, is_explained(model, best, value, total)


def language_of(model: LanguageModel, text: Column, penalty: float = 3.0, rounds: int = 8) -> Column:
    """A column with a text's main language, its share, all its languages, largest share first, and if they explain it."""
    import pandas as pd

    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in text_blocks(pa.Array.from_pandas(texts, type=pa.string())):
            count = len(block.offsets) - 1
            if not model.languages:
                rows += [(UNKNOWN, 0.0, [], True)] * count
                continue
            shares, known, explained = predict_block(model, block, penalty, rounds)
            order = np.argsort(-shares, axis=1, kind="stable")
            for k, (share, ranked) in enumerate(zip(shares, order.tolist(), strict=True)):
                # A text too short for n-grams may be in any language; the first one learned stands for all.
                present = [i for i in ranked if share[i] > 0] if known[k] else ranked[:1]
                top = min(1.0, float(share[ranked[0]])) if known[k] else 1.0 / len(model.languages)
                rows.append((model.languages[ranked[0]], top, [model.languages[i] for i in present], bool(explained[k])))
        return pd.DataFrame(rows, columns=PREDICTION.names)

    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"),
        F.lit(0.0).alias("share"),
        F.array().cast("array<string>").alias("languages"),
        F.lit(False).alias("explained"),
    )
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.pandas_udf(predict, PREDICTION)(text)).otherwise(unknown)
