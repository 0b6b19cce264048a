"""Token counts of whole texts without making their ids.

Each distinct pre-token is encoded once by a worker and only the number of its
pieces is kept.  Every text's pre-tokens are joined to these numbers and summed.
The pre-tokens are runs of letters or of other characters with the spaces before
them: no piece of the vocabulary reaches across such a border (checked when the
model is read), so the sum is exactly the length of the whole text's encoding.

Results: a null or empty text has no bytes and no tokens; repeated rows stay;
columns other than the two named are not read.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from larder.llm.blocks import Block, text_blocks
from larder.llm.pieces import LETTER, PieceValues, character_classes, code_points, edges

BLANK = "▁"


def spaced_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens start: at the first of some spaces, or where letters meet other characters."""
    if not len(codes):
        return np.empty(0, dtype=np.int64)
    blank = (codes == ord(" ")) | (codes == ord(BLANK))
    letter = character_classes()[codes] == LETTER
    starts = edges(codes, offsets)
    starts[1:] |= ~blank[:-1] & (blank[1:] | (letter[1:] != letter[:-1]))
    return np.flatnonzero(starts)


class PieceCounter:
    """Counts the pieces of blocks of texts with a sentencepiece model."""

    def __init__(self, model_file: str):
        model = ModelProto()
        with open(model_file, "rb") as content:
            model.ParseFromString(content.read())
        for piece in model.pieces:
            codes = np.frombuffer(piece.piece.encode("utf-32-le"), dtype=np.uint32)
            if piece.type == piece.NORMAL and len(spaced_starts(codes, np.array([0, len(codes)]))) != 1:
                raise ValueError(f"piece {piece.piece!r} of {model_file} reaches across pre-tokens")
        # The library may put a space before each text; here only a text's first pre-token gets it.
        self.leading_space = model.normalizer_spec.add_dummy_prefix
        model.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.values = PieceValues(self._count, np.int32)

    def _count(self, texts: list[str]) -> list[tuple[int]]:
        return [(len(ids),) for ids in self.processor.encode(texts, num_threads=1)]

    def count(self, block: Block) -> np.ndarray:
        """The number of tokens of each text of a block."""
        if self.leading_space:
            filled = np.diff(block.offsets) > 0
            data = np.insert(block.data, block.offsets[:-1][filled], ord(" "))
            block = Block(block.rows, data, block.offsets + np.concatenate([[0], np.cumsum(filled)]))
        text, codes, offsets = code_points(block)
        starts = spaced_starts(codes, offsets)
        if not len(starts):
            return np.zeros(len(offsets) - 1, dtype=np.int64)
        places = self.values.find(text, codes, starts)
        totals = np.concatenate([[0], np.cumsum(self.values.pool[places], dtype=np.int64)])
        return np.diff(totals[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    """A worker's counter, kept between its tasks."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``model_file`` must lie at the same path on every worker.
    """
    schema = T.StructType(
        [docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                arrays = [
                    batch.column(0)[block.rows],
                    pa.array(np.diff(block.offsets)),
                    pa.array(counter(model_file).count(block)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)
