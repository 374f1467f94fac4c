"""Token counts of whole texts without keeping any token ids.

A piece model never merges across the start of a run of spaces, so a text's
count is the sum over its pre-tokens (a run of spaces with the word after it).
Within each Arrow batch the pre-tokens are dictionary-encoded: pieces are
counted once for each distinct pre-token, looked up by the documents'
pre-token codes and summed.  Counts of earlier batches are remembered up to a
fixed number of pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

REMEMBERED = 500_000
BATCH_ROWS = 256

_PRE_TOKEN = re.compile("[ ▁]*[^ ▁]+|[ ▁]+")


class PieceCounts(dict):
    """Number of pieces of each pre-token, filled on demand.

    Keys are pre-tokens without their first space: the model puts that space
    in front of whatever it encodes.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        if any("▁" in p.lstrip("▁") for p in pieces) or self.processor.encode(
                " ﬁ  a ", out_type=str)[-1] != "▁":
            raise ValueError("this model changes spaces or merges across them; its texts can't be counted word by word")

    def learn(self, tokens: list[str]) -> None:
        if len(self) + len(tokens) > REMEMBERED:
            self.clear()
        self.update(zip(tokens, map(len, self.processor.encode(tokens, num_threads=1))))
        self[""] = 1  # a lone space at the end of a text


@lru_cache(maxsize=2)
def _piece_counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def count_pieces(texts: list[str], known: PieceCounts) -> np.ndarray:
    """Tokens of each text, as the model's encoder gives them without begin and end tokens."""
    tokens: list[str] = []
    ends = []
    for text in texts:
        own = _PRE_TOKEN.findall(text)
        if own:
            own[0] = " " + own[0]
            tokens += own
        ends.append(len(tokens))
    codes = pa.array(tokens, pa.large_string()).dictionary_encode()
    distinct = [t[1:] for t in codes.dictionary.to_pylist()]
    new = [t for t in distinct if t not in known]
    if new:
        if len(known) + len(new) > REMEMBERED:
            new = distinct
        known.learn(new)
    sizes = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
    totals = np.concatenate([[0], np.cumsum(sizes[codes.indices.to_numpy()])])
    return np.diff(totals[np.concatenate([[0], np.array(ends, np.int64)])])


def count_tokens(documents: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``model_path`` is a sentencepiece model file the Spark driver can read
    (default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``); its bytes travel
    with the tasks.  A null text counts as empty: zero bytes, zero tokens.
    ``over_limit`` marks texts of more than ``limit`` tokens.  Rows with null
    or repeated ids are counted like any other; other columns are ignored.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _piece_counts(model)
        for batch in batches:
            for part in (batch.slice(k, BATCH_ROWS) for k in range(0, batch.num_rows, BATCH_ROWS)):
                texts = part.column(1).fill_null("")
                n = count_pieces(texts.to_pylist(), known)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
