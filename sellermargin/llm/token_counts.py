"""Token counts of whole texts without a shuffle of their parts.

A SentencePiece model marks each space and none of its pieces has that mark after a letter, so
a text falls into parts (a run of spaces and what follows it) that can be encoded alone. The
lengths of frequent parts travel to every worker as one table of bounded size. Each worker
encodes what the table lacks and keeps the lengths in a cache of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.tables import read
from sellermargin.llm.words import as_binary

SPACE_MARK = "▁"
_PARTS = re.compile(rb" +[^ ]*")


class PieceCounter(dict):
    """Number of pieces of a text part, by the part without its first space.

    `known` is never dropped; parts met later are kept up to `most` and then forgotten.
    """

    def __init__(self, model: str, known: dict[bytes, int], most: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__(known)
        self.known, self.most = known, most
        self.model = SentencePieceProcessor(model_file=model)
        self.by_part = not any(
            SPACE_MARK in self.model.id_to_piece(i).lstrip(SPACE_MARK) for i in range(self.model.get_piece_size())
        )

    def __missing__(self, part: bytes) -> int:
        # The encoder adds the first space again, except to nothing: that is one space alone.
        n = self[part] = len(self.model.encode(part.decode("utf-8", "replace"))) if part else 1
        return n

    def count(self, text: bytes) -> int:
        if not text:
            return 0
        if not self.by_part:
            return len(self.model.encode(text.decode("utf-8", "replace")))
        if len(self) > len(self.known) + self.most:
            self.clear()
            self.update(self.known)
        text = text.replace(SPACE_MARK.encode(), b" ")  # the model takes one for the other
        if b"  " in text or text[0] == 32:
            return sum(self[part[1:]] for part in _PARTS.findall(b" " + text))
        return sum(map(self.__getitem__, text.split(b" ")))


@lru_cache(maxsize=1)
def worker_counter(model: str) -> PieceCounter:
    """The counter of this worker process, which later tasks find filled."""
    return PieceCounter(model, {})


def frequent_parts(docs: DataFrame, text: str, documents: int, parts: int) -> list[str]:
    """The most frequent parts of about `documents` documents, at most `parts` of them."""
    every = max(1, docs.count() // documents)
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0)
    words = sample.select(F.explode(F.split(text, " ")).alias("part")).where("part <> ''")
    top = words.groupBy("part").count().orderBy(F.desc("count"), "part").limit(parts)
    return [row.part for row in top.collect()]


def token_counts(
    docs: DataFrame,
    model: str,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_documents: int = 2_000,
    table_parts: int = 50_000,
) -> DataFrame:
    """Count the tokens of every text of `docs` as the SentencePiece `model` encodes it.

    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit
    (n_tokens > limit). NULL and empty texts have 0 bytes and 0 tokens; repeated rows and NULL
    ids are counted like any other; other columns are ignored. `sample_documents` and
    `table_parts` bound what the table of frequent parts is built from and its size. They
    change the speed, never a count.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known = PieceCounter(model, {})
    table = {part.encode(): known[part.encode()] for part in frequent_parts(rows, "text", sample_documents, table_parts)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(model)
        counter.known = shared.value
        counter.update(shared.value)
        for batch in batches:
            texts = as_binary(batch.column("text"))
            tokens = [counter.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.compute.binary_length(texts),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under a 32,000-piece model, to plan context windows."""
    return token_counts(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
