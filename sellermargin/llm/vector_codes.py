"""Compress vectors to a few bytes by naming the nearest codebook entry of each of their parts.

Vectors are cut into equal parts, and each part position has its own codebook, improved over a few
rounds: every part goes to its nearest entry, and every entry moves to the mean of its parts. Spark
tasks add up their parts by entry, so a round moves only those sums.

The nearest entry is found by equal-average search. Two vectors whose component sums differ by g
are at least g * g / dimension apart (squared). So entries are sorted by their sum and compared from
a part's own sum outward, until the gap alone exceeds the best distance found. Parts of like sums
search together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.tables import batchwise, read, stored
from sellermargin.llm.whole_vectors import matrix, whole_vectors

#: Parts that search together, and entries to each side that they compare before the next check.
TOGETHER, STRIDE = 256, 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of `entries` to each of `parts` and its squared distance; ties to the lower index.

    All values are whole numbers, so every step is exact.
    """
    count, width = entries.shape
    order = np.argsort(entries.sum(1), kind="stable")
    entries, sums = entries[order], entries[order].sum(1)
    lengths, own = (entries**2).sum(1), parts.sum(1)
    by_sum, keys = np.argsort(own), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), TOGETHER):
        rows = by_sum[start : start + TOGETHER]
        block, sum_of = parts[rows], own[rows]
        squares = (block**2).sum(1)
        left = right = int(np.searchsorted(sums, sum_of[len(rows) // 2]))
        # Distance and index in one number: the least key is the nearest entry of lowest index.
        best, go_left, go_right = np.full(len(rows), np.iinfo(np.int64).max), left > 0, right < count
        while go_left or go_right:
            low, high = max(0, left - STRIDE) if go_left else left, min(count, right + STRIDE) if go_right else right
            for first, last in ((low, left), (right, high)):
                if first < last:
                    apart = squares[:, None] + lengths[first:last] - 2 * (block @ entries[first:last].T)
                    best = np.minimum(best, (apart.astype(np.int64) * count + order[first:last]).min(1))
            left, right, reach = low, high, best // count * width
            go_left = left > 0 and bool((np.maximum(sum_of - sums[left - 1], 0) ** 2 <= reach).any())
            go_right = right < count and bool((np.maximum(sums[right] - sum_of, 0) ** 2 <= reach).any())
        keys[rows] = best
    return keys % count, keys // count


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Consecutive parts of equal width (first axis); vectors that do not divide evenly end in zeros."""
    rows, size = vectors.shape
    width = -(-size // parts)
    return np.pad(vectors, ((0, 0), (0, parts * width - size))).reshape(rows, parts, width).transpose(1, 0, 2)


def train_codebooks(rows: DataFrame, size: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) of whole vectors (id, vector).

    They start as the parts of the vectors with the `entries` smallest ids (all, if fewer). In each
    round an entry becomes the mean of its parts, rounded down; one without parts stays.
    """
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow().sort_by("id")
    books = cut(matrix(first["vector"], size), parts).copy()
    names = [f"s{i}" for i in range(books.shape[2])]

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, values in enumerate(cut(matrix(batch.column("vector"), size), parts)):
                    chosen, _ = nearest_entries(values, books[part])
                    counts[part] += np.bincount(chosen, minlength=len(counts[part]))
                    for i, column in enumerate(values.T):
                        sums[part, :, i] += np.bincount(chosen, column, len(counts[part]))
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry], *sums[part, entry].astype(np.int64).T]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "entry", "n", *names])

        kinds = ", ".join(f"{name} long" for name in ["part", "entry", "n", *names])
        added = rows.select("vector").mapInArrow(add_up, kinds).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *names]))
        books = books.copy()
        for part, entry, n, *sums in added.collect():
            books[part, entry] = [total // n for total in sums]
    return books


def encode(rows: DataFrame, size: int, books: np.ndarray) -> DataFrame:
    """Codes (two hex digits a part, or more for larger codebooks) of whole vectors (id, label, vector)
    and their error, the squared distance to what the code stands for."""
    digits = max(2, len(f"{books.shape[1] - 1:x}"))

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [nearest_entries(p, book) for p, book in zip(cut(matrix(batch.column("vector"), size), len(books)), books, strict=True)]
        codes = ["".join(f"{i:0{digits}x}" for i in row) for row in np.column_stack([chosen for chosen, _ in found]).tolist()]
        error = np.sum([apart for _, apart in found], axis=0).astype(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error)], ["id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector").mapInArrow(batchwise(name), f"id long, label {label}, code string, error long")


def compress(
    vectors: DataFrame,
    scale: int = 1024,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks.

    Returns vec_id, label, code, error and label_error, the error summed over the rows of the same
    label (those without label together), which shows whom the codebooks serve badly. Components
    are rounded down to multiples of 1 / scale. Vectors that are NULL, empty, hold NULL or
    non-finite components, or have another length than most are left out, as are rows without id.
    Repeated rows count each time; other columns are ignored; an empty table gives empty codebooks.
    """
    rows, size = whole_vectors(vectors, scale, id_column, vector_column, label_column)
    if not size:
        empty = rows.select(F.col("id").alias("vec_id"), "label", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")))
        return empty.limit(0), np.zeros((parts, 0, 0))
    books = train_codebooks(rows, size, parts, entries, rounds)
    coded = stored(encode(rows, size, books))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    summed = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return summed.select(F.col("id").alias("vec_id"), "label", "code", "error", "label_error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes and errors of all embeddings, with a digest of the codebooks behind them."""
    codes, books = compress(read(spark, tables, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
