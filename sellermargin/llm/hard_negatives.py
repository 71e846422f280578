"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Spark deals the rows to shards, and every shard answers all anchors from an inverted multi-index of
its own. Vectors are cut in half, and each half has a small codebook, so a pair of entries is a
cell of rows. By the triangle inequality no row of a cell scores more than the two entries' scores
plus the entries' radii times the length of the anchor's halves. A heap yields the cells by this
bound from the highest on, and a search ends once the rows found cannot be beaten by what is left.
The shards' best rows are then merged, so results are exact whatever the codebooks are like.

Positives are found first; their scores give the windows that negatives must fall into.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import stored
from sellermargin.llm.whole_vectors import matrix, whole_vectors

#: Rows of a shard and anchors that meet it at once; both bound a task's memory.
SHARD_ROWS, ANCHORS = 1 << 17, 1 << 15
#: Smaller shards keep more cores busy, down to this size.
LEAST_ROWS = 1 << 13
#: Rows of an average cell, and rows that fit a codebook of a shard.
CELL_ROWS, FITTED = 128, 4096


def half_codebook(halves: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries for half vectors, the entry of each row, and each entry's radius over its rows."""
    sample = halves[:: -(-len(halves) // FITTED)]
    entries = sample[:: -(-len(sample) // size)].copy()

    def assigned(rows: np.ndarray) -> np.ndarray:
        return np.argmin((entries**2).sum(1) - 2 * (rows @ entries.T), axis=1)

    for _ in range(5):
        own = assigned(sample)
        for entry in np.unique(own):
            entries[entry] = sample[own == entry].mean(0)
    own, radii = assigned(halves), np.zeros(len(entries))
    np.maximum.at(radii, own, np.sqrt(((halves - entries[own]) ** 2).sum(1)))
    return entries, own, radii


class MultiIndex:
    """Rows (ids, labels, vectors of whole numbers) in cells of two half-vector codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        size, self.half = max(1, round((len(ids) / CELL_ROWS) ** 0.5)), (vectors.shape[1] + 1) // 2
        self.books = [half_codebook(h, size) for h in (vectors[:, : self.half], vectors[:, self.half :])]
        width = len(self.books[1][0])
        cell = self.books[0][1] * width + self.books[1][1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0][0]) * width + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows as (highest possible score, first row, end), by that score from the highest."""
        orders, bounds = [], []
        for (entries, _, radii), part in zip(self.books, (anchor[: self.half], anchor[self.half :]), strict=True):
            bound = entries @ part + radii * np.sqrt(part @ part)
            order = np.argsort(-bound)
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        (first, second), (high, low), width = orders, bounds, len(orders[1])
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < width:
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = first[i] * width + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # One more than the bound makes up for rounding; scores are whole numbers.
                yield 1 - bound, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: Sequence[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score) the ids and scores of its `most` best `wanted` rows.

        Ties go to smaller ids. The search stops when no cell left can change any window.
        """
        rows, scores, new, seen = np.zeros(0, np.int64), np.zeros(0), [], 0
        lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)

        def add() -> None:
            nonlocal rows, scores
            at = np.concatenate([np.arange(first, end) for first, end in new])
            found = np.concatenate([self.vectors[first:end] @ anchor for first, end in new])
            kept = wanted[at] & (found >= lowest) & (found <= highest)
            rows, scores = np.append(rows, at[kept]), np.append(scores, found[kept])
            new.clear()

        def certified(bound: float) -> bool:
            """Whether every window is full of scores above `bound` or lies above it."""
            for low, high in windows:
                inside = scores[(scores >= low) & (scores <= high)]
                if bound >= low and (len(inside) < most or np.partition(inside, len(inside) - most)[len(inside) - most] <= bound):
                    return False
            return True

        waiting = 0
        for bound, first, end in self.cells(anchor):
            if waiting > seen // 4 + CELL_ROWS:
                add()
                seen, waiting = seen + waiting, 0
                if certified(bound):
                    break
            if bound < lowest:
                break
            new.append((first, end))
            waiting += end - first
        if new:
            add()
        answers = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort([self.ids[rows[inside]], -scores[inside]])][:most]
            answers.append((self.ids[rows[best]], scores[best]))
        return answers


def _on_shards(rows: DataFrame, anchors: DataFrame, size: int, answer: Callable, result: str) -> DataFrame:
    """Call `answer(index, anchor row, anchor vector)` for every anchor on every shard of `rows`."""
    spark = rows.sparkSession
    total, asked = rows.count(), anchors.count()
    shards = max(1, total // SHARD_ROWS + 1, min(total // LEAST_ROWS, 2 * spark.sparkContext.defaultParallelism))
    blocks = asked // ANCHORS + 1
    names = [column.split()[0] for column in result.split(", ")]

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return table.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def meet(stand: pa.Table, ask: pa.Table) -> pa.Table:
        found = []
        if stand.num_rows and ask.num_rows:
            index = MultiIndex(stand["id"].to_numpy(), stand["label"].to_numpy(), matrix(stand["vector"], size))
            for row, vector in zip(ask.drop(["vector"]).to_pylist(), matrix(ask["vector"], size), strict=True):
                found += answer(index, row, vector)
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * len(names), names)

    stands = dealt(rows, "_shard", shards, "_block", blocks).groupBy("_shard", "_block")
    asks = dealt(anchors, "_block", blocks, "_shard", shards).groupBy("_shard", "_block")
    return stands.cogroup(asks).applyInArrow(meet, result)


def _best(found: DataFrame, keys: Sequence[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The best rows of other labels within a window below the score of each anchor's positives.

    Components are rounded down to multiples of 1 / scale and scores are inner products of the
    whole numbers, so they are exact. An anchor's positives are its `positives` best other rows of
    the same label. For each, the `negatives` best rows of other labels that score between
    percent[0] and percent[1] of the positive's score are returned (all, if fewer): anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to smaller ids.

    Rows without label or id take no part, nor do vectors that are NULL, empty, hold NULL or
    non-finite components, or have another length than most. Ids are taken to be unique. An anchor
    without positives, or whose positives score below 0, has no negatives.
    """
    low, high = percent
    asked = vectors.withColumn("_label", F.struct(F.xxhash64(F.col(label_column)).alias("label"), is_anchor.alias("asks"))).where(F.col(label_column).isNotNull())
    rows, size = whole_vectors(asked, scale, id_column, vector_column, "_label")
    rows = stored(rows.select("id", "label.label", "label.asks", "vector"))
    stands, anchors = rows.drop("asks"), rows.where("asks").drop("asks")

    def nearest(index: MultiIndex, row: dict, vector: np.ndarray) -> list[tuple]:
        wanted = (index.labels == row["label"]) & (index.ids != row["id"])
        [(ids, scores)] = index.search(vector, wanted, [(-np.inf, np.inf)], positives)
        return [(row["id"], other, int(score)) for other, score in zip(ids.tolist(), scores.tolist(), strict=True)]

    near = _on_shards(stands, anchors, size, nearest, "anchor_id long, positive_id long, positive_score long")
    pairs = _best(near, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    listed = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(anchors.join(listed, "id"))

    def below(index: MultiIndex, row: dict, vector: np.ndarray) -> list[tuple]:
        scores = [(p["positive_id"], p["positive_score"]) for p in row["positives"]]
        windows = [(-(-low * score // 100), high * score // 100) for _, score in scores]
        answers = index.search(vector, index.labels != row["label"], windows, negatives)
        return [
            (row["id"], positive, other, score, int(negative))
            for (positive, score), (ids, found) in zip(scores, answers, strict=True)
            for other, negative in zip(ids.tolist(), found.tolist(), strict=True)
        ]

    kinds = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    ranked = _best(_on_shards(stands, asking, size, below, kinds), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
