"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions in several random directions, shifted and ordered
along a Hilbert curve, once for each set of directions. Spark sorts every order by ranges and
cuts it into blocks of equal size. A query is compared with its own block and those beside it
in all orders, and the best of all are merged. How many blocks to each side are needed depends
on the vectors; a small sample of queries with exact answers settles it. Vectors without
structure need wide windows, clustered ones narrow windows.

Equal vectors are searched for once, and a vector longer than the others is brought to the same
length by one more coordinate, which turns the largest inner product into the nearest point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import batchwise, read, stored
from sellermargin.operators.numbering import number_rows

#: Curves, dimensions of each and bits of a dimension: a place on a curve has 60 bits.
CURVES, DIMENSIONS, BITS = 24, 12, 5
#: Vectors of a block.
BLOCK = 512
#: Vectors that place the curves' cells, queries answered exactly, and the share of true
#: neighbours that the windows must hold for those.
FITTED, TRIED, RECALL = 5_000, 128, 0.97


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of cells (rows of coordinates below 2**bits).

    The curve visits the halves of the cube in Gray-code order; each level reflects and swaps
    axes so that one half's end touches the next one's start.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            upper = x[axis] >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> level & 1
    return place


class Curves:
    """Random directions and cell borders of all curves, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, length: float, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.length = length
        sample = self.lifted(sample)
        size = max(sample.shape[1], DIMENSIONS)
        self.turns = [np.linalg.qr(draw.normal(size=(size, size)))[0][: sample.shape[1], :DIMENSIONS] for _ in range(CURVES)]
        self.borders = []
        for turn in self.turns:
            shares = (np.arange(1, 1 << BITS)[:, None] - draw.uniform(0, 1, DIMENSIONS)) / (1 << BITS)
            values = sample @ turn
            self.borders.append(np.column_stack([np.quantile(values[:, i], shares[:, i]) for i in range(DIMENSIONS)]))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector (row) on each curve (column)."""
        vectors, places = self.lifted(vectors), []
        for turn, borders in zip(self.turns, self.borders, strict=True):
            values = vectors @ turn
            cells = np.column_stack([np.searchsorted(borders[:, i], values[:, i]) for i in range(DIMENSIONS)])
            places.append(hilbert_places(cells, BITS))
        return np.column_stack(places)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the `most` largest scores, ties to smaller ids."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort([ids[chosen], -scores[chosen]])][:most]


def nearest(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The `neighbours` rows of largest inner product for each query among the rows of `vectors`.

    Returns query_id, rank (from 1), vec_id and score, in double precision. Ties go to smaller
    ids. A query is no neighbour of itself; with fewer candidates all are returned. Vectors
    that are NULL, zero, or hold NULL or non-finite components take no part, nor do those of
    another length than most or rows without id. Rows that repeat in full count once; other
    columns are ignored.
    """
    spark, most = vectors.sparkSession, neighbours + 1
    vector = F.col("vector")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & fine).distinct()
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)

    # Equal vectors form one point; only its smallest ids can be among the nearest.
    rows = stored(rows.where(F.size("vector") == sizes["size"]).withColumn("point", F.xxhash64("vector")))
    order = Window.partitionBy("point").orderBy("id")
    members = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
    asking = rows.where("asks").select("point", F.col("id").alias("query_id"))
    points = stored(
        members.groupBy("point").agg(F.min_by("vector", "id").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
        .join(asking.select("point", F.lit(True).alias("asks")).distinct(), "point", "left")
    )
    total = points.count()
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    length = points.agg(F.max(squares)).first()[0] ** 0.5
    every = max(1, total // FITTED)
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(every)) == 0).select("vector").limit(4 * FITTED).toArrow()
    if not sample.num_rows:
        sample = points.select("vector").limit(FITTED).toArrow()
    curves = spark.sparkContext.broadcast(Curves(matrix(sample["vector"]), length))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = curves.value.places(matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, CURVES), np.int64)
        curve = np.tile(np.arange(CURVES, dtype=np.int32), len(found))
        points = np.repeat(batch.column("point").to_numpy(), CURVES)
        return pa.RecordBatch.from_arrays([pa.array(curve), pa.array(found.ravel()), pa.array(points)], ["curve", "place", "point"])

    placed = points.select("point", "vector").mapInArrow(batchwise(place), "curve int, place long, point long")
    numbered = number_rows(placed, [F.col("curve"), F.col("place"), F.col("point")], "n")
    block = F.floor((F.col("n") - 1 - F.col("curve") * F.lit(total)) / BLOCK).cast("int")
    blocks = numbered.select("curve", "point", block.alias("block"))
    reach = _reach(points, blocks, total, neighbours)

    stands = blocks.join(points.select("point", "vector"), "point").select("curve", "block", "point", "vector")
    beside = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)).alias("near_block")
    asks = blocks.join(points.where("asks").select("point", "vector"), "point").select(
        F.col("curve").alias("on"), beside, F.col("point").alias("query"), F.col("vector").alias("asked")
    )

    def compare(ask: pa.Table, stand: pa.Table) -> pa.Table:
        if not stand.num_rows or not ask.num_rows:
            return pa.table({"point": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})
        ids, candidates, found, scores = stand["point"].to_numpy(), matrix(stand["vector"]), [], []
        for start in range(0, ask.num_rows, BLOCK):
            for row in matrix(ask["asked"].slice(start, BLOCK)) @ candidates.T:
                chosen = best(ids, row, most)
                found.append(ids[chosen])
                scores.append(row[chosen])
        return pa.table({"point": ask["query"], "found": pa.array(found), "scores": pa.array(scores)})

    near = asks.groupBy("on", "near_block").cogroup(stands.groupBy("curve", "block")).applyInArrow(
        compare, "point long, found array<long>, scores array<double>"
    )

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["found"].combine_chunks().flatten().to_numpy(), return_index=True)
        scores = table["scores"].combine_chunks().flatten().to_numpy()[first]
        chosen = best(ids, scores, most)
        return pa.table({"point": pa.array([key[0].as_py()] * len(chosen), pa.int64()), "other": ids[chosen], "score": scores[chosen]})

    merged = near.groupBy("point").applyInArrow(merge, "point long, other long, score double")
    others = points.select(F.col("point").alias("other"), F.explode("ids").alias("vec_id"))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.join(others, "other").join(asking, "point").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _reach(points: DataFrame, blocks: DataFrame, total: int, neighbours: int) -> int:
    """Blocks to each side that hold RECALL of the true neighbours of a few queries."""
    last = (total - 1) // BLOCK
    if last == 0:
        return 0
    tried = points.where("asks").orderBy(F.xxhash64("point", F.lit(1))).limit(TRIED).select("point", "vector").toArrow()
    if not tried.num_rows:
        return 0
    own, asked = tried["point"].to_numpy(), matrix(tried["vector"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, scores = batch.column("point").to_numpy(), asked @ matrix(batch.column("vector")).T
                for query, row in zip(own.tolist(), scores, strict=True):
                    chosen = best(ids, row, neighbours + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query] * len(chosen), pa.int64()), pa.array(ids[chosen]), pa.array(row[chosen])], ["query", "point", "score"]
                    )

    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    answers = (
        points.select("point", "vector").mapInArrow(exact, "query long, point long, score double")
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= neighbours + 1).where("query <> point").select("query", "point")
    )
    there = answers.join(blocks, "point")
    here = blocks.select(F.col("point").alias("query"), "curve", F.col("block").alias("own"))
    apart = there.join(here, ["query", "curve"]).groupBy("query", "point").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("apart"))
    counts = {row["apart"]: row["count"] for row in apart.groupBy("apart").count().collect()}
    wanted, held = RECALL * sum(counts.values()), 0
    for distance in sorted(counts):
        held += counts[distance]
        if held >= wanted:
            return int(distance)
    return last


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
