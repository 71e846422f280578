"""Mix sources to target weights, exactly and without a central shuffle plan.

A hash of the document id permutes the documents of each source and deals them into blocks.
The mix takes whole blocks, again from the first block in a second pass, until a source has its
target; in the last block it takes the documents that fit. A splitting tree deals the taken
blocks to the output shards: at each node a multivariate hypergeometric draw divides the block
quotas of all sources between two halves, just as a full shuffle would. The draw at a node
depends on its place alone, so every task finds the shard of a block by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import read, stored

#: Documents that a block holds on average, and the most blocks of a source: with more
#: documents the blocks grow, so the table of blocks stays small enough to broadcast.
BLOCK_DOCUMENTS, MOST_BLOCKS = 256, 4096


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, limit: float) -> dict:
    """Split `share` times all sizes over the sources by weight, at most `limit` times a source.

    Sources in code-point order, None last, take the weights in turn. What a full source cannot
    take is split again over the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, rest = {}, share * sum(sizes.values())
    while weight:
        unit = rest / sum(weight.values())
        full = [s for s in weight if unit * weight[s] >= limit * sizes[s]]
        for source in full or list(weight):
            targets[source] = float(limit * sizes[source] if full else unit * weight[source])
        rest -= sum(targets[s] for s in full)
        weight = {s: w for s, w in weight.items() if s not in targets}
    return targets


class SplittingTree:
    """Deal `counts[s]` blocks of each source s to `shards` (a power of two) equal shards."""

    def __init__(self, counts: list[int], shards: int, seed: int):
        self.counts, self.shards, self.seed = np.array(counts, np.int64), shards, seed
        self.left: dict[tuple[int, int], np.ndarray] = {}

    def shard(self, source: int, index: int) -> int:
        """The shard that gets block `index` of those taken from `source`."""
        counts, place, width, level = self.counts, 0, self.shards, 0
        while width > 1:
            node = (level, place)
            if node not in self.left:
                draw = np.random.default_rng([self.seed, *node])
                self.left[node] = draw.multivariate_hypergeometric(counts, int(counts.sum()) // 2, method="marginals")
            left = self.left[node]
            goes_left = index < left[source]
            index, counts = (index, left) if goes_left else (index - int(left[source]), counts - left)
            level, width, place = level + 1, width // 2, 2 * place + (not goes_left)
        return place


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the documents of a source's last block, take those that fit into the words left."""
    rows = rows.sort_values(["_order", "_size"], kind="stable").reset_index(drop=True)
    left, chosen = float(rows["_rest"].iloc[0]), np.zeros(len(rows), bool)
    sizes = rows["_size"].to_numpy()
    start = int(np.searchsorted(np.cumsum(sizes), left, "right"))
    chosen[:start] = True
    left -= sizes[:start].sum()
    for i in start + np.argsort(-sizes[start:], kind="stable"):
        if sizes[i] <= left:
            chosen[i], left = True, left - sizes[i]
    others = rows["_size"].where(~chosen)
    if others.notna().any() and (others - left).abs().min() < left:
        chosen[int((others - left).abs().idxmin())] = True
    rows["_copies"] = rows["_copies"] + chosen
    return rows


def mix(
    docs: DataFrame,
    size: F.Column,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    limit: int = 2,
    shards: int = 64,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Choose how often each row of `docs` enters the mix, and into which shards.

    Returns each row of `docs` as `row`, with size, source_size and target (of its source),
    copies (0 to `limit`) and shards, one per copy. The words taken from a source miss its
    target by less than half a document of its last block. A NULL source is a source of its
    own; rows without words cost nothing; an empty table gives an empty mix; reruns agree. One
    row per source passes through the driver.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("_name"), size.alias("_size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("_order"),
    )
    light = stored(keyed.select("_name", "_size", "_order"))
    totals = light.groupBy("_name").agg(F.sum("_size").alias("words"), F.count("*").alias("rows")).collect()
    targets = source_targets({t["_name"]: t["words"] for t in totals}, weights, share, limit)
    sources = spark.createDataFrame(
        [
            (i, t["_name"], t["words"], targets[t["_name"]], min(MOST_BLOCKS, t["rows"] // BLOCK_DOCUMENTS + 1))
            for i, t in enumerate(sorted(totals, key=lambda t: (t["_name"] is None, t["_name"] or "")))
        ],
        "_source int, _name string, _source_size long, _target double, _blocks int",
    )

    def placed(rows: DataFrame) -> DataFrame:
        return (
            rows.join(F.broadcast(sources.withColumnRenamed("_name", "_key")), F.col("_name").eqNullSafe(F.col("_key")))
            .withColumn("_block", F.pmod("_order", "_blocks").cast("int"))
            .drop("_key")
        )

    by_block = placed(light).groupBy("_source", "_block", "_source_size", "_target", "_blocks")
    before = F.sum("words").over(Window.partitionBy("_source").orderBy("_block")) - F.col("words")
    passes = [F.col("_target") - before - i * F.col("_source_size") for i in range(limit)]
    whole = sum((F.when(p >= F.col("words"), 1).otherwise(0) for p in passes), F.lit(0))
    cut = F.coalesce(*(F.when((p > 0) & (p < F.col("words")), p) for p in passes))
    blocks = stored(by_block.agg(F.sum("_size").alias("words")).withColumns({"_copies": whole, "_rest": cut}))
    taken = blocks.select("_source", (F.col("_copies") + F.col("_rest").isNotNull().cast("int")).alias("n"))
    counts = {row["_source"]: row["n"] for row in taken.groupBy("_source").agg(F.sum("n").alias("n")).collect()}
    tree = ([counts.get(i, 0) for i in range(len(totals))], shards, seed)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = SplittingTree(*tree)
        for rows in batches:
            times = rows["_copies"] + rows["_rest"].notna()
            rows["_shards"] = [
                [found.shard(s, i * n + b) for i in range(t)]
                for s, b, n, t in zip(rows["_source"], rows["_block"], rows["_blocks"], times, strict=True)
            ]
            yield rows

    columns = "_source int, _block int, _blocks int, _copies int, _rest double"
    dealt = blocks.select("_source", "_block", "_blocks", "_copies", "_rest").mapInPandas(
        deal, f"{columns}, _shards array<int>"
    )
    rows = placed(keyed).join(F.broadcast(dealt.drop("_blocks")), ["_source", "_block"])
    edge = rows.where("_rest is not null")
    chosen = edge.groupBy("_source").applyInPandas(_fit, edge.schema)
    every = rows.where("_rest is null").unionByName(chosen)
    return every.select(
        "row", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        F.col("_copies").alias("copies"), F.slice("_shards", F.lit(1), F.col("_copies")).alias("shards"),
    )


def mixed_documents(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: a row of `docs` for every copy taken, dealt to shards and shuffled there."""
    chosen = mix(docs, word_count(text_column), id_column=id_column, **options)
    copies = chosen.select("row", F.posexplode("shards").alias("copy", "shard"))
    placed = copies.withColumn("place", F.xxhash64("copy", "shard", F.col(f"row.{id_column}")))
    return placed.repartition("shard").sortWithinPartitions("shard", "place").select("row.*")


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, against its source's target."""
    docs = read(spark, tables, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix(stored(docs), F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "shards"
    )
