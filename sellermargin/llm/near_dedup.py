"""Near-duplicate documents with an LSH forest of MinHash signatures.

A document is the set of its word shingles. Several trees sort the signatures, each by its own
sequence of hashes. In such an order the documents next to each other share the longest common
prefix, however deep that is where they stand: crowded regions are told apart by deeper
prefixes, sparse ones by short ones. Neighbours become candidates, and every link is confirmed
on the full sets. In groups of many copies a document can resemble the original alone; further
rounds compare each document with the best-linked neighbours of its neighbours, until a round
finds no link.

That joins nearly all groups cheaply. An exact join then finds the links between groups that are
left: two sets that overlap enough have one of their rarest shingles in common, so documents of
different groups are compared whenever they share one of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.components import components
from sellermargin.llm.tables import batchwise, mark_keys, read, stored
from sellermargin.llm.words import as_binary, fingerprints, mix, sequences, slices, spans

#: Hashes of a signature, trees, hashes that a tree sorts by, and those that neighbours must share.
HASHES, TREES, DEPTH, SHARED = 128, 24, 16, 4
#: Leading bytes of a hash that a tree sorts by.
BYTES = 2
#: Documents after each in a tree's order that it is compared with.
NEIGHBOURS = 2
#: Counters that tell rare shingles from common ones, in chunks; several shingles may share one.
COUNTERS, CHUNK = 1 << 22, 1 << 16
#: Bits of a bitmap of document ids: 2 MB, as several are broadcast in a run.
ID_BITS = 1 << 24
#: Documents with the same rare shingle that one task compares others with.
BLOCK = 1_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _tree_hashes() -> np.ndarray:
    draw, rows = np.random.default_rng(5), []
    while len(rows) < TREES:
        order = draw.permutation(HASHES)
        rows += [order[i : i + DEPTH] for i in range(0, HASHES - DEPTH + 1, DEPTH)]
    return np.array(rows[:TREES])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of runs of `size` words; a shorter text is one run."""
    return np.unique(sequences(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * _FACTORS).min(0), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(texts):
        starts, ends, at = spans(data, offsets)
        words = fingerprints(data, starts, ends, fold=True)
        yield from (shingle_set(words[a:b], size) for a, b in zip(at[:-1], at[1:], strict=True))


def _signatures(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, keys, marks = [], [], []
        for shingles in _sets(as_binary(batch.column("text")), size):
            counts.append(len(shingles))
            total = [int(x.sum(dtype=np.uint64)) for x in (shingles, mix(shingles))]
            keys.append(np.array(total, np.uint64).tobytes() if len(shingles) else None)
            marks.append(signature(shingles).tobytes() if len(shingles) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
            ["id", "n_shingles", "set_key", "signature"],
        )

    return batchwise(run)


def _neighbours(percent: int):
    """Pairs of ids that are close in the order of a tree and share its first hashes.

    Sets whose sizes differ too much to overlap by `percent` are no candidates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = BYTES * SHARED + 1
        last_ids, last_sizes, last_marks = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width), np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("place").cast(pa.binary()).to_pylist()
            marks = np.frombuffer(b"".join(p[:width] for p in place), np.uint8).reshape(len(place), -1)
            ids = np.concatenate([last_ids, batch.column("id").to_numpy()])
            sizes = np.concatenate([last_sizes, batch.column("n_shingles").to_numpy()])
            marks = np.concatenate([last_marks, marks])
            pairs = []
            for gap in range(1, NEIGHBOURS + 1):
                same = (marks[gap:] == marks[:-gap]).all(1)
                same[: max(0, len(last_ids) - gap)] = False
                low, high = np.minimum(sizes[gap:], sizes[:-gap]), np.maximum(sizes[gap:], sizes[:-gap])
                same &= 100 * low >= percent * high
                pairs.append(np.column_stack([ids[:-gap][same], ids[gap:][same]]))
            found = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(found.min(1)), pa.array(found.max(1))], ["a", "b"])
            last_ids, last_sizes, last_marks = ids[-NEIGHBOURS:], sizes[-NEIGHBOURS:], marks[-NEIGHBOURS:]

    return run


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _frequencies(rows: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are: a byte each, 8 steps for every doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        with np.errstate(over="ignore"):
            for batch in batches:
                for shingles in _sets(as_binary(batch.column("text")), size):
                    np.add.at(counts, _counter(shingles), 1)
        for chunk, part in enumerate(counts.reshape(-1, CHUNK)):
            used = np.flatnonzero(part)
            if len(used):
                columns = [[chunk], [used.astype(np.uint16).tobytes()], [part[used].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "used", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, used, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums.setdefault(chunk, np.zeros(CHUNK, np.int64))[np.frombuffer(used, np.uint16)] += np.frombuffer(counts, np.int64)
        for chunk, total in sums.items():
            steps = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([steps.tobytes()])], ["chunk", "steps"])

    parts = rows.select("text").mapInArrow(count, "chunk long, used binary, counts binary")
    found = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint8)
    for row in parts.repartition("chunk").mapInArrow(add, "chunk long, steps binary").collect():
        found[row["chunk"]] = np.frombuffer(row["steps"], np.uint8)
    return found.ravel()


def _rarest(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n_shingles and the rarest shingles of each text.

    They are so many that two sets that overlap by `percent` have one of them in common. That holds
    for any order of the shingles that is the same for all texts; rare ones first makes few pairs.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_frequencies(rows, size))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, rarest = [], []
        for shingles in _sets(as_binary(batch.column("text")), size):
            n = len(shingles)
            order = np.argsort(shared.value[_counter(shingles)], kind="stable")
            sizes.append(n)
            rarest.append(shingles[order[: n + 1 + -percent * n // 100]].view(np.int64) if n else [])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))], ["id", "n_shingles", "rarest"]
        )

    return rows.mapInArrow(batchwise(run), "id long, n_shingles long, rarest array<long>")


def _pairs_apart(rarest: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of ids of different groups that share one of their rarest shingles."""
    grouped = stored(
        rarest.join(groups, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"), "rarest")
    )
    held = grouped.select("id", "n_shingles", "component", F.posexplode("rarest").alias("place", "shingle"))
    between = stored(
        held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    )
    held = mark_keys(held, F.col("shingle"), between, "_between").where("_between").drop("_between")
    held = stored(held.join(between, "shingle"))
    # Of two documents of different groups, one at least is outside the shingle's largest group.
    sizes = held.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.ceil(F.sum("size") / BLOCK).alias("blocks")
    )
    held = held.join(sizes, "shingle")
    # A common shingle's documents are split into blocks, each compared in its own task.
    outside = held.where("component <> largest").select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.col("id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("component").alias("group_a"), F.col("place").alias("place_a"),
    )
    others = held.select(
        "shingle", F.pmod(F.xxhash64("id"), "blocks").alias("block"),
        F.col("id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("component").alias("group_b"), F.col("place").alias("place_b"),
    )
    # The first shingle that two sets share must leave enough others after it in both.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    near = (F.col("group_a") != F.col("group_b")) & ((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b")))
    pairs = outside.join(others, ["shingle", "block"]).where(near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _counts(shingles: np.ndarray) -> bytes | None:
    """How many shingles start with each byte, or None when a count needs more than a byte."""
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _may_overlap(percent: int):
    """Whether two sets can overlap by `percent`: they share at most the lesser count of each byte."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        possible = np.ones(batch.num_rows, bool)
        known = np.flatnonzero(np.logical_and(*(c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns[2:])))
        if len(known):
            first, second = (np.frombuffer(b"".join(c.take(known).to_pylist()), np.uint8).reshape(-1, 256) for c in batch.columns[2:])
            both = np.minimum(first, second).sum(1, dtype=np.int64)
            possible[known] = 100 * both >= percent * (first.sum(1, dtype=np.int64) + second.sum(1, dtype=np.int64) - both)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(possible)], ["a", "b", "possible"])

    return batchwise(run)


def _confirm(percent: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            first, second = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(first, second, assume_unique=True))
            linked.append(100 * both >= percent * (len(first) + len(second) - both))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return batchwise(run)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group the rows of `docs` whose shingle sets overlap by `percent` of their union or more.

    Returns a row per row of `docs`: doc_id, n_shingles, component_id (the smallest id that
    links lead to, its own included) and kept (doc_id = component_id). A to Z count as a to z.
    A text with fewer words than a shingle is one shingle; one without words, or NULL, has none
    and stays alone, as does a row without id. Rows that repeat an id keep its component. Ids
    are integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(
        rows.mapInArrow(_signatures(shingle_words), "id long, n_shingles long, set_key binary, signature binary")
    )
    classes = signed.where("id is not null and set_key is not null").groupBy("set_key").agg(F.min("id").alias("class_id"))
    members = stored(
        signed.select("id", "n_shingles", "set_key").where("id is not null and set_key is not null").join(classes, "set_key")
        .select("id", "n_shingles", "class_id")
    )
    trees = _tree_hashes()

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES, 4)[:, :, :BYTES]
        n = len(marks)
        keys = np.empty((len(trees), n, 1 + BYTES * DEPTH), np.uint8)
        for t, hashes in enumerate(trees):
            keys[t, :, 0] = t
            keys[t, :, 1:] = marks[:, hashes].reshape(n, -1)
        place = pa.Array.from_buffers(pa.binary(keys.shape[2]), len(trees) * n, [None, pa.py_buffer(keys)])
        return pa.RecordBatch.from_arrays(
            [place.cast(pa.binary()), *(pa.array(np.tile(batch.column(c).to_numpy(), len(trees))) for c in ("id", "n_shingles"))],
            ["place", "id", "n_shingles"],
        )

    distinct = signed.join(classes, [signed.set_key == classes.set_key, signed.id == classes.class_id]).select("id", "n_shingles", "signature")
    placed = stored(distinct).mapInArrow(batchwise(places), "place binary, id long, n_shingles long")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    candidates = stored(ordered.mapInArrow(_neighbours(percent), "a long, b long").where("a <> b").distinct())

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(s.tobytes(), _counts(s)) for s in _sets(as_binary(batch.column("text")), shingle_words)]
        return pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array([f[i] for f in found], pa.binary()) for i in (0, 1))], ["id", "shingles", "counts"])

    def sets_of(pairs: DataFrame) -> DataFrame:
        compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        # Few documents have candidates; only texts of those move.
        marked = mark_keys(rows, F.xxhash64("id"), compared.select(F.xxhash64("id").alias("key")), "_compared", ID_BITS)
        texts = marked.where("_compared").groupBy("id").agg(F.max("text").alias("text")).join(compared, "id")
        return stored(texts.select("id", "text").mapInArrow(batchwise(shingles), "id long, shingles binary, counts binary"))

    def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(end), F.col(column).alias(f"set_{end}")), end)
        return pairs.select("a", "b", "set_a", "set_b")

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        # Small counts rule most pairs out, so few whole sets have to move.
        bounded = stored(with_both(pairs, sets, "counts").mapInArrow(_may_overlap(percent), "a long, b long, possible boolean"))
        close = bounded.where("possible").select("a", "b")
        asked = close.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("key"))
        needed = mark_keys(sets, F.xxhash64("id"), asked, "_needed", ID_BITS).where("_needed")
        linked = with_both(close, needed, "shingles").mapInArrow(_confirm(percent), "a long, b long, linked boolean")
        return stored(linked.unionByName(bounded.where("not possible").select("a", "b", F.lit(False).alias("linked"))))

    def joined(found: DataFrame, more: DataFrame) -> DataFrame:
        # Groups found so far are stars already; only new links have to be worked in.
        links = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        return components(links.unionByName(more.where("linked").select("a", "b")))

    sets = sets_of(candidates)
    checked = confirmed(candidates, sets)
    found = components(checked.where("linked").select("a", "b"))
    while True:
        more = confirmed(_hub_pairs(checked, found).join(checked, ["a", "b"], "left_anti"), sets)
        if more.where("linked").isEmpty():
            break
        checked = checked.unionByName(more)
        found = joined(found, more)
    single = _rarest(rows.where("id is not null"), shingle_words, percent).join(classes.select(F.col("class_id").alias("id")), "id")
    left = stored(_pairs_apart(single, found, percent).join(checked, ["a", "b"], "left_anti"))
    found = joined(found, confirmed(left, sets_of(left)))
    grouped = members.join(found.withColumnRenamed("id", "class_id"), "class_id", "left").groupBy("id").agg(
        F.min(F.coalesce("component", "class_id")).alias("component_id")
    )
    return (
        signed.select("id", "n_shingles").join(grouped, "id", "left")
        .select(
            F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
        )
    )


def _hub_pairs(checked: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of each document and the best-linked neighbour of one that it resembles."""
    def turned(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = turned(checked.where("linked"))
    # Documents that links join already need no further comparison.
    apart = checked.where("not linked").select("a", "b")
    for end in ("a", "b"):
        apart = apart.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    both = turned(apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    degrees = links.groupBy("a").agg(F.count("*").alias("degree"))
    hubs = (
        links.join(degrees.select(F.col("a").alias("b"), "degree"), "b")
        .groupBy("a").agg(F.max(F.struct("degree", -F.col("b"))).alias("best"), F.first("a").alias("self"))
        .join(degrees, "a")
        .select(F.col("a").alias("b"), F.when(F.col("best.degree") > F.col("degree"), -F.col("best.col2")).otherwise(F.col("a")).alias("hub"))
    )
    near = both.join(hubs, "b").where("a <> hub")
    return near.select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b")).distinct()


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` without those that a document of a smaller id stands for."""
    groups = stored(near_duplicates(docs, id_column=id_column, **options).where("not kept").select("doc_id").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id"))
    marked = mark_keys(rows, F.xxhash64("doc_id"), groups.select(F.xxhash64("doc_id").alias("key")), "_dropped", ID_BITS)
    checked = marked.where("_dropped").join(groups, "doc_id", "left_anti")
    return marked.where("not _dropped").select("row.*").unionByName(checked.select("row.*"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, tables, "documents"), shingle_words=2)
