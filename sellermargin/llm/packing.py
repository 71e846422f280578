"""Pack tokenized documents into fixed windows with almost no padding.

Long documents are cut into full windows; what remains of each document is one piece shorter
than a window. The global histogram of piece lengths is small, so a non-negative least-squares
fit over many ways to fill a window, each with up to three lengths, tells how often to use each.
Pieces take their places by their rank among those of their length. Pieces that the rounded
counts leave over are packed greedily in independent groups, longest fitting piece first, and
only there is a piece cut to close a gap.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import read, stored
from sellermargin.llm.word_ids import worker_word_ids
from sellermargin.llm.words import as_binary

#: Token step between the lengths that the fit tells apart.
STEP = 8
#: How often a filling may repeat a length.
REPEATS = 12
#: Left-over pieces are cut at multiples of so many tokens; a checksum is kept for each such part.
PART = 256
#: Left-over pieces that one task packs.
GROUP_PIECES = 5_000
#: Bytes of text that are tokenized at once.
SLICE_BYTES = 1 << 20

_POLYNOMIAL = 0xEDB88320


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of CRC-32, lowest degree in the highest bit."""
    product = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc(first: int, second: int, second_bytes: int) -> int:
    """CRC-32 of two byte strings after another, from their own checksums."""
    shift, power, n = 1 << 31, 1 << 23, second_bytes
    while n:
        if n & 1:
            shift = _times(shift, power)
        power, n = _times(power, power), n >> 1
    return _times(shift, first) ^ second


def window_fillings(units: int) -> np.ndarray:
    """Ways to write `units` as a sum, as up to three (number, repeats), padded with zeros.

    One or two numbers may repeat up to REPEATS times; three different ones stand once each.
    """
    ways = [(units // n, n, 0, 0, 0, 0) for n in range(1, REPEATS + 1) if units % n == 0]
    for n in range(1, REPEATS + 1):
        for m in range(1, REPEATS + 1):
            # The larger number n times, the smaller one m times.
            ways += [(a, n, (units - n * a) // m, m, 0, 0) for a in range(1, (units - 1) // n + 1) if (units - n * a) % m == 0 and (units - n * a) // m < a]
    ways += [(a, 1, b, 1, units - a - b, 1) for a in range(1, units) for b in range((units - a) // 2 + 1, min(a, units - a))]
    return np.array(ways).reshape(-1, 3, 2)


def fit_fillings(counts: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """The fillings to use and how often, so that they take `counts[n]` pieces of n units.

    Accelerated projected gradients solve the non-negative least-squares problem, in which every
    filling is scaled to length one. Results are rounded up as far as there are pieces.
    """
    ways = window_fillings(len(counts) - 1)
    numbers, repeats = ways[:, :, 0], ways[:, :, 1]
    size = 1 / np.sqrt((repeats**2).sum(1))
    share, goal = repeats * size[:, None], counts.astype(float)
    goal[0] = 0

    def pieces(x: np.ndarray) -> np.ndarray:
        return np.bincount(numbers.ravel(), (x[:, None] * share).ravel(), len(counts))

    def fillings(y: np.ndarray) -> np.ndarray:
        return (y[numbers] * share).sum(1)

    vector = np.ones(len(counts))
    for _ in range(30):
        vector = pieces(fillings(vector))
        vector /= np.linalg.norm(vector)
    rate = 1 / (np.linalg.norm(pieces(fillings(vector))) * 1.05)
    x = ahead = np.zeros(len(ways))
    t = 1.0
    for _ in range(steps):
        slope = fillings(pieces(ahead) - goal)
        new = np.maximum(0, ahead - rate * slope)
        if ((new - x) * slope).sum() > 0:
            t = 1.0
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, x = new + (last - 1) / t * (new - x), new
    x *= size
    times, left = np.zeros(len(ways), np.int64), counts.astype(np.int64).copy()
    for i in np.argsort(-x, kind="stable"):
        if x[i] < 0.02:
            break
        used = repeats[i] > 0
        times[i] = min(int(np.ceil(x[i])), int((left[numbers[i, used]] // repeats[i, used]).min()))
        left[numbers[i, used]] -= times[i] * repeats[i, used]
    return ways[times > 0], times[times > 0]


def fill_greedily(lengths: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Places (piece, start in it, length, sequence, offset): the longest piece that fits, in turn.

    When no piece fits a gap of PART tokens or more, the longest is cut to fill it.
    """
    waiting: dict[int, list[tuple[int, int]]] = {}
    for i, n in enumerate(lengths.tolist()):
        waiting.setdefault(n, []).append((i, 0))
    known, sequence, room = sorted(waiting), 0, window
    while known:
        at = bisect_right(known, room) - 1
        if at < 0 and room < PART:
            sequence, room = sequence + 1, window
            continue
        n = known[max(at, 0) if at >= 0 else -1]
        piece, start = waiting[n].pop()
        if not waiting[n]:
            del waiting[n], known[bisect_left(known, n)]
        take = n if at >= 0 else room // PART * PART
        yield piece, start, take, sequence, window - room
        if take < n:
            if n - take not in waiting:
                insort(known, n - take)
            waiting.setdefault(n - take, []).append((piece, start + take))
        room -= take
        if not room:
            sequence, room = sequence + 1, window


def tokenized_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Full windows and one shorter piece of every document, with their checksums."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = worker_word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, first = as_binary(batch.column("text")), 0
            sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy())
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES)))
                rows = []
                for i, ids in enumerate(words.encode(texts.slice(first, last - first)), first):
                    ids, n = memoryview(ids + end), len(ids) // 4 + 1
                    for start in range(0, n, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        length = len(piece) // 4
                        parts = [] if length == window else [zlib.crc32(piece[p : p + 4 * PART]) for p in range(0, len(piece), 4 * PART)]
                        rows.append((i, start, length, zlib.crc32(piece), n, parts))
                index, *columns = zip(*rows, strict=True)
                kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(index)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "parts"],
                )
                first = last

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, parts array<bigint>"
    )


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Add _rank, from 0, among the pieces of the same `_units`, without a task for each length."""
    groups = total // 100_000 + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)).cast("int"))
    counts = dealt.groupBy("_units", "_group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_units").orderBy("_group")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("_units", "_group").orderBy("_row")) - 1
    starts = counts.select("_units", "_group", before.alias("_before"))
    return dealt.withColumn("_own", own).join(starts, ["_units", "_group"]).withColumn("_rank", F.col("_before") + F.col("_own"))


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every token of `docs` in a sequence of at most `window` tokens.

    Each text is followed by `end_id`, so a NULL or empty text is that one token. Returns a row
    per piece: doc_id, start (tokens of its document before it), length, ids_crc32 (of its ids
    as little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Repeated rows are packed each for itself; an empty table gives no pieces.
    """
    pieces = tokenized_pieces(docs, tokenizer, window, end_id, id_column, text_column)
    pieces = stored(
        pieces.withColumns(
            {"_units": F.ceil(F.col("length") / STEP).cast("int"), "_row": F.monotonically_increasing_id()}
        )
    )
    short = pieces.where(F.col("length") < window)
    counts = np.zeros(window // STEP + 1, np.int64)
    for row in short.groupBy("_units").count().collect():
        counts[row["_units"]] = row["count"]
    ways, times = fit_fillings(counts)
    first = np.concatenate([[0], np.cumsum(times)])

    # Places for pieces of each length, in runs: (units, first rank, first sequence, first slot, repeats).
    runs, used = [(-1, 0, 0, 0, 1)], np.zeros(len(counts), np.int64)
    for way, n, sequence in zip(ways.tolist(), times.tolist(), first.tolist(), strict=False):
        slot = 0
        for units, repeats in way:
            if repeats:
                runs.append((units, int(used[units]), sequence, slot, repeats))
                used[units] += n * repeats
                slot += repeats
    runs = np.array(sorted(runs), np.int64)
    run_keys = runs[:, 0] * (1 << 40) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("_units", "_rank"))
            run = runs[np.searchsorted(run_keys, units * (1 << 40) + rank, "right") - 1]
            within, repeats = rank - run[:, 1], run[:, 4]
            sequence = np.where(rank < used[units], run[:, 2] + within // repeats, -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence), pa.array(run[:, 3] + within % repeats)], [*batch.schema.names, "_sequence", "_slot"]
            )

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "parts", "_row"]
    ranked = _ranked(short, int(counts.sum())).select(*kept, F.col("_units").cast("long").alias("_units"), "_rank")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    placed = stored(ranked.mapInArrow(place, f"{kinds}, _sequence long, _slot long"))

    # The two lowest bits of a sequence id tell which of the three ways made it.
    fitted = placed.where("_sequence >= 0").withColumn("sequence_id", F.col("_sequence") * 4)
    order = Window.partitionBy("sequence_id").orderBy("_slot")
    offset = F.sum("length").over(order) - F.col("length")
    full = pieces.where(F.col("length") == window).withColumn("sequence_id", F.col("_row") * 4 + 1)

    groups = int((counts - used).sum()) // GROUP_PIECES + 1
    result = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        starts, crcs, parts = (table[c].to_pylist() for c in ("start", "ids_crc32", "parts"))
        lengths, rows = table["length"].to_numpy(), []
        for piece, start, length, sequence, at in fill_greedily(lengths, window):
            crc = crcs[piece]
            if length < lengths[piece]:
                crc = 0
                for i in range(start // PART, -(-(start + length) // PART)):
                    crc = joined_crc(crc, parts[piece][i], 4 * min(PART, int(lengths[piece]) - i * PART))
            rows.append((piece, starts[piece] + start, length, crc, (key[0].as_py() << 32 | sequence) * 4 + 2, at))
        piece, start, length, crc, sequence, at = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
        return pa.Table.from_arrays(
            [table["doc_id"].take(piece), start, length, crc, table["doc_tokens"].take(piece), sequence, at], result
        )

    left = placed.where("_sequence < 0").withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    filled = left.groupBy("_group").applyInArrow(
        fill, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in result[1:])
    )
    return (
        fitted.withColumn("offset", offset).select(result)
        .unionByName(full.withColumn("offset", F.lit(0).cast("long")).select(result))
        .unionByName(filled)
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
