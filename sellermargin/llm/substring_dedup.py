"""Remove repeated passages, found by recompression.

Recompression names ever longer stretches of a text: each round splits the present symbols in
two halves by their names and replaces every neighbouring left-right pair by one new symbol.
Names are fingerprints of what they stand for, so all tasks name alike without a dictionary.
A run of one symbol never pairs with itself; its equal names count once. What a symbol becomes
depends on a few words around it, so equal passages have equal symbols inside.

For every window of words the parse gives a symbol that the window alone determines, of the
highest round that has one. Those symbols travel first, four bytes each, and show which
stretches may occur elsewhere. Only windows over them are compared, by their full fingerprint,
and the first document that holds one keeps it. The texts are dealt to groups once, and each
step reads them from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.tables import read
from sellermargin.llm.words import _Powers, as_binary, fingerprints, mix, slices, spans

ROUNDS = 3
#: Bytes of text that a task handles at once.
GROUP_BYTES = 4 << 20
#: Stands for a missing id: a document without one comes after all others.
LAST = np.iinfo(np.int64).max


class Passages:
    """The words of a group of documents, in order of id, with a separator before and after each."""

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window = table.sort_by("_order"), window
        words, sizes = [], []
        for _, data, offsets in slices(as_binary(self.table["text"])):
            starts, ends, at = spans(data, offsets)
            words.append(fingerprints(data, starts, ends))
            sizes.append(np.diff(at))
        self.sizes = np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int64)
        breaks = np.concatenate([[0], np.cumsum(self.sizes)])
        self.first = breaks[:-1] + np.arange(1, len(breaks))
        flat = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.names = np.insert(flat, breaks, mix(np.arange(len(breaks), dtype=np.uint64) + np.uint64(1 << 62)))
        apart = np.zeros(len(self.names) + 1, np.int32)
        apart[np.concatenate([self.first - 1, [len(self.names) - 1]]) + 1] = 1
        self.apart = np.cumsum(apart, dtype=np.int32)
        up, self.down = _Powers.of(len(self.names) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.names * up[: len(self.names)])])
        n = max(0, len(self.names) - window + 1)
        self.whole = self.apart[window:] == self.apart[:n] if n else np.zeros(0, bool)

    def content(self, start: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Fingerprints of the words from `start` to `end`."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def parse(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For the symbols of each round, the stretch of words that determines them."""
        names, low = self.names, np.arange(len(self.names))
        high, rounds = low + 1, []
        rounds.append((low, high))
        for number in range(1, ROUNDS + 1):
            left = mix(names + np.uint64(number)) >> np.uint64(63) == 1
            head = np.append(left[:-1] & ~left[1:], False)
            tail = np.append(False, head[:-1])
            # A left symbol looks at the next one and a right symbol at the one before.
            after = np.minimum(np.arange(len(names)) + left, len(names) - 1)
            before = np.maximum(np.arange(len(names)) - ~left, 0)
            joined = mix(names * np.uint64(0x9E3779B97F4A7C15) + np.append(names[1:], names[:1]))
            names = np.where(head, joined, names)[~tail]
            low, high = np.minimum(low, low[before])[~tail], np.maximum(high, high[after])[~tail]
            rounds.append((low, high))
        return rounds

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches (start, end, fingerprint) such that every window holds one it determines."""
        open_windows, found = self.whole.copy(), []
        for low, high in reversed(self.parse()):
            fits = (high - low <= self.window) & (self.apart[high] == self.apart[low])
            low, high = low[fits], high[fits]
            count = np.concatenate([[0], np.cumsum(open_windows)])
            start, end = self._windows(low, high)
            use = count[end] > count[start]
            found.append((low[use], high[use]))
            open_windows &= ~self.covered(low[use], high[use])
            if not open_windows.any():
                break
        low, high = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return low, high, self.content(low, high)

    def _windows(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) window that holds each stretch."""
        end = np.minimum(low + 1, len(self.whole))
        return np.minimum(np.maximum(high - self.window, 0), end), end

    def covered(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which windows hold one of the stretches."""
        start, end = self._windows(low, high)
        n = len(self.whole) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0

    def documents(self, at: np.ndarray) -> np.ndarray:
        """Order of the document that holds each word."""
        return self.table["_order"].to_numpy()[self.apart[at + 1] - 1] if len(at) else np.zeros(0, np.int64)


def _short(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (bucket, four bytes) of fingerprints as one sorted number, and its bucket."""
    number = np.unique((keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
    return number, (number >> np.uint64(32)).astype(np.int64)


def _split(bucket: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted(bucket, np.arange(buckets + 1))


def _blobs(group: int, buckets: list[int], *columns: list[bytes]) -> pa.Table:
    names = ["_bucket", "_group", *[f"data{i}" for i in range(len(columns))]]
    return pa.table([pa.array(buckets, pa.int32()), pa.array([group] * len(buckets), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names)


def remove_repeats(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Take out each word inside a run of `window` words that a document of smaller id has too.

    Returns a row per row of `docs`: doc_id, n_words, n_removed and kept_text, the words that
    stay joined by one space. All runs are judged on the texts as they come. Documents of fewer
    words lose none; a NULL text has no words. Rows of one id do not take words from each
    other; rows without id lose what any document with one has. Ids are integers; other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    dealt = rows.withColumns(
        {
            "_order": F.coalesce("doc_id", F.lit(LAST)),
            "_group": F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int"),
        }
    )
    blobs = "_bucket int, _group int, data0 binary"

    def name(key: tuple, table: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            number, bucket = _short(Passages(table, window).anchors()[2], groups)
        cut, low = _split(bucket, groups), number.astype(np.uint32)
        full = [b for b in range(groups) if cut[b + 1] > cut[b]]
        return _blobs(key[0].as_py(), full, [low[cut[b] : cut[b + 1]].tobytes() for b in full])

    def shared(table: pa.Table) -> pa.Table:
        """One bit for each name of a group: another group has it too."""
        names = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["data0"]]
        found, counts = np.unique(np.concatenate(names), return_counts=True)
        common = found[counts > 1]
        bits = [np.packbits(np.isin(x, common, assume_unique=True)).tobytes() for x in names]
        return table.set_column(2, "data0", pa.array(bits, pa.binary()))

    def compare(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            texts = Passages(table, window)
            low, high, keys = texts.anchors()
            number, bucket = _short(keys, groups)
            cut, known = _split(bucket, groups), np.zeros(len(number), bool)
            for b, bits in zip(marks["_bucket"].to_pylist(), marks["data0"], strict=True):
                n = cut[b + 1] - cut[b]
                known[cut[b] : cut[b + 1]] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=n)
            own = (keys >> np.uint64(32)) % np.uint64(groups) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
            hit = np.isin(own, number[known])
            at = np.flatnonzero(texts.covered(low[hit], high[hit]) & texts.whole)
            found, first = np.unique(texts.content(at, at + window), return_index=True)
        # Words stand in order of id, so the first place of a window is that of the smallest.
        ids, bucket = texts.documents(at[first]), (found % np.uint64(groups)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, ids, cut = found[order], ids[order], _split(bucket[order], groups)
        full = [b for b in range(groups) if cut[b + 1] > cut[b]]
        parts = [slice(cut[b], cut[b + 1]) for b in full]
        return _blobs(key[0].as_py(), full, [found[p].tobytes() for p in parts], [ids[p].tobytes() for p in parts])

    def earlier(table: pa.Table) -> pa.Table:
        """For each group its windows that a document of another group has under a smaller id."""
        windows = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["data0"]]
        ids = [np.frombuffer(x.as_buffer(), np.int64) for x in table["data1"]]
        every, orders = np.concatenate(windows), np.concatenate(ids)
        sort = np.lexsort([orders, every])
        found, first = np.unique(every[sort], return_index=True)
        least = orders[sort][first]
        later = [w[i > least[np.searchsorted(found, w)]].tobytes() for w, i in zip(windows, ids, strict=True)]
        return table.select(["_bucket", "_group"]).append_column("data0", pa.array(later, pa.binary()))

    def remove(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            texts = Passages(table, window)
            at = np.flatnonzero(texts.whole)
            keys = texts.content(at, at + window)
        ids = texts.documents(at)
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        repeated = ids > ids[first][place]
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in marks["data0"])])
        repeated |= np.isin(keys, elsewhere)
        edge = np.zeros(len(texts.names) + 1, np.int64)
        np.add.at(edge, at[repeated], 1)
        np.add.at(edge, at[repeated] + window, -1)
        gone, kept, removed = np.cumsum(edge) > 0, [], []
        for text, start, n in zip(as_binary(texts.table["text"]), texts.first.tolist(), texts.sizes.tolist(), strict=True):
            words, out = text.as_py().split(), gone[start : start + n]
            removed.append(int(out.sum()))
            if removed[-1]:
                words = [words[i] for i in np.flatnonzero(~out)]
            kept.append(b" ".join(words))
        return pa.table(
            [texts.table["doc_id"], pa.array(texts.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )

    names = dealt.groupBy("_group").applyInArrow(name, blobs)
    marks = names.groupBy("_bucket").applyInArrow(shared, blobs)
    windows = dealt.groupBy("_group").cogroup(marks.groupBy("_group")).applyInArrow(compare, f"{blobs}, data1 binary")
    later = windows.groupBy("_bucket").applyInArrow(earlier, blobs)
    return dealt.groupBy("_group").cogroup(later.groupBy("_group")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as a digest."""
    kept = remove_repeats(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
