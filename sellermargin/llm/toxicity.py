"""Score toxicity with two letter models, one of toxic and one of ordinary texts.

Both are interpolated Kneser-Ney models of the letters of words. Each class has its own counts
of long contexts; below them both share one set of backoff counts, so an expression too rare to
judge is about as likely under either. A word's log-likelihood ratio comes from its letters,
which also covers new forms of a known stem. Ratios are normalised by length over passages of
the text and over its strongest words: a few toxic sentences stay visible in a long document, and
so do toxic words that lie apart. A logistic curve turns these ratios into a score. It is fitted on
labelled documents that the counts have not seen; the counts are then completed with those.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import read, stored
from sellermargin.llm.words import as_binary, mix
from sellermargin.session import in_small_batches

#: Letters of a model's longest context and one; the share of a count that goes to backoff.
ORDER, DISCOUNT = 6, 0.75
#: Words of the passages whose ratios a document is judged by.
PASSAGES = (1, 4, 16)
#: Numbers of strongest distinct words whose mean ratio counts too, wherever they stand.
STRONGEST = (2, 4, 8)
#: Measures of a text: those, the mean over the whole, and the length.
MEASURES = len(PASSAGES) + len(STRONGEST) + 2


def _windows(words: list[str]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The word number of each letter of the words (and an end mark), and for n from 1 to ORDER
    the fingerprints of each letter with its last n - 1 letters, and of those letters alone."""
    text = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "replace"), np.uint32)
    at = np.flatnonzero(text != 2)
    word = np.cumsum(text == 2, dtype=np.int32)[at] - 1
    before = at - np.flatnonzero(text == 2)[word]

    def levels() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        gram, context = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for n in range(1, ORDER + 1):
            # Before the start of the word there is nothing more to know: the context stays as it is.
            reach = before >= n - 1
            letter = text[np.maximum(at - n + 1, 0)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            gram = np.where(reach, mix(gram + letter), gram)
            if n > 1:
                context = np.where(reach, mix(context + letter), context)
            yield gram, context

    return word, levels()


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, place, np.bincount(place, weights, len(found))


class LetterModels:
    """Log-likelihood ratios (toxic to ordinary) of letters in context."""

    def __init__(self, words: list[str], toxic: np.ndarray, ordinary: np.ndarray):
        """Counts of each word in the texts of the two classes."""
        word, levels = _windows(words)
        shared = np.full(len(word), 1 / (1 + len(set().union(*words))))
        grams, contexts = next(levels)
        for longer, longer_contexts in levels:
            # Backoff counts: in how many longer sequences a sequence ends, over both classes.
            ends, once = np.zeros(len(word)), np.zeros(len(word))
            ends[np.unique(longer, return_index=True)[1]] = 1
            once[np.unique(grams, return_index=True)[1]] = 1
            _, gram, kinds = _sums(grams, ends)
            _, context, total = _sums(contexts, ends)
            follow = np.bincount(context, once, len(total))
            kept = np.maximum(kinds[gram] - DISCOUNT, 0) + DISCOUNT * follow[context] * shared
            shared = np.where(total[context] > 0, kept / np.maximum(total[context], 1), shared)
            grams, contexts = longer, longer_contexts
        self.grams, first = np.unique(grams, return_index=True)
        self.contexts = np.unique(contexts)
        likely, rest = [], []
        for counts in (toxic, ordinary):
            weights = counts[word].astype(float)
            _, gram, n = _sums(grams, weights)
            _, context, total = _sums(contexts, weights)
            seen = np.zeros(len(word))
            seen[first] = n > 0
            follow = np.bincount(context, seen, len(total))
            back = np.where(total > 0, DISCOUNT * follow / np.maximum(total, 1), 1.0)
            p = np.where(total[context] > 0, np.maximum(n[gram] - DISCOUNT, 0) / np.maximum(total[context], 1), 0)
            likely.append((p + back[context] * shared)[first])
            rest.append(back)
        self.ratio = np.log(likely[0] / likely[1]).astype(np.float32)
        self.back = np.log(np.maximum(rest[0], 1e-6) / np.maximum(rest[1], 1e-6)).astype(np.float32)

    def words(self, words: list[str]) -> np.ndarray:
        """The log-likelihood ratio of each word."""
        if not len(self.grams) or not words:
            return np.zeros(len(words), np.float32)
        word, levels = _windows(words)
        *_, (grams, contexts) = levels
        values = np.zeros(len(word), np.float32)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = self.contexts[at] == contexts
        values[known] = self.back[at[known]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        values[known] = self.ratio[at[known]]
        return np.bincount(word, values, len(words)).astype(np.float32)


class TextRatios(dict):
    """Ratios of words by their bytes, and the measures of texts; starts again when full."""

    def __init__(self, models: LetterModels, most: int = 400_000):
        super().__init__()
        self.models, self.most = models, most

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """For each text the largest mean ratios over passages and distinct words, and over the whole."""
        split = [text.lower().split() for text in texts]
        if len(self) > self.most:
            self.clear()
        new = list(set().union(*split) - self.keys())
        self.update(zip(new, self.models.words([plain(w) for w in new]).tolist(), strict=True))
        out = np.zeros((len(texts), MEASURES))
        for row, words in zip(out, split, strict=True):
            if words:
                sums = np.concatenate([[0], np.cumsum(np.fromiter(map(self.__getitem__, words), float, len(words)))])
                for i, n in enumerate(PASSAGES):
                    n = min(n, len(words))
                    row[i] = (sums[n:] - sums[:-n]).max() / n
                different = set(words)
                strongest = np.sort(np.fromiter(map(self.__getitem__, different), float, len(different)))[::-1]
                row[len(PASSAGES) : -2] = [np.maximum(strongest[:n], 0).sum() / n for n in STRONGEST]
                row[-2] = sums[-1] / len(words)
                row[-1] = np.log(len(words))
        return out


@lru_cache(maxsize=1)
def worker_ratios(models: LetterModels) -> TextRatios:
    """The word ratios of this worker process, which later tasks find filled."""
    return TextRatios(models)


def plain(word: bytes) -> str:
    """A word without punctuation at its ends."""
    return word.decode("utf-8", "replace").strip(".,;:!?\"'()[]*#$%&-").replace("\x02", "").replace("\x03", "")


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression with a small ridge: the centre of the measures and their weights."""
    centre, w = x.mean(0), np.zeros(x.shape[1] + 1)
    ones = np.column_stack([x - centre, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(ones @ w, -30, 30)))
        slope = ones.T @ (y - p) - 0.1 * w
        curve = (ones * (p * (1 - p))[:, None]).T @ ones + 0.1 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return centre, w


class ToxicityModel:
    """What scoring needs: the letter models and the curve over a text's measures."""

    def __init__(self, models: LetterModels, centre: np.ndarray, weights: np.ndarray):
        self.models, self.centre, self.weights = models, centre, weights

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((measures - self.centre) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from text and toxic (0 or 1) of rows whose number is bounded, as `training_rows` gives.

    The curve is fitted on a quarter of them, with letter counts of the others; the model then
    gets the counts of all. Without rows of both classes every text scores 0; without both in that
    quarter the ratio of short passages decides, and a text without words counts as ordinary.
    """
    kinds = ["ordinary", "toxic", "late_ordinary", "late_toxic"]
    late = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0
    rows = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic"), late.alias("late")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in kinds]
            for kind, text in zip(batch.column("kind").to_pylist(), as_binary(batch.column("text")), strict=True):
                counts[kind].update(plain(w) for w in text.as_py().lower().split())
            words = list(set().union(*counts))
            columns = [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", *kinds])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("word", pa.string()), *((k, pa.int64()) for k in kinds)])).sort_by("word")
        ordinary, toxic, late_ordinary, late_toxic = (table[k].to_numpy() for k in kinds)
        early, made = np.flatnonzero(ordinary + toxic), []
        with np.errstate(over="ignore"):
            made.append(LetterModels(table["word"].take(early).to_pylist(), toxic[early], ordinary[early]))
            made.append(LetterModels(table["word"].to_pylist(), toxic + late_toxic, ordinary + late_ordinary))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(m) for m in made], pa.binary())], ["model"])

    sizes = {(row["toxic"], row["late"]): row["count"] for row in rows.groupBy("toxic", "late").count().collect()}
    if not all(any(sizes.get((toxic, late)) for late in (False, True)) for toxic in (0, 1)):
        return ToxicityModel(LetterModels([], np.zeros(0), np.zeros(0)), np.zeros(MEASURES), np.append(np.zeros(MEASURES), -30.0))
    counted = rows.select((F.col("toxic") + F.when(F.col("late"), 2).otherwise(0)).alias("kind"), "text").mapInArrow(
        count, "word string, " + ", ".join(f"{k} long" for k in kinds)
    )
    # The words of a bounded number of texts fit one task, which hands back finished models only.
    summed = counted.groupBy("word").agg(*(F.sum(k).alias(k) for k in kinds)).repartition(1)
    first, whole = (pickle.loads(row["model"]) for row in summed.mapInArrow(build, "model binary").collect())
    curve = np.zeros(MEASURES), np.append(np.eye(MEASURES)[1], -1.0)
    if all(sizes.get((toxic, late)) for toxic in (0, 1) for late in (False, True)):
        rest = measured(rows.where("late"), first, ["toxic"]).toArrow()
        curve = fit_curve(np.array(rest["_measures"].to_pylist()), rest["toxic"].to_numpy().astype(float))
    return ToxicityModel(whole, *curve)


def measured(docs: DataFrame, models: LetterModels, keep: list[str], name: str = "_measures") -> DataFrame:
    """The columns `keep` of `docs` and, as `name`, the measures of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = worker_ratios(shared.value)
        with np.errstate(over="ignore"):
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    values = ratios.measures(as_binary(part.column("text")).to_pylist())
                    columns = [part.column(c) for c in keep]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(values.tolist(), pa.list_(pa.float64()))], [*keep, name])

    rows = in_small_batches(docs.select(*dict.fromkeys([*keep, "text"])))
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{kinds}, `{name}` array<double>")


def _score(measures: Column, model: ToxicityModel) -> Column:
    total = F.lit(float(model.weights[-1] - model.centre @ model.weights[:-1]))
    for i, weight in enumerate(model.weights[:-1].tolist()):
        total = total + measures[i] * F.lit(weight)
    return 1 / (1 + F.exp(-total))


def score_texts(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.5, else 0) of every row.

    NULL and empty texts have no passage and take the score of an even ratio. Repeated rows and
    NULL ids are rows like any other; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    scored = measured(rows, model.models, ["doc_id"]).select("doc_id", _score(F.col("_measures"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` (with a column text) that score below 0.5, with all their columns."""
    free = "_measures"
    while free in map(str.lower, docs.columns):
        free = f"_{free}"
    scored = measured(docs, model.models, docs.columns, free)
    return scored.where(_score(F.col(free), model) < 0.5).select(docs.columns)


def is_held_out(doc_id: str) -> Column:
    """A fifth of the ids, for measuring accuracy; never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, documents: int = 2_000) -> DataFrame:
    """Text and label of up to `documents` documents of each class, of those that may be learnt from.

    They are chosen by a hash of their id, from the ids alone; only their own texts then move.
    """
    marks = labels.where(~is_held_out("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    known = marks.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents).drop("n")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with the documents held out of training marked."""
    docs = read(spark, tables, "documents")
    model = train(training_rows(docs, read(spark, tables, "labels")))
    return score_texts(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
