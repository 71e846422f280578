"""Identify the language of whole texts: known words first, then ever shorter letter sequences.

A word seen in training scores its log frequency in each language. A new word falls back to
the longest letter sequences of it that training has seen, from five letters down to one. A
text is in the language with the largest sum over its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellermargin.llm.tables import read
from sellermargin.llm.words import as_binary

UNKNOWN = "und"
LONGEST = 5
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def letter_sequences(word: str, length: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies of words and letter sequences per language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """`counts`: for each word its count in each language."""
        self.languages = sorted({lang for by_lang in counts.values() for lang in by_lang})
        place = {lang: i for i, lang in enumerate(self.languages)}
        values = np.zeros((len(counts), len(place)))
        for row, by_lang in zip(values, counts.values(), strict=True):
            for lang, n in by_lang.items():
                row[place[lang]] = n
        #: For words (0) and sequences of each length: their rows in `logs`.
        self.rows: list[dict[str, int]] = [dict(zip(counts, range(len(counts)), strict=True))]
        self.logs = [self._logs(values)]
        for length in range(1, LONGEST + 1):
            known: dict[str, int] = {}
            at, word = [], []
            for i, text in enumerate(counts):
                for part in letter_sequences(text, length):
                    at.append(known.setdefault(part, len(known)))
                    word.append(i)
            sums = np.zeros((len(known), len(place)))
            np.add.at(sums, at, values[word])
            self.rows.append(known)
            self.logs.append(self._logs(sums))

    @staticmethod
    def _logs(values: np.ndarray) -> np.ndarray:
        """Log frequencies below that of the best language: one word never decides alone."""
        if not values.size:
            return values.astype(np.float32)
        logs = np.log((values + 0.5) / (values.sum(0) + 0.5 * len(values)))
        return np.maximum(logs - logs.max(1, keepdims=True), -6).astype(np.float32)

    def word(self, word: str) -> np.ndarray:
        """How much less likely the word is in each language than in its best one."""
        if (row := self.rows[0].get(word)) is not None:
            return self.logs[0][row]
        for length in range(LONGEST, 0, -1):
            known = self.rows[length]
            if found := [known[p] for p in letter_sequences(word, length) if p in known]:
                return self.logs[length][found].mean(0)
        return np.zeros(len(self.languages), np.float32)


class WordScores(dict):
    """Rows of a score matrix by the bytes of a word with its punctuation; starts again when full."""

    def __init__(self, model: LanguageModel, most: int = 400_000):
        super().__init__()
        self.model, self.most = model, most
        self.scores = np.zeros((most, len(model.languages) + 1), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        text = word.decode("utf-8", "replace").lower()
        parts = _LETTERS.findall(text)
        self.scores[row, :-1] = sum((self.model.word(p) for p in parts), np.zeros(len(self.model.languages), np.float32))
        self.scores[row, -1] = _LETTER.search(text) is not None
        return row

    def of(self, text: bytes) -> np.ndarray:
        """Sums over the words of a text; the last says how many have a letter."""
        total, words = np.zeros(self.scores.shape[1]), text.split()
        for start in range(0, len(words), self.most // 2):
            part = words[start : start + self.most // 2]
            if len(self) + len(part) > self.most:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.scores[rows].sum(0, dtype=np.float64)
        return total


@lru_cache(maxsize=1)
def worker_scores(model: LanguageModel) -> WordScores:
    """The word scores of this worker process, which later tasks find filled."""
    return WordScores(model)


def train(labelled: DataFrame, documents: int = 2_500, words: int = 10_000) -> LanguageModel:
    """Learn from text and lang of about `documents` different texts of each language.

    Keeps the `words` most frequent words of each, so that a rare language is learnt like any other.
    """
    mark = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(mark).alias("texts"))
    every = sizes.select("lang", F.greatest(F.lit(1), F.floor(F.col("texts") / documents)).alias("every"))
    sample = labelled.select("lang", "text").join(F.broadcast(every), "lang").where(F.pmod(mark, "every") == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts.update((lang, w) for w in _LETTERS.findall(text.lower()))
            rows = [(lang, w, n) for (lang, w), n in counts.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["lang", "word", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    totals = counted.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = totals.withColumn("place", place).where(F.col("place") <= words).select("word").distinct()
    by_word = totals.join(frequent, "word").groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("langs"))
    top = by_word.orderBy("word").collect()
    return LanguageModel({row["word"]: {x["lang"]: x["n"] for x in row["langs"]} for row in top})


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of `docs`.

    A text that is NULL or has no letter is `und` with score 0, as is every text when nothing
    was learnt. Repeated rows and NULL ids are rows like any other; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = worker_scores(shared.value)
        languages = scores.model.languages
        for batch in batches:
            found, sure = [], []
            for text in as_binary(batch.column("text")):
                *sums, letters = scores.of(text.as_py())
                if not letters or not languages:
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                best = int(np.argmax(sums))
                found.append(languages[best])
                sure.append(1 / sum(math.exp(s - sums[best]) for s in sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = docs.where(~held_out & F.col("text").isNotNull() & F.col("lang").isNotNull())
    found = identify(docs, train(known))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
