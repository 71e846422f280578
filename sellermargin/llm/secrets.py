"""Find credentials in texts with regular expressions behind an inverted index of trigrams.

Most rules can match only where certain three-byte sequences occur: `AKIA...` needs `aki` and
`kia`. These conditions are derived from each expression. Every run of texts gets an index from the
trigrams that the rules ask for to the texts holding them; intersecting and uniting its postings
leaves the few texts that a rule has to read. A rule without such a condition, such as one for hex
digits, reads every text. The index of a run lives and ends in its task, so nothing is shuffled and
a lost task is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.tables import batchwise, read
from sellermargin.llm.words import as_binary, slices


class Rule(NamedTuple):
    """Non-overlapping matches of `pattern` from the left whose `group` has `least` characters or more.

    Letters in either case are those of ASCII.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials by their surroundings or alphabet.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of keys: PEM blocks, code hosts, chat tools, signed web tokens, URLs with a login.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY( BLOCK)?-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)

#: Texts of a part of an expression that are listed; a part with more counts as unknown.
LISTED = 256

Condition = list[list[frozenset[bytes]]]


def _listed(items: Iterable) -> set[bytes] | None:
    """All texts, in lower case, that a part of a parsed expression can match, if they are few."""
    found = {b""}
    for name, value in ((str(item[0]), item[1]) for item in items):
        texts = None
        if name == "AT":
            texts = {b""}
        elif name == "LITERAL" and value < 128:
            texts = {bytes([value]).lower()}
        elif name == "IN" and all(str(kind) in ("LITERAL", "RANGE") for kind, _ in value):
            ranges = [(v, v) if str(kind) == "LITERAL" else v for kind, v in value]
            if all(last < 128 for _, last in ranges):
                texts = {bytes([c]).lower() for first, last in ranges for c in range(first, last + 1)}
        elif name == "SUBPATTERN":
            texts = _listed(value[-1])
        elif name == "BRANCH":
            parts = [_listed(part) for part in value[1]]
            texts = None if None in parts else set().union(*parts)
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] <= 8:
            once, texts = _listed(value[2]), set()
            for times in range(value[0], value[1] + 1):
                if once is None or len(once) ** times > LISTED:
                    texts = None
                    break
                texts |= {b"".join(parts) for parts in product(once, repeat=times)}
        if texts is None or len(found) * len(texts) > LISTED:
            return None
        found = {a + b for a in found for b in texts}
    return found


def trigram_condition(pattern: str) -> Condition:
    """What a text must hold for `pattern` to match: of every clause, all trigrams of one set.

    Trigrams are in lower case. An empty condition says nothing: any text may match.
    """
    clauses: Condition = []

    def close(texts: set[bytes]) -> None:
        sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
        if frozenset() not in sets:
            clauses.append([s for s in sets if not any(other < s for other in sets)])

    def walk(items: Iterable) -> None:
        run = {b""}
        for item in items:
            texts = _listed([item])
            if texts is not None and len(run) * len(texts) <= LISTED:
                run = {a + b for a in run for b in texts}
                continue
            close(run)
            run = texts or {b""}
            if texts is None and str(item[0]) == "SUBPATTERN":
                walk(item[1][-1])
            elif texts is None and str(item[0]) in ("MAX_REPEAT", "MIN_REPEAT") and item[1][0]:
                walk(item[1][2])
        close(run)

    walk(_parser.parse(pattern, re.ASCII))
    return clauses


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class TrigramIndex:
    """Postings of chosen trigrams over a run of texts: for each trigram, the texts holding it."""

    def __init__(self, trigrams: Sequence[bytes]):
        codes = np.array([t[0] | t[1] << 8 | t[2] << 16 for t in trigrams], np.uint32)
        self.order = np.argsort(codes)
        self.trigrams, self.codes = trigrams, codes[self.order]
        self.begins, self.ends = np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
        self.begins[codes & 0xFFFF] = True
        self.ends[codes >> 8] = True

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[bytes, np.ndarray]:
        """The places, in order, of the texts holding each trigram; texts lie end to end in `data`."""
        if len(data) < 3 or not len(self.codes):
            return {}
        letters = _LOWER[data]
        pairs = letters[:-1] | letters[1:] << 8
        at = np.flatnonzero(self.begins[pairs[:-1]] & self.ends[pairs[1:]])
        codes = pairs[at] | letters[at + 2] << 16
        known = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        text = np.searchsorted(offsets, at, "right") - 1
        real = (self.codes[known] == codes) & (at + 3 <= offsets[text + 1])
        size = len(offsets)
        keys = np.unique(known[real] * size + text[real])
        edges = np.searchsorted(keys, np.arange(len(self.codes) + 1) * size)
        return {self.trigrams[self.order[i]]: keys[edges[i] : edges[i + 1]] - i * size for i in range(len(self.codes))}


def candidates(condition: Condition, postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """The places of the texts that meet `condition`."""
    found = np.arange(texts)
    for clause in condition:
        none = np.zeros(0, np.int64)
        united = [reduce(np.intersect1d, sorted((postings.get(t, none) for t in held), key=len)) for held in clause]
        found = np.intersect1d(found, reduce(np.union1d, united))
    return found


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The spans of all secrets in each row's text: doc_id and secrets (kind, start, end).

    Places count characters from 0, the end is exclusive; spans come by start, then in the order of
    `rules`. Spans of different rules may overlap. A NULL or empty text has none. Every row is
    answered by itself, repeated ones too; other columns are ignored.
    """
    conditions = {rule.kind: trigram_condition(rule.pattern) for rule in rules}
    wanted = sorted({t for condition in conditions.values() for clause in condition for held in clause for t in held})
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, found = TrigramIndex(wanted), [[] for _ in range(batch.num_rows)]
        for row, data, offsets in slices(as_binary(batch.column("text"))):
            postings, whole, texts = index.postings(data, offsets), data.tobytes(), {}
            for number, rule in enumerate(rules):
                expression = re.compile(rule.pattern, re.ASCII)
                for i in candidates(conditions[rule.kind], postings, len(offsets) - 1).tolist():
                    if i not in texts:
                        texts[i] = whole[offsets[i] : offsets[i + 1]].decode("utf-8", "replace")
                    for match in expression.finditer(texts[i]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row + i].append((match.start(), number, match.end()))
        spans = [[(rules[number].kind, start, end) for start, number, end in sorted(row)] for row in found]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batchwise(scan), f"doc_id {id_kind}, secrets array<struct<kind string, start long, end long>>")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: how many of each basic kind, a digest of those, and all spans."""

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = [rule.kind for rule in BASE_RULES]
    return find_secrets(read(spark, tables, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
